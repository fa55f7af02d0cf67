"""The stages of the corpus pipeline, one after the other."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from ctrkit.llm import byte_bpe


def test_each_stage_works_on_what_the_last_one_kept(spark, sf0001):
    docs = before = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).cache()
        assert docs.columns == before.columns
        assert docs.count() > 0.5 * before.count()
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    known = byte_bpe.vocabulary(byte_bpe.rank_file())
    texts = {(r["doc_id"], r["text"]) for r in docs.collect()}
    assert {(r["doc_id"], b"".join(known.tokens[i] for i in r["ids"]).decode()) for r in tokens.collect()} == texts


def test_near_duplicates_need_no_ids(spark, sf0001):
    """Made-up texts: clean ones without an id stay, and of copies one row stays, also if they share an id."""
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in "abcd"]
    rows = [(None, texts[0]), (None, texts[1]), (1, texts[2]), (1, texts[2]), (1, texts[3]), (2, texts[3] + " more"), (None, texts[3])]
    kept = corpus_pipeline.one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), sf0001)
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[1]) == [(None, texts[0]), (None, texts[1]), (1, texts[2]), (1, texts[3])]


def test_other_columns_pass_through(spark, sf0001):
    """Whatever the other columns are called, also like those that an operator makes or uses, each row keeps its own."""
    names = ("accepted score lang_pred _row _kept row doc cut spans n_removed slot pass nth idx _h size words text_hash run first _found "
             "component_id kept node bands low high").split()
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    docs = docs.select("*", *[F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in names])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, sf0001)
        assert found.columns == docs.columns, name
        rows = found.collect()
        assert rows and all(r[n] == f"{n} {r['doc_id']}" for r in rows for n in names), name
