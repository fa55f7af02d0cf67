"""From raw documents to token ids: language, near duplicates, repeated passages, source weights, tokens.

`STAGES` lists the stages in order. Each is a function of (spark, docs, data_dir) that returns the documents it keeps, in the
columns of `documents`; the last returns token ids. `run` writes each stage's result to the shared folder and reads it
back, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrkit.llm import byte_bpe, language, mixing, near_duplicates, repeated_spans
from ctrkit.llm.batches import saved
from ctrkit.session import load_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language is recognised; those without letters or with a narrow margin go."""
    return docs.where(language.verdict(F.col("text"), language.learn(docs))["accepted"])


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest id: five-word shingles, four fifths of them shared.

    Rows are told apart by a number of their own, so ids may be missing or repeated.
    """
    rows = saved(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered")
    found = near_duplicates.components(rows.select(F.col("row").alias("doc_id"), "doc.text"), words=5)
    ids = rows.select("row", F.struct(F.col("doc.doc_id").isNull().alias("none"), "doc.doc_id", "row").alias("place"))
    kept = found.join(ids, F.col("row") == found["doc_id"]).groupBy("component_id").agg(F.min("place").alias("first")).select(
        F.col("first.row").alias("row"))
    return rows.join(kept, "row", "left_semi").select("doc.*")


def first_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that an earlier document has; `n_chars` follows the text."""
    new = {"text": F.col("cut.text"), "n_chars": F.char_length("cut.text").cast("long")}
    return repeated_spans.cut(docs).select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def weighted_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources to their target weights: some documents are left out, some come twice."""
    return mixing.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with the byte offset of each token."""
    return byte_bpe.encoded(docs, byte_bpe.rank_file())


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("repeated passages", first_passages),
    ("source weights", weighted_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the `documents` table."""
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
