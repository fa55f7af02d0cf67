"""The text operators over the `documents` and `pages` tables of a data folder: functions of (spark, data_dir).

`documents` has `doc_id`, `text`, `lang`, `source` and `n_chars`, `pages` has `page_id`, `url` and `html`. Every job reads the whole table and whole texts.
Rows kept out of training are told by a checksum of their id, so they are the same in every run.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrkit.llm import (byte_bpe, divergence, fingerprints, host_rules, id_store, language, licenses, maxent, mixing, near_duplicates,
                        repeated_spans, url_filter)
from ctrkit.session import load_table, run_dir

#: Addresses whose verdict is known: host and start of the path.
URL_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))


def in_part(of: int, key: str = "doc_id") -> Column:
    """Whether a row belongs to the part that is kept out of training."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string")), F.lit(of)) == 2, F.lit(False))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all texts, and how alike they stay when half of a text is replaced."""
    return fingerprints.edit_likeness(load_table(spark, data_dir, "documents"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences stated in each document."""
    return licenses.license_scan(load_table(spark, data_dir, "documents"))


def judge_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of each document, and whether it and its source are kept."""
    return host_rules.judge(load_table(spark, data_dir, "documents"))


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, one of each kept."""
    return near_duplicates.components(load_table(spark, data_dir, "documents"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = load_table(spark, data_dir, "documents").withColumn("held_out", in_part(4))
    dictionaries = language.learn(docs.where(~F.col("held_out")))
    return language.identify(docs.select("doc_id", "held_out", "text"), dictionaries).drop("text")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix of the sources takes."""
    return mixing.mixed_words(load_table(spark, data_dir, "documents"))


def encode_byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level token ids of each document, there and back."""
    return byte_bpe.round_trip(load_table(spark, data_dir, "documents"), byte_bpe.rank_file())


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of each document under a model of six sevenths of them."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", in_part(7).alias("held_out"), "text")
    return maxent.scores(docs, docs.where(~F.col("held_out")))


def store_token_ids(spark: SparkSession, data_dir: str, tokenizer: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents to a keyed store and read each document back from it."""
    path = out_dir or run_dir(spark, "token-ids")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    id_store.write(load_table(spark, data_dir, "documents"), tokenizer, path)
    return id_store.read_digests(spark.read.parquet(path))


def remove_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without the passages that an earlier document or line has."""
    return repeated_spans.without_repeats(load_table(spark, data_dir, "documents").select("doc_id", "text"))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by rules or by its words; the pages' own text tells which words there are."""
    pages = load_table(spark, data_dir, "pages")
    return url_filter.judge(pages, pages.select(url_filter.visible_text("html").alias("text")), URL_RULES)


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and the words that set each apart."""
    return divergence.audit(load_table(spark, data_dir, "documents"))
