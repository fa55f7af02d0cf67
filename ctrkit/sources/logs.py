"""Readers of the four raw click logs. All fields come out as nullable strings, exactly as written.

The logs arrive as tables of text lines (`line_no`, `line`) or as all-string columns. Splitting is done with
built-in expressions, so the scan stays in whole-stage code generation and only the columns used are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrkit.functions.bags import bag_tokens, tokens_to_map
from ctrkit.functions.text import field, null_if_token, split_all, strip_blanks
from ctrkit.session import load_table
from ctrkit.spec import DISPLAY_CATEGORICAL, DISPLAY_NUMERIC, MOBILE_COLUMNS, SEARCH_FIELDS


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail on an empty input instead of returning an empty result (a cheap limit-1 probe)."""
    if not df.take(1):
        raise ValueError(f"{what}: no input rows")
    return df


def parse_display_lines(lines: DataFrame) -> DataFrame:
    """Display log lines (line_no, line) -> row_id, raw_label, n1..n13, c1..c26; columns past the 40th ignored."""
    body = lines.where(F.col("line") != "").select(
        F.col("line_no").alias("row_id"), split_all(F.col("line"), "\t").alias("_parts"))
    names = ["raw_label", *DISPLAY_NUMERIC, *DISPLAY_CATEGORICAL]
    return body.select("row_id", *[null_if_token(field(F.col("_parts"), i)).alias(n) for i, n in enumerate(names)])


def read_display_log(spark: SparkSession, data_dir: str, check_empty: bool = True) -> DataFrame:
    """Headerless tab-separated display log: one row per non-empty line, keyed by its line number."""
    out = parse_display_lines(load_table(spark, data_dir, "display_log", spread=True))
    return require_rows(out, "display_log") if check_empty else out


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Every string column with missing-value tokens turned into nulls; other columns unchanged."""
    return df.select(*[
        null_if_token(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "string" else F.col(f.name)
        for f in df.schema.fields])


def normalize_mobile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_nulls(load_table(spark, data_dir, "mobile_ad_log", spread=True).select(*MOBILE_COLUMNS))


def read_mobile_ad_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headed mobile-ad log: the label text at position 1 as raw_label, the 23 other columns as they are."""
    return mobile_ad_rows(load_table(spark, data_dir, "mobile_ad_log", spread=True))


def mobile_ad_rows(raw: DataFrame) -> DataFrame:
    """The rows of a mobile-ad log, stored or streamed, with missing-value tokens as nulls."""
    return raw.select(*[null_if_token(F.col(c)).alias("raw_label" if c == "click" else c) for c in MOBILE_COLUMNS])


def search_separators(lines: DataFrame) -> DataFrame:
    """One row per file: tab when the file's first line holds a tab, comma otherwise."""
    first = lines.groupBy("file_name").agg(F.min_by("line", "line_no").alias("_first"))
    return first.select("file_name", F.when(F.instr("_first", "\t") > 0, F.lit("\t")).otherwise(F.lit(","))
                        .alias("separator"))


def parse_search_lines(lines: DataFrame) -> DataFrame:
    seps = search_separators(lines)
    body = lines.where(F.col("line") != "").join(seps, "file_name", "left")
    parts = F.when(F.col("separator") == "\t", split_all(F.col("line"), "\t")).otherwise(split_all(F.col("line"), ","))
    body = body.select(F.col("line_no").alias("row_id"), "file_name", parts.alias("_parts"))
    names = ["raw_clicks", *SEARCH_FIELDS]
    return body.select("row_id", "file_name",
                       *[null_if_token(field(F.col("_parts"), i)).alias(n) for i, n in enumerate(names)])


def read_search_ad_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headerless multi-file search-ad log; each file's separator is detected from its first line."""
    return parse_search_lines(load_table(spark, data_dir, "search_ad_log", spread=True))


# ---------------------------------------------------------------------------------------------------------------
# Two-file shop log


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop common lines split into columns: line_no, key, bag, the token list and a malformed reason."""
    raw = load_table(spark, data_dir, "shop_common", spread=True)
    parts = split_all(F.col("line"), ",")
    df = raw.select("line_no", parts.alias("_parts"))
    tokens = bag_tokens(field(F.col("_parts"), 2))
    df = df.select("line_no", field(F.col("_parts"), 0).alias("common_key"),
                   F.size("_parts").alias("n_cols"), F.when(F.size("_parts") >= 3, tokens).alias("tokens"))
    reason = (F.when(F.col("n_cols") < 3, F.lit("short_line"))
              .when(F.size("tokens") < 3, F.lit("short_bag")))
    return df.withColumn("reason", reason)


def sample_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop sample lines, stripped and split: line_no, sample_set, click/purchase text, key, tokens, reason."""
    raw = load_table(spark, data_dir, "shop_samples", spread=True)
    parts = split_all(strip_blanks(F.col("line")), ",")
    df = raw.select("line_no", "sample_set", parts.alias("_parts"))
    df = df.select(
        "line_no", "sample_set", F.size("_parts").alias("n_cols"),
        field(F.col("_parts"), 1).alias("click_text"), field(F.col("_parts"), 2).alias("purchase_text"),
        field(F.col("_parts"), 3).alias("common_key"),
        F.when(F.size("_parts") >= 6, bag_tokens(field(F.col("_parts"), 5))).alias("tokens"))
    reason = (F.when(F.col("n_cols") < 6, F.lit("short_line"))
              .when(F.size("tokens") < 3, F.lit("short_bag")))
    return df.withColumn("reason", reason)


def drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shop line with kept = true, or kept = false and its reason (short_line, short_bag)."""
    common = common_lines(spark, data_dir).select(F.lit("common").alias("source"), "line_no", "reason")
    samples = sample_lines(spark, data_dir).select(F.lit("samples").alias("source"), "line_no", "reason")
    both = common.unionByName(samples)
    return both.select("source", "line_no", F.col("reason").isNull().alias("kept"), "reason")


def drop_inconsistent_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample lines with at least 6 columns, minus those with click '0' and purchase '1'."""
    df = sample_lines(spark, data_dir).where(F.col("n_cols") >= 6)
    bad = F.col("click_text").eqNullSafe("0") & F.col("purchase_text").eqNullSafe("1")
    return df.where(~bad).select("line_no", F.col("click_text").alias("click"), F.col("purchase_text").alias("purchase"))


def inconsistent_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed sample lines with a purchase but no click, in the columns of `drop_malformed`."""
    bad = F.col("click_text").eqNullSafe("0") & F.col("purchase_text").eqNullSafe("1")
    return sample_lines(spark, data_dir).where(F.col("reason").isNull() & bad).select(
        F.lit("samples").alias("source"), "line_no", F.lit(False).alias("kept"), F.lit("purchase_without_click").alias("reason"))


def parse_feature_bag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shop line's bag as a field -> feature map (last repeat wins) with its token count."""
    common = common_lines(spark, data_dir).select(F.lit("common").alias("source"), "line_no", "tokens")
    samples = sample_lines(spark, data_dir).select(F.lit("samples").alias("source"), "line_no", "tokens")
    both = common.unionByName(samples)
    return both.select("source", "line_no", F.coalesce(F.size("tokens"), F.lit(0)).cast("int").alias("n_tokens"),
                       F.when(F.col("tokens").isNotNull(), tokens_to_map(F.col("tokens"))).alias("features"))


def read_shop_common(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature map per common key, from the kept line of that key with the largest line number."""
    kept = common_lines(spark, data_dir).where(F.col("reason").isNull())
    latest = kept.groupBy("common_key").agg(F.max_by("tokens", "line_no").alias("tokens"))
    return latest.select("common_key", tokens_to_map(F.col("tokens")).alias("features"))


def read_shop_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept sample lines: click, purchase, common key and the item feature map.

    Drops short lines, short bags and purchases without a click; a click or purchase that is not an integer
    fails the job (a strict cast).
    """
    df = sample_lines(spark, data_dir).where(F.col("reason").isNull())
    bad = F.col("click_text").eqNullSafe("0") & F.col("purchase_text").eqNullSafe("1")
    df = df.where(~bad)
    return df.select(F.col("line_no").alias("row_id"), "sample_set",
                     F.col("click_text").cast("int").alias("click"),
                     F.col("purchase_text").cast("int").alias("purchase"),
                     "common_key", tokens_to_map(F.col("tokens")).alias("features"))
