"""Jobs on the display log: 13 count fields and 26 categorical fields per line, label first.

Each job takes (spark, data_dir) where data_dir holds `display_log.parquet`, plus optional parameters and an
optional output folder (default: a fresh folder under the session's shared checkpoint folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrkit.functions.labels import display_label
from ctrkit.functions.text import parse_decimal
from ctrkit.operators import numeric as num
from ctrkit.operators.encode import encode_categorical as encode_with
from ctrkit.operators.split import head_rows as take_head
from ctrkit.operators.split import shuffle_batches as cut_batches
from ctrkit.operators.split import split_roles as assign_roles
from ctrkit.operators.split import stratified_folds
from ctrkit.operators.vocab import cardinality, fit_vocabulary, layout_from_sizes
from ctrkit.plans.common import fit_and_store, ones, output_dir, write_read
from ctrkit.session import cut_lineage, load_table
from ctrkit.sources.logs import parse_display_lines, read_display_log
from ctrkit.spec import DISPLAY_CATEGORICAL, DISPLAY_NUMERIC, display_policy

N_NUM = len(DISPLAY_NUMERIC)
N_CAT = len(DISPLAY_CATEGORICAL)
FOLD_SEED = 2018


def vocab_display(spark: SparkSession, data_dir: str, min_count: int = 10) -> DataFrame:
    """Kept (field, value) pairs of c1..c26: count > min_count, ids after the 13 numeric ids."""
    vocab, _ = fit_vocabulary(read_display_log(spark, data_dir), DISPLAY_CATEGORICAL, display_policy(min_count))
    return vocab


def encode_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed ids 1..13 and parsed values (0.0 when missing or not a plain decimal) of the count fields."""
    raw = read_display_log(spark, data_dir)
    return raw.select("row_id", num.numeric_index(N_NUM).alias("num_index"),
                      num.numeric_values(raw, DISPLAY_NUMERIC).alias("num_value"))


def _encoded(spark: SparkSession, data_dir: str, out_dir: str | None = None, raw: DataFrame | None = None):
    raw = raw if raw is not None else read_display_log(spark, data_dir)
    policy = display_policy()
    vocab, layout = fit_and_store(raw, DISPLAY_CATEGORICAL, policy, out_dir)
    enc = encode_with(raw, DISPLAY_CATEGORICAL, vocab, layout, policy, value_name=None)
    return enc, vocab, layout


def encode_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global ids of c1..c26 under the display vocabulary; rare, unseen and missing take off + 1."""
    enc, _, _ = _encoded(spark, data_dir)
    return enc.select("row_id", "cat_index")


def assemble(enc: DataFrame) -> DataFrame:
    return enc.select(
        "row_id",
        F.concat(num.numeric_index(N_NUM), F.col("cat_index")).alias("feat_index"),
        F.concat(num.numeric_values(enc, DISPLAY_NUMERIC), ones(N_CAT)).alias("feat_value"),
        display_label(F.col("raw_label")).alias("label"))


def assemble_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-width records: 13 numeric then 26 categorical ids and values, and the display label."""
    enc, _, _ = _encoded(spark, data_dir)
    return assemble(enc)


def stratified_kfold(spark: SparkSession, data_dir: str, k: int = 10, seed: int = FOLD_SEED) -> DataFrame:
    """Seeded label-stratified folds 1..k of the display examples."""
    raw = read_display_log(spark, data_dir)
    labelled = raw.select("row_id", display_label(F.col("raw_label")).alias("label"))
    return stratified_folds(labelled, "row_id", "label", k=k, seed=seed, rows=load_table(spark, data_dir, "display_log").count())


def _num_values(spark, data_dir):
    raw = read_display_log(spark, data_dir)
    return raw.select("row_id", num.numeric_values(raw, DISPLAY_NUMERIC).alias("num_value"))


def scale_log_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """floor(ln(x)^2) for values above 2, others unchanged, for the 13 parsed count values."""
    v = _num_values(spark, data_dir)
    return v.select("row_id", F.transform("num_value", num.log_square).alias("scaled"))


def scale_log_square_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(x)^2 for values above 2, others unchanged."""
    v = _num_values(spark, data_dir)
    return v.select("row_id", F.transform("num_value", num.log_square_smooth).alias("scaled"))


def scale_minmax(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Min-max scaling fitted on the whole table; the fitted (field_pos, min, max) table is saved."""
    out_dir = output_dir(spark, "scale_minmax", out_dir)
    v = _num_values(spark, data_dir)
    fitted = write_read(num.fit_minmax(v, "num_value", N_NUM), f"{out_dir}/minmax")
    return v.select("row_id", num.apply_minmax(F.col("num_value"), fitted).alias("scaled"))


def scale_standard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(x - mean) / population sd + 1 fitted on the whole table (1 for a constant field); fit saved."""
    out_dir = output_dir(spark, "scale_standard", out_dir)
    v = _num_values(spark, data_dir)
    fitted = write_read(num.fit_standard(v, "num_value", N_NUM), f"{out_dir}/standard")
    return v.select("row_id", num.apply_standard(F.col("num_value"), fitted).alias("scaled"))


def scale_folds(spark: SparkSession, data_dir: str, method: str = "standard", out_dir: str | None = None) -> DataFrame:
    """The 13 count values of each example, scaled by what was fitted on its own fold ('minmax' or 'standard'); the fits are saved.

    No fold sees another's values, so a fold held out for tests leaves no trace in the training examples.
    """
    if method not in num.SCALERS:
        raise ValueError(f"unknown scaler {method!r}")
    out_dir = output_dir(spark, "scale_folds", out_dir)
    raw = read_display_log(spark, data_dir)
    values = raw.select("row_id", num.numeric_values(raw, DISPLAY_NUMERIC).alias("num_value"), display_label(F.col("raw_label")).alias("label"))
    folded = write_read(stratified_folds(write_read(values, f"{out_dir}/values"), "row_id", "label", k=10, seed=FOLD_SEED), f"{out_dir}/folded")
    fitted = write_read(num.SCALERS[method][0](folded, "num_value", N_NUM, by=["fold"]), f"{out_dir}/{method}")
    return num.apply_by(folded, "num_value", fitted, "fold", method).select("row_id", F.col("fold").cast("int"), "scaled")


def _present_numeric(raw: DataFrame) -> DataFrame:
    """One double column per count field; null when missing or unparseable."""
    return raw.select("row_id", *[parse_decimal(F.col(f)).alias(f) for f in DISPLAY_NUMERIC])


def quantile_edges(spark: SparkSession, data_dir: str, buckets: int = 100) -> DataFrame:
    """Exact deduplicated B + 1 quantile edges of each count field."""
    return num.quantile_edges(_present_numeric(read_display_log(spark, data_dir)), DISPLAY_NUMERIC, buckets)


def quantile_edges_approx(spark: SparkSession, data_dir: str, buckets: int = 100) -> DataFrame:
    """The same edges from bounded-memory quantile sketches."""
    return num.quantile_edges_approx(_present_numeric(read_display_log(spark, data_dir)), DISPLAY_NUMERIC, buckets)


def _bucketed_numeric(present: DataFrame, edges: dict[int, list[float]]) -> list:
    return [num.bucket_ids(F.col(f), edges.get(i, [])) for i, f in enumerate(DISPLAY_NUMERIC)]


def bucketize(spark: SparkSession, data_dir: str, buckets: int = 100) -> DataFrame:
    """Local bucket id of every count value under the exact edges (0 for missing)."""
    present = _present_numeric(read_display_log(spark, data_dir))
    edges = num.collect_edges(num.quantile_edges(present, DISPLAY_NUMERIC, buckets))
    return present.select("row_id", F.array(*_bucketed_numeric(present, edges)).alias("bucket"))


def cardinality_report(spark: SparkSession, data_dir: str, min_count: int = 10, large_limit: int = 10000):
    """Distinct, kept, rare values and missing rows per categorical field; `large` over 10,000 kept."""
    return cardinality(read_display_log(spark, data_dir), DISPLAY_CATEGORICAL, display_policy(min_count),
                       large_limit)


def head_rows(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The first n lines in file order, blank and repeated lines included."""
    return take_head(load_table(spark, data_dir, "display_log").select("line_no", "line"), n)


def prepare_head(spark: SparkSession, data_dir: str, n: int, out_dir: str | None = None) -> DataFrame:
    """prepare_display_log restricted to the first n lines: fitting and encoding see only those rows."""
    lines = take_head(load_table(spark, data_dir, "display_log").select("line_no", "line"), n)
    return _prepare(spark, parse_display_lines(lines), output_dir(spark, "prepare_head", out_dir))


def _prepare(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    enc, _, _ = _encoded(spark, "", out_dir, raw=raw)
    ex = stratified_folds(write_read(assemble(enc), f"{out_dir}/encoded"), "row_id", "label", k=10, seed=FOLD_SEED)
    ex = ex.withColumn("feat_value_scaled", F.transform("feat_value", num.log_square))
    written = write_read(ex, f"{out_dir}/examples", partition_by=["fold"])
    return written.select("row_id", "feat_index", "feat_value", "label", F.col("fold").cast("int"),
                          "feat_value_scaled")


def prepare_display_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw display log -> encoded, ten-fold, log-scaled examples.

    Writes `vocabulary`, `layout` and `examples` (partitioned by fold, raw and scaled values) under out_dir and
    returns the examples read back. The vocabulary is fitted on all rows before the split.
    """
    out_dir = output_dir(spark, "prepare_display_log", out_dir)
    return _prepare(spark, read_display_log(spark, data_dir), out_dir)


def prepare_display_log_bucketed(spark: SparkSession, data_dir: str, buckets: int = 100,
                                 out_dir: str | None = None) -> DataFrame:
    """The display log with count fields cut into quantile buckets; every value 1.0, ids in disjoint ranges.

    Ids start at 0 with the 13 numeric fields (missing = local 0), followed by the categorical fields under the
    display policy. Writes `edges`, `vocabulary`, `layout` and `examples` (partitioned by fold).
    """
    out_dir = output_dir(spark, "prepare_display_log_bucketed", out_dir)
    raw = read_display_log(spark, data_dir)
    present = _present_numeric(raw)
    edges_df = write_read(num.quantile_edges(present, DISPLAY_NUMERIC, buckets), f"{out_dir}/edges")
    edges = num.collect_edges(edges_df)
    sizes = [num.bucket_field_size(edges.get(i, [])) for i in range(N_NUM)]
    offsets = [sum(sizes[:i]) for i in range(N_NUM)]
    policy = display_policy(start=sum(sizes))
    vocab, layout = fit_and_store(raw, DISPLAY_CATEGORICAL, policy, out_dir)
    numeric_layout = spark.createDataFrame(
        [(i, f, "numeric", sizes[i], offsets[i], None, None) for i, f in enumerate(DISPLAY_NUMERIC)],
        "field_pos int, field string, kind string, size bigint, offset bigint, fallback_id bigint, "
        "feature_space bigint")
    write_read(numeric_layout, f"{out_dir}/numeric_layout")
    enc = encode_with(raw, DISPLAY_CATEGORICAL, vocab, layout, policy, value_name=None)
    num_ids = [(F.lit(offsets[i]) + b).cast("long") for i, b in enumerate(
        [num.bucket_ids(parse_decimal(F.col(f)), edges.get(i, [])) for i, f in enumerate(DISPLAY_NUMERIC)])]
    ex = enc.select("row_id", F.concat(F.array(*num_ids), F.col("cat_index")).alias("feat_index"),
                    ones(N_NUM + N_CAT).alias("feat_value"), display_label(F.col("raw_label")).alias("label"))
    ex = stratified_folds(write_read(ex, f"{out_dir}/encoded"), "row_id", "label", k=10, seed=FOLD_SEED)
    written = write_read(ex, f"{out_dir}/examples", partition_by=["fold"])
    return written.select("row_id", "feat_index", "feat_value", "label", F.col("fold").cast("int"))


def display_layout(layout: DataFrame) -> DataFrame:
    """The full 39-field layout: numeric fields 0..12 with fixed ids, then the categorical fields."""
    spark = layout.sparkSession
    space = layout.agg(F.max("feature_space")).first()[0]
    numeric = spark.createDataFrame(
        [(i, f, "numeric", 1, i + 1, None, space) for i, f in enumerate(DISPLAY_NUMERIC)],
        "field_pos int, field string, kind string, size bigint, offset bigint, fallback_id bigint, "
        "feature_space bigint")
    cat = layout.select((F.col("field_pos") + N_NUM).cast("int").alias("field_pos"), "field", "kind", "size",
                        "offset", "fallback_id", "feature_space")
    return numeric.unionByName(cat)


def split_roles(spark: SparkSession, data_dir: str, protocol: str = "disjoint") -> DataFrame:
    """Role of every prepared example by fold: 1 test, 2 validation, 3..10 train (or the runner protocol)."""
    ex = prepare_display_log(spark, data_dir)
    return assign_roles(ex.select("row_id", "fold"), protocol)


def shuffle_batches(spark: SparkSession, data_dir: str, batch_size: int = 1024, seed: int = 0) -> DataFrame:
    """Batches of 1024 per role; training rows in a seeded order, evaluation rows by row_id."""
    roles = split_roles(spark, data_dir)
    return cut_batches(roles.select("row_id", "role"), "row_id", "role", batch_size=batch_size, seed=seed)


__all__ = [
    "vocab_display", "encode_numeric", "encode_categorical", "assemble_examples", "stratified_kfold",
    "scale_log_square", "scale_log_square_smooth", "scale_minmax", "scale_standard", "scale_folds", "quantile_edges",
    "quantile_edges_approx", "bucketize", "cardinality_report", "head_rows", "prepare_display_log",
    "prepare_display_log_bucketed", "split_roles", "shuffle_batches", "layout_from_sizes", "cut_lineage",
]
