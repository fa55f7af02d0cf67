"""Jobs on the headed mobile-ad log: 23 categorical fields (id and hour included), label at position 1.

Rows equal in id are exact copies; they stay separate examples, but fold assignment collapses them first so a
hot id never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ctrkit.functions.labels import LABEL_RULES, mobile_label
from ctrkit.operators import vocab_store
from ctrkit.operators.encode import encode_categorical
from ctrkit.operators.numeric import log_square
from ctrkit.operators.split import stratified_folds
from ctrkit.operators.vocab import fit_vocabulary
from ctrkit.operators.vocab import value_counts as count_values
from ctrkit.plans.common import fit_and_store, output_dir, write_read
from ctrkit.session import load_table
from ctrkit.sources.logs import mobile_ad_rows, normalize_mobile_nulls, normalize_nulls, read_mobile_ad_log
from ctrkit.spec import MOBILE_FIELDS, DatasetSpec, mobile_policy, shared_policy

FOLD_SEED = 2018
HOLDOUT_HOUR = "26092900"


def normalize_nulls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24 mobile columns with the nineteen missing-value tokens turned into nulls."""
    return normalize_mobile_nulls(spark, data_dir)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (field, value) of the 23 feature columns; a field's nulls form one group."""
    counts = count_values(read_mobile_ad_log(spark, data_dir), MOBILE_FIELDS)
    return counts.select("field", "value", "cnt")


def vocab_mobile(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    """Kept values (count >= 5 per column), ids from 0, rare and missing at each field's offset."""
    vocab, _ = fit_vocabulary(read_mobile_ad_log(spark, data_dir), MOBILE_FIELDS, mobile_policy(min_count))
    return vocab


def vocab_shared(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    """Shared layout over the mobile fields: ids from 1, one global rare id (1) and missing id (0)."""
    vocab, _ = fit_vocabulary(read_mobile_ad_log(spark, data_dir), MOBILE_FIELDS, shared_policy(min_count))
    return vocab


def _examples(raw: DataFrame, vocab: DataFrame, layout: DataFrame, policy, keep=("id",)) -> DataFrame:
    enc = encode_categorical(raw, MOBILE_FIELDS, vocab, layout, policy, index_name="feat_index",
                             value_name="feat_value", presence_values=True)
    return enc.select(*keep, "feat_index", "feat_value", mobile_label(F.col("raw_label")).alias("label"))


def prepare_mobile_ad_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mobile log -> encoded examples with presence values and ten stratified folds.

    Writes `vocabulary`, `layout` and `examples` (partitioned by fold) and returns the examples read back.
    """
    out_dir = output_dir(spark, "prepare_mobile_ad_log", out_dir)
    raw = read_mobile_ad_log(spark, data_dir)
    policy = mobile_policy()
    vocab, layout = fit_and_store(raw, MOBILE_FIELDS, policy, out_dir)
    ex = _examples(raw, vocab, layout, policy)
    ex = stratified_folds(write_read(ex, f"{out_dir}/encoded"), "id", "label", k=10, seed=FOLD_SEED, collapse_copies=True)
    written = write_read(ex, f"{out_dir}/examples", partition_by=["fold"])
    return written.select("id", "feat_index", "feat_value", "label", F.col("fold").cast("int"))


def encode_holdout(spark: SparkSession, data_dir: str, cutoff: str = HOLDOUT_HOUR,
                   out_dir: str | None = None, keep: tuple[str, ...] = ("id", "hour")) -> DataFrame:
    """Encode rows with hour >= cutoff under a vocabulary frozen on the earlier rows (null hour = fit data).

    The columns in `keep` stay beside the encoded ones."""
    out_dir = output_dir(spark, "encode_holdout", out_dir)
    raw = read_mobile_ad_log(spark, data_dir)
    late = F.col("hour") >= F.lit(cutoff)
    policy = mobile_policy()
    vocab, layout = fit_and_store(raw.where(~F.coalesce(late, F.lit(False))), MOBILE_FIELDS, policy, out_dir)
    return encode_frozen(raw.where(late), f"{out_dir}/vocabulary", f"{out_dir}/layout", keep)


def encode_frozen(rows: DataFrame, vocab_path: str | None, layout_path: str | None,
                  keep: tuple[str, ...] = ("id", "hour")) -> DataFrame:
    """Encode mobile rows with a stored vocabulary; unseen or rare values get the field's rare id."""
    if not vocab_path or not layout_path:
        raise ValueError("no fitted vocabulary: fit one before encoding held-out rows")
    spark = rows.sparkSession
    try:
        vocab = spark.read.parquet(vocab_path)
        layout = spark.read.parquet(layout_path)
    except Exception as exc:
        raise ValueError(f"no fitted vocabulary at {vocab_path}") from exc
    return _examples(rows, vocab, layout, mobile_policy(), keep=keep)


def refresh_vocabulary(spark: SparkSession, data_dir: str, cutoff: str = HOLDOUT_HOUR, until: str | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Fit a vocabulary on the rows before `cutoff`, then add the newly frequent values of each later day, so that a stored model stays valid.

    The vocabulary is written after each day. With the `out_dir` of an earlier run, only days after its last are read. Days after
    `until` are left for a later run.
    """
    out_dir = output_dir(spark, "refresh_vocabulary", out_dir)
    log = load_table(spark, data_dir, "mobile_ad_log", spread=True)
    late, day = F.coalesce(F.col("hour") >= F.lit(cutoff), F.lit(False)), F.substring("hour", 1, 6)
    if not vocab_store.steps(spark, out_dir):
        vocab_store.start(mobile_ad_rows(log).where(~late), MOBILE_FIELDS, mobile_policy(), out_dir)
    last = vocab_store.steps(spark, out_dir)[-1]["step"]
    days = mobile_ad_rows(log).where(late).select(day.alias("day")).where(F.col("day") > last).distinct()
    for name in sorted(r["day"] for r in days.collect()):  # one short text a day
        if until is None or name <= until:
            # The raw hour is compared first: that condition reaches the file scan.
            rows = mobile_ad_rows(log.where(F.col("hour").startswith(name))).where(late & (day == name))
            vocab_store.add(rows, MOBILE_FIELDS, name, out_dir)
    return vocab_store.vocabulary(spark, out_dir).select("field", "value", "feature_id", F.col("added").alias("added_day"), "cnt")


# The declared spec of the extension example: four mobile columns, presence layout, minimum count 5.
CUSTOM_SPEC = DatasetSpec(name="mobile_custom", label="click", categorical=("site_id", "app_id", "device_model", "hour"),
                          label_rule="mobile", key="id", policy=mobile_policy(5))


def prepare_dataset(df: DataFrame, spec: DatasetSpec, out_dir: str) -> DataFrame:
    """Standard load -> fit -> encode -> save flow for any table and a declared spec.

    Missing-value tokens of categorical fields are normalised, the vocabulary is fitted with the spec's layout, and
    `vocabulary`, `layout` and `examples` are written under out_dir. Returns the examples read back.
    """
    return write_read(encode_declared(df, spec, out_dir), f"{out_dir}/examples")


def encode_declared(df: DataFrame, spec: DatasetSpec, out_dir: str) -> DataFrame:
    """Keys, `feat_index`, `feat_value` and `label` of every row, numeric fields first.

    Numeric field i (from 0) has id i + 1 and its own value, 0.0 if null or not a number; categorical ids start after
    them. A numeric field that is stored as text is an error.
    """
    spec.validate(df.columns)
    text = [c for c in spec.numeric if not isinstance(df.schema[c].dataType, NumericType)]
    if text:
        raise ValueError(f"spec {spec.name!r} declares numeric fields that aren't numbers: {text}")
    policy = spec.policy.with_start(max(spec.policy.start, len(spec.numeric) + 1)) if spec.numeric else spec.policy
    numbers = [F.nanvl(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)) for c in spec.numeric]
    label = F.coalesce((F.col(spec.label) == spec.label_value).cast("int"), F.lit(0)) if spec.label_value is not None \
        else LABEL_RULES[spec.label_rule](F.col(spec.label).cast("string"))
    values = normalize_nulls(df.select(*[F.col(c).cast("string").alias(f"_c{i}") for i, c in enumerate(spec.categorical)],
                                       F.struct(*[F.col(c) for c in spec.keys], label.alias("label"),
                                                F.array(*numbers).cast("array<double>").alias("_numbers")).alias("_row")))
    raw = values.select("_row", *[F.col(f"_c{i}").alias(c) for i, c in enumerate(spec.categorical)])
    ids = F.array(*[F.lit(i + 1) for i in range(len(spec.numeric))]).cast("array<bigint>")
    if spec.categorical:
        vocab, layout = fit_and_store(raw, spec.categorical, policy, out_dir)
        raw = encode_categorical(raw, spec.categorical, vocab, layout, policy, index_name="_index", value_name="_value",
                                 presence_values=True)
    else:
        raw = raw.select("_row", F.array().cast("array<bigint>").alias("_index"), F.array().cast("array<double>").alias("_value"))
    return raw.select(*[F.col(f"_row.{c}").alias(c) for c in spec.keys], F.concat(ids, "_index").alias("feat_index"),
                      F.concat("_row._numbers", "_value").alias("feat_value"), F.col("_row.label").alias("label"))


#: Order lines as examples: which ones are returned, by their amounts, part, supplier and state.
ORDER_LINES = DatasetSpec(
    name="order_lines", label="l_returnflag", label_value="R", key=("l_orderkey", "l_linenumber"), policy=mobile_policy(5),
    numeric=("l_quantity", "l_extendedprice", "l_discount", "l_tax"), categorical=("l_partkey", "l_suppkey", "l_linestatus"))


def prepare_typed_table(spark: SparkSession, data_dir: str, spec: DatasetSpec = ORDER_LINES, table: str = "lineitem",
                        out_dir: str | None = None) -> DataFrame:
    """A typed table with numeric and categorical fields -> encoded, log-scaled examples in ten folds.

    Writes `vocabulary`, `layout` and `examples` (partitioned by fold) and returns the examples read back.
    """
    out_dir = output_dir(spark, "prepare_typed_table", out_dir)
    ex = write_read(encode_declared(load_table(spark, data_dir, table), spec, out_dir), f"{out_dir}/encoded")
    n = len(spec.numeric)
    scaled = F.transform("feat_value", lambda v, i: F.when(i < n, log_square(v)).otherwise(v))
    keyed = ex.withColumn("_key", F.xxhash64(*ex.columns))
    folded = stratified_folds(keyed, "_key", "label", k=10, seed=FOLD_SEED, collapse_copies=True)
    columns = [*spec.keys, "feat_index", "feat_value", "feat_value_scaled", "label", "fold"]
    written = write_read(folded.withColumn("feat_value_scaled", scaled).select(*columns), f"{out_dir}/examples",
                         partition_by=["fold"])
    return written.select(*columns[:-1], F.col("fold").cast("int"))


def prepare_custom(spark: SparkSession, data_dir: str, spec: DatasetSpec = CUSTOM_SPEC,
                   out_dir: str | None = None) -> DataFrame:
    """The extension point: a user-declared spec over the mobile log through the standard flow."""
    out_dir = output_dir(spark, "prepare_custom", out_dir)
    return prepare_dataset(load_table(spark, data_dir, "mobile_ad_log"), spec, out_dir)
