"""Frequency vocabularies and field layouts.

Fit is: unpivot the categorical columns into (field_pos, value) pairs, count them in one shuffle (partial
aggregation collapses hot values on the map side), keep values over the threshold, rank them inside their field
with the bucketed global ranking of `ordering`, and lay the fields out in one id space. The fitted state is two
tables: the vocabulary (field_pos, field, value, cnt, feature_id) and the layout (field_pos, field, kind, size,
offset, fallback_id, feature_space). Neither is ever collected: only the layout, one row per declared field,
is read on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ctrkit.operators.ordering import positions
from ctrkit.session import cut_lineage
from ctrkit.spec import LayoutPolicy

VOCAB_SCHEMA = "field_pos int, field string, value string, cnt bigint, feature_id bigint"


def unpivot_fields(df: DataFrame, fields: Sequence[str], weight: Column | None = None,
                   keep: Sequence[str] = ()) -> DataFrame:
    """(keep..., field_pos, field, value[, weight]) with one row per input row and field, nulls included."""
    entries = F.array(*[
        F.struct(F.lit(i).alias("field_pos"), F.lit(name).alias("field"), F.col(name).cast("string").alias("value"))
        for i, name in enumerate(fields)])
    extra = [weight.alias("weight")] if weight is not None else []
    return df.select(*keep, F.inline(entries), *extra)


def value_counts(df: DataFrame, fields: Sequence[str], weight: Column | None = None,
                 include_missing: bool = True) -> DataFrame:
    """Count of every (field, value); all nulls of a field form one group with a null value."""
    long = unpivot_fields(df, fields, weight)
    if not include_missing:
        long = long.where(F.col("value").isNotNull())
    agg = F.sum("weight") if weight is not None else F.count(F.lit(1))
    return long.groupBy("field_pos", "field", "value").agg(agg.cast("long").alias("cnt"))


def _keep_condition(policy: LayoutPolicy, fields: Sequence[str]) -> Column:
    thresholds = F.create_map(*[x for i, f in enumerate(fields) for x in (F.lit(i), F.lit(policy.threshold(f)))])
    limit = F.element_at(thresholds, F.col("field_pos"))
    return F.col("cnt") > limit if policy.strict else F.col("cnt") >= limit


def fit_vocabulary(df: DataFrame, fields: Sequence[str], policy: LayoutPolicy,
                   weight: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Fit a vocabulary on the categorical `fields` of `df`; returns (vocabulary, layout).

    `weight` counts a row that many times (pre-aggregated copies). Values listed in `policy.missing_values`
    are treated as missing and not counted.
    """
    spark = df.sparkSession
    counts = value_counts(df, fields, weight, include_missing=False)
    if policy.missing_values:
        counts = counts.where(~F.col("value").isin(*policy.missing_values))
    kept = counts.where(_keep_condition(policy, fields))
    # Ranked kept values are pinned once; the layout (one row per field) and the ids both derive from them, so
    # the raw table is counted only once per fit.
    ranked = cut_lineage(positions(kept, ["field_pos"], [F.col("cnt").desc(), F.col("value").asc()], name="_pos"))

    field_rows = spark.createDataFrame([(i, f) for i, f in enumerate(fields)], "field_pos int, field string")
    per_field = ranked.groupBy("field_pos").agg(F.count(F.lit(1)).alias("_k"))
    layout = layout_from_sizes(
        field_rows.join(per_field, "field_pos", "left").select(
            "field_pos", "field", F.lit("categorical").alias("kind"),
            (F.coalesce("_k", F.lit(0)) + F.lit(policy.reserved)).cast("long").alias("size")),
        policy)
    vocab = ranked.join(F.broadcast(layout.select("field_pos", "offset")), "field_pos").select(
        F.col("field_pos").cast("int"), "field", "value", "cnt",
        (F.col("offset") + F.col("_pos") + F.lit(1 + policy.kept_shift)).cast("long").alias("feature_id"))
    return vocab, layout


def layout_from_sizes(sizes: DataFrame, policy: LayoutPolicy, numeric_first: DataFrame | None = None) -> DataFrame:
    """Offsets as the policy's start plus the sizes of all earlier fields; one row per field, tiny."""
    rows = sizes if numeric_first is None else numeric_first.unionByName(sizes)
    earlier = Window.orderBy("field_pos").rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy(F.lit(0))
    with_off = rows.select(
        "*", (F.lit(policy.start) + F.coalesce(F.sum("size").over(earlier), F.lit(0))).cast("long").alias("offset"))
    fallback = (F.lit(None).cast("long") if policy.fallback_shift is None
                else (F.col("offset") + F.lit(policy.fallback_shift)).cast("long"))
    cat = F.col("kind") == "categorical"
    out = with_off.select(
        F.col("field_pos").cast("int"), "field", "kind", F.col("size").cast("long"), "offset",
        F.when(cat, fallback).alias("fallback_id"),
        (F.lit(policy.start) + F.sum("size").over(total)).cast("long").alias("feature_space"))
    return out


def cardinality(df: DataFrame, fields: Sequence[str], policy: LayoutPolicy, large_limit: int = 10000) -> DataFrame:
    """Distinct, kept and rare values and missing rows per field; `large` flags fields over `large_limit` kept."""
    counts = value_counts(df, fields, include_missing=True)
    keep = _keep_condition(policy, fields)
    present = F.col("value").isNotNull()
    agg = counts.groupBy("field_pos", "field").agg(
        F.count_if(present).alias("distinct_values"),
        F.count_if(present & keep).alias("kept_values"),
        F.coalesce(F.sum(F.when(~present, F.col("cnt"))), F.lit(0)).alias("missing_rows"))
    return agg.select(
        F.col("field_pos").cast("int"), "field", F.col("distinct_values").cast("long"),
        F.col("kept_values").cast("long"),
        (F.col("distinct_values") - F.col("kept_values")).cast("long").alias("rare_values"),
        F.col("missing_rows").cast("long"), (F.col("kept_values") > large_limit).alias("large"))
