"""Global positions and running sums without a single-partition window.

A window ordered over a whole table (or over one field or one class) runs in one task. Here the rows are first
cut into order-preserving buckets; each bucket's totals form a small table whose prefix sums give the bucket's
starting offset, and a window partitioned by (part, bucket) finishes the job in parallel. Buckets come either
from a caller's order-preserving expression (uniform hashes, score bins) or from Spark's sampled range
partitioning, which is then pinned with a reliable checkpoint so every branch of the plan sees the same cut.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ctrkit.session import cut_lineage

BUCKET = "_bucket"


def _order_exprs(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def sums_before(
    df: DataFrame,
    part: Sequence[str],
    order: Sequence[str | Column],
    weights: Mapping[str, Column | str],
    bucket: Column | None = None,
    n_buckets: int | None = None,
    tasks: int | None = None,
    ungrouped: DataFrame | None = None,
) -> DataFrame:
    """Add `<name>_before` = sum of each weight over rows strictly earlier in `order` within `part`.

    `order` must be a total order within a part (ties would make the split among them arbitrary). With
    weights {'rows': F.lit(1)} the result is the 0-based position. `bucket`, when given, must never decrease
    along `order` inside a part. `tasks` is the number of tasks that the buckets are dealt out to; Spark's setting by default.
    `ungrouped` has the same columns and sums as `df` and is cheaper to read, such as the stored rows that `df` groups; it needs a `bucket`.
    """
    spark = df.sparkSession
    part = list(part)
    order_cols = _order_exprs(order)
    wcols = {name: (F.col(w) if isinstance(w, str) else w) for name, w in weights.items()}
    tmp = {name: f"_w_{name}" for name in wcols}
    weighted = [wcols[n].cast("double" if _is_fractional(df, wcols[n]) else "long").alias(tmp[n]) for n in wcols]
    base = df.select("*", *weighted)
    if bucket is not None:
        keyed = base.withColumn(BUCKET, bucket)
    else:
        n = n_buckets or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
        keyed = base.repartitionByRange(n, *[F.col(p) for p in part], *order_cols).withColumn(
            BUCKET, F.spark_partition_id())
        keyed = cut_lineage(keyed)

    # The totals need only the part, the order and the weights, and are summed before they are shuffled. `df` is read
    # once for them and once for the rows, so callers store a costly `df` first.
    in_bucket = Window.partitionBy(*part, BUCKET).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    dealt = keyed.repartition(tasks, *part, BUCKET) if tasks else keyed
    local = dealt.select(
        "*", *[F.coalesce(F.sum(tmp[n]).over(in_bucket), F.lit(0)).alias(f"_loc_{n}") for n in wcols])
    summed = keyed if ungrouped is None else ungrouped.select("*", *weighted).withColumn(BUCKET, bucket)
    totals = summed.groupBy(*part, BUCKET).agg(*[F.sum(tmp[n]).alias(tmp[n]) for n in wcols])
    before_bucket = Window.partitionBy(*part).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *part, BUCKET, *[F.coalesce(F.sum(tmp[n]).over(before_bucket), F.lit(0)).alias(f"_off_{n}") for n in wcols])

    joined = local.join(offsets, on=[*part, BUCKET], how="inner")
    out = joined.select(
        *df.columns, *[(F.col(f"_off_{n}") + F.col(f"_loc_{n}")).alias(f"{n}_before") for n in wcols])
    return out


def _is_fractional(df: DataFrame, c: Column) -> bool:
    dtype = df.select(c).schema.fields[0].dataType.typeName()
    return dtype in ("double", "float", "decimal")


def positions(df: DataFrame, part: Sequence[str], order: Sequence[str | Column], bucket: Column | None = None,
              n_buckets: int | None = None, name: str = "pos") -> DataFrame:
    """0-based position of each row in `order` within `part`, as column `name`."""
    out = sums_before(df, part, order, {"rows": F.lit(1)}, bucket=bucket, n_buckets=n_buckets)
    return out.withColumnRenamed("rows_before", name)
