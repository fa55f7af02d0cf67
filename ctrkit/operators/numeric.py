"""Numeric fields: fixed-id encoding, log and affine rescaling, exact and approximate quantile edges, buckets.

Fitted numeric state is tiny and bounded by the field count (13 min/max pairs, at most B + 1 edges per field),
so it is read on the driver once and written into the transform as literals; the transform then runs inside
whole-stage code generation with no join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctrkit.functions.text import parse_decimal
from ctrkit.operators.ordering import sums_before


def numeric_values(df: DataFrame, fields: Sequence[str], missing_as_zero: bool = True) -> Column:
    """Array of parsed values; unparseable or missing is 0.0 (or null when `missing_as_zero` is False)."""
    vals = [parse_decimal(F.col(f)) for f in fields]
    if missing_as_zero:
        vals = [F.coalesce(v, F.lit(0.0)) for v in vals]
    return F.array(*vals)


def numeric_index(n_fields: int) -> Column:
    """Fixed ids 1..n of the numeric fields."""
    return F.array(*[F.lit(i + 1).cast("long") for i in range(n_fields)])


def log_square(x: Column) -> Column:
    """floor(ln(x)^2) above 2, x otherwise."""
    return F.when(x > 2, F.floor(F.pow(F.log(x), 2)).cast("double")).otherwise(x)


def log_square_smooth(x: Column) -> Column:
    """ln(x)^2 above 2, x otherwise."""
    return F.when(x > 2, F.pow(F.log(x), 2)).otherwise(x)


# ---------------------------------------------------------------------------------------------------------------
# Affine scalers: fit -> small table, transform -> literals


def fit_minmax(values: DataFrame, array_col: str, n_fields: int, by: Sequence[str] = ()) -> DataFrame:
    """Per field min and max over all rows, or over each group of `by`: (by..., field_pos, min, max)."""
    ex = values.select(*by, F.posexplode(array_col).alias("field_pos", "x"))
    return ex.groupBy(*by, "field_pos").agg(F.min("x").alias("min"), F.max("x").alias("max")).orderBy(*by, "field_pos")


def fit_standard(values: DataFrame, array_col: str, n_fields: int, by: Sequence[str] = ()) -> DataFrame:
    """Per field mean and population standard deviation, as in `fit_minmax`: (by..., field_pos, mean, sd)."""
    ex = values.select(*by, F.posexplode(array_col).alias("field_pos", "x"))
    return ex.groupBy(*by, "field_pos").agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("sd")).orderBy(*by, "field_pos")


def minmax(arr: Column, lo: Column, hi: Column) -> Column:
    """Each value's place between its field's bounds; 0 where these are equal."""
    return F.transform(arr, lambda x, i: F.when(F.get(hi, i) == F.get(lo, i), F.lit(0.0))
                       .otherwise((x - F.get(lo, i)) / (F.get(hi, i) - F.get(lo, i))))


def standard(arr: Column, mu: Column, sd: Column) -> Column:
    """Each value standardised and shifted by one; 1 for a constant field."""
    return F.transform(arr, lambda x, i: F.when(F.get(sd, i) == 0, F.lit(1.0))
                       .otherwise((x - F.get(mu, i)) / F.get(sd, i) + F.lit(1.0)))


def _literals(fitted: DataFrame, names: Sequence[str]) -> list[Column]:
    rows = fitted.orderBy("field_pos").collect()
    return [F.array(*[F.lit(float(r[n])) for r in rows]) for n in names]


def apply_minmax(arr: Column, fitted: DataFrame) -> Column:
    return minmax(arr, *_literals(fitted, ("min", "max")))


def apply_standard(arr: Column, fitted: DataFrame) -> Column:
    return standard(arr, *_literals(fitted, ("mean", "sd")))


#: How each affine scaler is fitted and applied, and what it stores for a field.
SCALERS = {"minmax": (fit_minmax, minmax, ("min", "max")), "standard": (fit_standard, standard, ("mean", "sd"))}


def apply_by(df: DataFrame, array_col: str, fitted: DataFrame, by: str, method: str, name: str = "scaled") -> DataFrame:
    """`df` with its values scaled as fitted for their group of `by` (a fold, say): few groups, so the fit is sent to every task."""
    _, scale, (a, b) = SCALERS[method]
    each = fitted.groupBy(F.col(by).alias("_by")).agg(F.array_sort(F.collect_list(F.struct("field_pos", a, b))).alias("_fit"))
    joined = df.join(F.broadcast(each), F.col(by) == F.col("_by"))
    return joined.withColumn(name, scale(F.col(array_col), F.col("_fit")[a], F.col("_fit")[b])).drop("_by", "_fit")


# ---------------------------------------------------------------------------------------------------------------
# Quantile edges


def _lerp(lo: Column, hi: Column, t: Column) -> Column:
    """Linear interpolation in the two-sided form that is exact at both ends."""
    d = hi - lo
    return F.when(t >= 0.5, hi - d * (F.lit(1.0) - t)).otherwise(lo + d * t)


def quantile_edges(values: DataFrame, fields: Sequence[str], buckets: int = 100) -> DataFrame:
    """Exact edges per field: the B + 1 interpolated quantiles j/B of the present values, deduplicated.

    Distributed: a value histogram (one shuffle with map-side combine), its running counts from the bucketed
    ordering, and for each distinct value the range of quantile indices j whose interpolation positions it
    covers, found by integer arithmetic; no sort of the raw values and no range join.
    `values` holds one double column per field name (null = missing).
    """
    B = int(buckets)
    long = values.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("field_pos"), F.col(f).cast("double").alias("x")) for i, f in enumerate(fields)])))
    hist = long.where(F.col("x").isNotNull() & ~F.isnan("x")).groupBy("field_pos", "x").agg(
        F.count(F.lit(1)).alias("cnt"))
    run = sums_before(hist, ["field_pos"], [F.col("x").asc()], {"c": F.col("cnt")})
    tot = hist.groupBy("field_pos").agg(F.sum("cnt").alias("n"))
    ranges = run.join(tot, "field_pos").select(
        "field_pos", "x", F.col("c_before").alias("start"), (F.col("c_before") + F.col("cnt") - 1).alias("end"), "n")
    m = F.col("n") - 1  # positions run 0..n-1, quantile j sits at (n-1)*j/B
    # j with floor(m*j/B) in [start-1, end]: the value serves as the lower or the upper neighbour.
    j_lo = F.when(m == 0, F.lit(0)).otherwise(
        F.greatest(F.lit(0), F.ceil((F.col("start") - 1) * B / m).cast("long")))
    j_hi = F.when(m == 0, F.lit(B)).otherwise(
        F.least(F.lit(B), F.floor(((F.col("end") + 1) * B - 1) / m).cast("long")))
    cover = ranges.where(j_lo <= j_hi).select(
        "field_pos", "x", "start", "end", "n", F.explode(F.sequence(j_lo, j_hi)).alias("j"))
    p = (F.col("n") - 1) * F.col("j")
    lo_pos = F.floor(p / B).cast("long")
    cover = cover.select("field_pos", "j", "x", "n", lo_pos.alias("lo_pos"), F.pmod(p, F.lit(B)).alias("rem"),
                         "start", "end")
    is_lo = (F.col("lo_pos") >= F.col("start")) & (F.col("lo_pos") <= F.col("end"))
    is_hi = (F.col("lo_pos") + 1 >= F.col("start")) & (F.col("lo_pos") + 1 <= F.col("end"))
    per_j = cover.groupBy("field_pos", "j").agg(
        F.min(F.when(is_lo, F.col("x"))).alias("lo"), F.min(F.when(is_hi, F.col("x"))).alias("hi"),
        F.first("rem").alias("rem"))
    t = F.col("rem").cast("double") / F.lit(float(B))
    edge = F.when((F.col("rem") == 0) | F.col("hi").isNull(), F.col("lo")).otherwise(_lerp(F.col("lo"), F.col("hi"), t))
    edges = per_j.select("field_pos", edge.alias("edge")).groupBy("field_pos").agg(
        F.array_sort(F.array_distinct(F.collect_list("edge"))).alias("edges"))
    names = values.sparkSession.createDataFrame([(i, f) for i, f in enumerate(fields)], "field_pos int, field string")
    return names.join(edges, "field_pos", "left").select(
        F.col("field_pos").cast("int"), "field",
        F.coalesce("edges", F.array().cast("array<double>")).alias("edges")).orderBy("field_pos")


def quantile_edges_approx(values: DataFrame, fields: Sequence[str], buckets: int = 100,
                          accuracy: int = 20000) -> DataFrame:
    """Approximate edges in bounded memory: one pass for counts, one pass of quantile sketches.

    For quantile j/B at position (n-1)j/B the sketch is asked for the two neighbouring ranks and the result is
    interpolated, so with a rank error of n/accuracy the edge stays within the exact quantiles at j/B -+ 0.001.
    The first and last edges are the exact minimum and maximum.
    """
    B = int(buckets)
    spark = values.sparkSession
    cols = {f: F.when(~F.isnan(F.col(f).cast("double")), F.col(f).cast("double")) for f in fields}
    stats = values.agg(*[x for f in fields for x in (
        F.count(cols[f]).alias(f"n_{f}"), F.min(cols[f]).alias(f"lo_{f}"), F.max(cols[f]).alias(f"hi_{f}"))]).first()
    sketches, plans = [], {}
    for f in fields:
        n = int(stats[f"n_{f}"])
        if n == 0:
            continue
        m = n - 1
        ranks = sorted({r for j in range(B + 1) for r in ((m * j) // B, min((m * j) // B + 1, m))})
        probs = [min((r + 0.5) / n, 1.0) for r in ranks]
        plans[f] = (n, ranks)
        sketches.append(F.percentile_approx(cols[f], probs, accuracy).alias(f"q_{f}"))
    got = values.agg(*sketches).first() if sketches else None
    rows = []
    for i, f in enumerate(fields):
        if f not in plans:
            rows.append((i, f, []))
            continue
        n, ranks = plans[f]
        m = n - 1
        at = dict(zip(ranks, [float(v) for v in got[f"q_{f}"]]))
        at[0] = float(stats[f"lo_{f}"])
        at[m] = float(stats[f"hi_{f}"])
        out = []
        for j in range(B + 1):
            pos, rem = divmod(m * j, B)
            lo = at[pos]
            if rem == 0 or pos + 1 > m:
                out.append(lo)
                continue
            hi = at[pos + 1]
            t = rem / B
            out.append(hi - (hi - lo) * (1 - t) if t >= 0.5 else lo + (hi - lo) * t)
        rows.append((i, f, sorted({v for v in out if not math.isnan(v)})))
    return spark.createDataFrame(rows, "field_pos int, field string, edges array<double>")


def bucket_ids(x: Column, edges: list[float]) -> Column:
    """Local bucket id: 0 for missing, else 1 + number of interior edges <= x."""
    interior = edges[1:-1] if len(edges) > 2 else []
    if not edges:
        return F.lit(0)
    if not interior:
        return F.when(x.isNull(), F.lit(0)).otherwise(F.lit(1))
    arr = F.array(*[F.lit(float(e)) for e in interior])
    return F.when(x.isNull(), F.lit(0)).otherwise(F.size(F.filter(arr, lambda e: e <= x)) + 1)


def bucket_field_size(edges: list[float]) -> int:
    """Ids a bucketed field uses: missing plus one per bucket (a constant field has one bucket)."""
    if not edges:
        return 1
    return 1 + max(len(edges) - 1, 1)


def collect_edges(edges: DataFrame) -> dict[int, list[float]]:
    """Edges on the driver: at most B + 1 doubles per field."""
    return {int(r["field_pos"]): list(r["edges"] or []) for r in edges.collect()}
