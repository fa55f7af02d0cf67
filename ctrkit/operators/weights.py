"""Model weight tables: (name, row, vec, trainable), one row per matrix row, stored as Parquet with a config.

Embedding tables have one row per feature id and can be as large as the feature space, so they are generated,
stored and joined as distributed tables. Dense layers are small (bounded by layer widths) and are read to the
driver only to be written into expressions or broadcast to Python workers.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrkit.functions.hashing import stand_in_weight, stand_in_weight_py

WEIGHT_SCHEMA = "name string, row bigint, vec array<double>, trainable boolean"
EMBEDDING_TABLES = ("embedding", "linear")


def stand_in_table(spark: SparkSession, name: str, rows: int, width: int, trainable: bool = True) -> DataFrame:
    """Rows 0..rows-1 of width `width`; entry j (row-major) is (h(name, j) mod 2001 - 1000) / 5000."""
    r = spark.range(rows).withColumnRenamed("id", "row")
    vec = F.array(*[stand_in_weight(name, F.col("row") * width + c) for c in range(width)])
    return r.select(F.lit(name).alias("name"), F.col("row").cast("long"), vec.alias("vec"),
                    F.lit(trainable).alias("trainable"))


def stand_in_matrix(name: str, rows: int, cols: int) -> np.ndarray:
    """A small dense stand-in matrix on the driver (row-major positions)."""
    return np.array([[stand_in_weight_py(name, i * cols + j) for j in range(cols)] for i in range(rows)])


def neutral_norm(cols: int) -> np.ndarray:
    """Statistics of a batch normalisation that changes nothing: mean 0, variance 1, scale 1, shift 0."""
    return np.repeat([[0.0], [1.0], [1.0], [0.0]], cols, axis=1)


def dense_tables(spark: SparkSession, matrices: Mapping[str, np.ndarray], trainable: bool = True) -> DataFrame:
    """Several small dense layers as one weight table."""
    rows = []
    for name, matrix in matrices.items():
        m = np.atleast_2d(np.asarray(matrix, dtype=float))
        rows.extend((name, i, [float(x) for x in m[i]], trainable) for i in range(m.shape[0]))
    return spark.createDataFrame(rows, WEIGHT_SCHEMA)


def save_model(weights: DataFrame, config: Mapping, path: str) -> None:
    """Weights to `path/weights` (Parquet) and the configuration as one JSON record to `path/config`."""
    weights.write.mode("errorifexists").parquet(f"{path}/weights")
    spark = weights.sparkSession
    spark.createDataFrame([(json.dumps(dict(config), sort_keys=True),)], "config string").coalesce(1) \
        .write.mode("errorifexists").text(f"{path}/config")


def load_model(spark: SparkSession, path: str) -> tuple[DataFrame, dict]:
    """(weights, config) from a saved model folder."""
    weights = spark.read.parquet(f"{path}/weights")
    config = json.loads(spark.read.text(f"{path}/config").first()[0])
    return weights, config


def dense_matrices(weights: DataFrame, names: Sequence[str]) -> dict[str, np.ndarray]:
    """Several small dense layers read in one pass."""
    rows = weights.where(F.col("name").isin(*names)).select("name", "row", "vec").collect()
    grouped: dict[str, list] = {n: [] for n in names}
    for r in rows:
        grouped[r["name"]].append((r["row"], r["vec"]))
    missing = [n for n, v in grouped.items() if not v]
    if missing:
        raise KeyError(f"model has no tables {missing}")
    return {n: np.array([v for _, v in sorted(rs)], dtype=float) for n, rs in grouped.items()}


def weight_stats(weights: DataFrame, step: int = 0, bins: int = 10) -> DataFrame:
    """Per table: n, mean, population std, min, max and a `bins`-bin equal-width histogram (last bin closed)."""
    x = weights.select("name", F.explode("vec").alias("x"))
    stats = x.groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"),
                                  F.stddev_pop("x").alias("std"), F.min("x").alias("min"), F.max("x").alias("max"))
    width = (F.col("max") - F.col("min")) / bins
    b = F.when(F.col("max") == F.col("min"), F.lit(0)).otherwise(
        F.least(F.floor((F.col("x") - F.col("min")) / width), F.lit(bins - 1))).cast("int")
    counts = x.join(stats.select("name", "min", "max"), "name").groupBy("name", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("c"))
    hist = counts.groupBy("name").agg(F.map_from_entries(F.collect_list(F.struct("bin", "c"))).alias("_h"))
    out = stats.join(hist, "name")
    return out.select("name", F.lit(step).cast("int").alias("step"), F.col("n").cast("long"), "mean", "std", "min",
                      "max", F.transform(F.sequence(F.lit(0), F.lit(bins - 1)),
                                         lambda i: F.coalesce(F.element_at(F.col("_h"), i), F.lit(0)).cast("long"))
                      .alias("hist"))


def parameter_counts(weights: DataFrame, embedding_tables: Sequence[str] = EMBEDDING_TABLES) -> DataFrame:
    """total entries, and trainable entries outside the embedding tables."""
    size = F.size("vec")
    return weights.agg(
        F.sum(size).cast("long").alias("total"),
        F.coalesce(F.sum(F.when(F.col("trainable") & ~F.col("name").isin(*embedding_tables), size)), F.lit(0))
        .cast("long").alias("trainable_dense"))
