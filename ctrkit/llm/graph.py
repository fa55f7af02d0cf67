"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrkit.llm.batches import saved


def connected(links: DataFrame) -> DataFrame:
    """`node` and `root`, the smallest node it can reach, for every node of `links` (two long columns `a`, `b`).

    Each round links every node's larger neighbours, then its smaller ones, to the smallest node around it, until each
    node hangs on its root alone. This takes few rounds also for long chains. Every round is written to the shared folder; the
    driver only learns whether another one is needed.
    """
    edges = saved(_smaller_first(links), "links")
    while not _settled(edges):
        edges = saved(_to_smallest_below(_to_smallest_above(edges)), "links")
    roots = edges.select(F.col("b").alias("node"), F.col("a").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())


def _smaller_first(links: DataFrame) -> DataFrame:
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node hangs on one root, and roots hang on nothing."""
    ends = edges.select(F.col("a").alias("node"), F.lit(0).alias("hangs")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(1).alias("hangs")))
    return ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.count(F.lit(1)).alias("n")).where(
        "hangs > 1 OR (hangs = 1 AND n > 1)").isEmpty()


def _to_smallest_above(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node among it and all its neighbours."""
    least = edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("least"))
    # A node without smaller neighbours is itself the smallest; its links stay as they are.
    return edges.join(least, edges["a"] == least["node"], "left").select(
        F.coalesce("least", "a").alias("a"), "b").unionByName(
        least.select(F.col("least").alias("a"), F.col("node").alias("b"))).distinct()


def _to_smallest_below(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("b").agg(F.min("a").alias("least"))
    return _smaller_first(edges.join(least, "b").select(F.col("least").alias("a"), F.col("a").alias("b")).unionByName(
        least.select(F.col("least").alias("a"), "b")))
