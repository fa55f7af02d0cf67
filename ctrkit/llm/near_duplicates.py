"""Near-duplicate documents: one-permutation MinHash finds candidates, full shingle sets confirm them.

A document's shingles are hashed once. The hash range is cut into bins and the smallest hash of each bin is kept; an empty bin
borrows from a full one, chosen by a hash of both, so that equal bins stay as likely as equal shingles are. Eight bins make a
band. Documents that agree in a band share a bucket, and each is linked to the bucket's first one alone: a bucket
of n documents gives n - 1 candidate links, not n squared.

A chain of candidate links bounds a cluster of documents that may be alike. Within a cluster, sets are compared in full, in tiles of
a bounded number of documents. So a link isn't lost because the first document of a bucket happened to be unlike the
others. With 64 bands, two documents that share 80 % of their shingles are missed with a chance of 8 in a million.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrkit.llm.batches import hashes, map_slices, saved, saved_for_now, words_of
from ctrkit.llm.graph import connected

BANDS, ROWS = 64, 8
BINS = BANDS * ROWS
PERCENT = 80
SHINGLE_WORDS = 2
#: Most documents, and most shingles, on one side of a tile.
TILE_DOCS, TILE_SHINGLES = 1024, 1_000_000
#: Up to so many members of clusters (some 30 bytes each) are sent to every task instead of moving all texts.
SENT_MEMBERS = 2_000_000
#: Shingles compared at once within a tile.
COLUMNS = 2048
_ODD = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(_ODD[1])
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of `words` words; of the whole text if it has fewer."""
    h = hashes(words_of(text))
    width = min(words, len(h))
    if not width:
        return h
    runs = np.zeros(len(h) - width + 1, dtype=np.uint64)
    for i in range(width):
        runs = runs * np.uint64(_ODD[0]) + h[i:len(h) - width + 1 + i]
    return np.unique(_mixed(runs + np.uint64(width)))


#: For each pair of bins, how far the second is from lending to the first.
DISTANCE = (_mixed(np.arange(1, BINS * BINS + 1, dtype=np.uint64) * np.uint64(_ODD[2])) >> np.uint64(32)).astype(
    np.uint32).reshape(BINS, BINS)


def band_keys(found: np.ndarray) -> np.ndarray:
    """The buckets of a set of shingles, one for each band."""
    bins = (found >> np.uint64(64 - int(math.log2(BINS)))).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    full = bins[first]
    least = np.zeros(BINS, dtype=np.uint64)
    least[full] = found[first]
    if len(full) < BINS:
        empty = np.setdiff1d(np.arange(BINS), full, assume_unique=True)
        least[empty] = least[full[DISTANCE[np.ix_(empty, full)].argmin(axis=1)]]
    keys = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(_ODD[2])
    for column in least.reshape(BANDS, ROWS).T:
        keys = _mixed(keys * np.uint64(_ODD[0]) + column)
    return keys.view(np.int64)


def sketches(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """`doc_id`, `n_shingles`, `node` (a hash of the set; null for an empty set or a null id) and `bands`."""

    def start():
        def sketch(ids, texts):
            sets = [shingles(t, words) for t in texts]
            live = [len(s) and i is not None for i, s in zip(ids, sets)]
            return (ids, list(map(len, sets)), [node_of(s) if ok else None for ok, s in zip(live, sets)],
                    [band_keys(s) if ok else [] for ok, s in zip(live, sets)])

        return sketch

    return map_slices(docs.select("doc_id", F.col("text")), start,
                      "doc_id long, n_shingles long, node long, bands array<long>")


def node_of(found: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(found.tobytes()) - 2 ** 63


def candidate_links(sketched: DataFrame) -> DataFrame:
    """Each bucket's star: its smallest node `a` linked to every other node `b` in it. Equal sets are one node."""
    buckets = sketched.where(F.col("node").isNotNull()).select("node", "bands").dropDuplicates(["node"]).select(
        "node", F.explode("bands").alias("bucket"))
    hubs = buckets.groupBy("bucket").agg(F.min("node").alias("a"), F.max("node").alias("_last")).where("a < _last")
    return buckets.join(hubs, "bucket").where("node != a").select("a", F.col("node").alias("b")).distinct()


def alike(sets: list[np.ndarray], others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of the first list share `percent` of the union with which of the second, counted in full."""
    sizes = np.array(list(map(len, sets))), np.array(list(map(len, others)))
    every = np.concatenate([*sets, *others])
    owner = np.repeat(np.arange(len(sets) + len(others)), np.concatenate(sizes))
    _, column, uses = np.unique(every, return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    column = (np.cumsum(uses > 1) - 1)[column[shared]]
    owner = owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    both = np.zeros((len(sets), len(others)), dtype=np.float64)
    last = int(column[-1]) + 1 if len(column) else 0
    for low in range(0, last, COLUMNS):
        part = slice(*np.searchsorted(column, [low, low + COLUMNS]))
        has = np.zeros((len(sets) + len(others), min(COLUMNS, last - low)), dtype=np.float32)
        has[owner[part], column[part] - low] = 1
        both += has[:len(sets)] @ has[len(sets):].T
    return 100 * both >= percent * (sizes[0][:, None] + sizes[1][None, :] - both)


def confirmed_links(docs: DataFrame, sketched: DataFrame, clusters: DataFrame, percent: int, words: int) -> DataFrame:
    """Links `a`, `b` between nodes whose full sets are alike: enough of them to join all that are."""
    one_each = sketched.where(F.col("node").isNotNull()).groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    members = saved(one_each.join(clusters, "node"), "cluster-members")
    n_members = members.count()
    packs = max(1, n_members // TILE_DOCS)
    parts = members.groupBy("root").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / TILE_DOCS, F.sum("n_shingles") / TILE_SHINGLES)).cast("int").alias("parts"))
    wanted = members.join(parts, "root").select(F.col("doc_id").alias("_id"), "node", "root", "parts")
    wanted = F.broadcast(wanted) if n_members <= SENT_MEMBERS else wanted

    def start():
        def sets(ids, texts, nodes, *more):
            found = [shingles(t, words) for t in texts]
            # Should several rows have this id, the one with the node's set is meant.
            right = [i for i, s in enumerate(found) if node_of(s) == nodes[i]]
            return [[c[i] for i in right] for c in (nodes, *more)] + [[found[i].tobytes() for i in right]]

        return sets

    with_sets = map_slices(
        docs.select("doc_id", F.col("text")).join(wanted, F.col("doc_id") == F.col("_id")).select(
            "doc_id", "text", "node", "root", "parts"), start, "node long, root long, parts int, found binary")
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    tiles = with_sets.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    # Small clusters are read many at a time; a large one is cut into tiles of two parts each.
    keyed = tiles.select(
        F.when(F.col("parts") == 1, F.pmod(F.xxhash64("root"), F.lit(packs))).otherwise(F.col("root")).alias("pack"),
        F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "root", "node", "found")

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["root", "node"], ignore_index=True)
        nodes, low, high = rows["node"].to_numpy(), rows["low"].iat[0], rows["high"].iat[0]
        sets = [np.frombuffer(x, dtype=np.uint64) for x in rows["found"]]
        in_low = rows["part"].to_numpy() == low
        edges = np.flatnonzero(np.diff(rows["root"].to_numpy(), prepend=np.nan, append=np.nan) != 0)
        links = []
        for a, b in zip(edges, edges[1:]):
            at = np.arange(a, b)
            one, other = at[in_low[at]], at if low == high else at[~in_low[at]]
            if len(one) and len(other):
                x, y = np.nonzero(alike([sets[i] for i in one], [sets[i] for i in other], percent))
                links.append(_star(nodes[one[x]], nodes[other[y]]))
        return pd.DataFrame(np.concatenate([*links, np.zeros((0, 2), dtype=np.int64)]), columns=["a", "b"])

    return keyed.groupBy("pack", "low", "high").applyInPandas(link, "a long, b long")


def _star(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The links of a tile, reduced to one from each node to the smallest it can reach."""
    names, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    root, before = np.arange(len(names)), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, left, before[right])
        np.minimum.at(root, right, root[left])
        root = root[root]
    away = np.flatnonzero(root != np.arange(len(names)))
    return np.stack([names[root[away]], names[away]], axis=1)


def components(docs: DataFrame, percent: int = PERCENT, words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: `doc_id`, `n_shingles`, `component_id` (the smallest id it is linked with) and `kept`.

    Two documents are linked if they share `percent` of the union of their shingles. A text that is null or has no words has an empty
    set and is linked with nothing. Repeated rows are copies of each other. A row without `doc_id` has no component.
    """
    with saved_for_now(sketches(docs, words), "sketches") as sketched:
        clusters = connected(candidate_links(sketched))
        sketched = saved(sketched.drop("bands"), "sets")
    links = saved(confirmed_links(docs, sketched, clusters, percent, words), "confirmed")
    roots = connected(links)
    smallest = sketched.where(F.col("node").isNotNull()).groupBy("node").agg(F.min("doc_id").alias("_id"))
    in_component = smallest.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = in_component.groupBy("root").agg(F.min("_id").alias("component_id"))
    found = in_component.join(least, "root").select(F.col("node").alias("_node"), "component_id")
    return sketched.join(found, F.col("node") == F.col("_node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
