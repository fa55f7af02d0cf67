"""A dataset's manifest as a Merkle tree, and a received copy checked against it row by row.

Each row is a leaf: the SHA-256 of its fields. The leaves of a part (a source, say) stand in the order of their key, and every
three neighbours are hashed to one node until one is left, the part's subroot; the subroots give the root in the same way. The
digests next to a row's path to the root are its proof: with them, anyone who trusts the root can check that row alone.

Nodes are dealt to superblocks of `BLOCK` neighbours. On the way up, a superblock is reduced to one node in one task, which leaves
a `BLOCK`th of the rows for the next pass. On the way down, the nodes of a superblock meet the digests they need from outside in a
cogroup; there their own part of the tree is built again, joined to the outer proof, and folded to the root. No task holds more
than one superblock, so a part with most of the rows is no heavier than others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctrkit.llm.batches import saved
from ctrkit.operators.ordering import sums_before

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN = 3
BLOCK_LEVELS = 6
BLOCK = FAN ** BLOCK_LEVELS
#: A node's place among its part's nodes, its digest, and the digests beside its path, level by level, left and right of it.
NODE = "part string, at bigint, name string, digest string"
PATH = NODE + ", subroot string, root string, lefts array<string>, rights array<string>"
PROOF = "id string, leaf string, subroot string, root string, lefts array<string>, rights array<string>, folded_root string"


def leaf(*fields: Column | str) -> Column:
    """The digest of a row's fields. Each is written as its length in bytes, a colon and its value, a null as a dash."""
    parts = []
    for field in fields:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def joined(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def block_levels(digests: list[str], block: int) -> list[list[str]]:
    """The tree above a superblock's nodes, lowest level first.

    The first superblock is reduced until one node is left. Later ones always have all levels, since the last of them can be short.
    """
    levels = [digests]
    while len(levels) <= BLOCK_LEVELS if block else len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([joined(*below[i:i + FAN]) for i in range(0, len(below), FAN)])
    return levels


def siblings(levels: list[list[str]], place: int) -> tuple[list[str], list[str]]:
    """What stands left and right of the path from node `place` to the superblock's top, level by level."""
    lefts, rights = [], []
    for level in levels[:-1]:
        first = place - place % FAN
        lefts.append("".join(level[first:place]))
        rights.append("".join(level[place + 1:first + FAN]))
        place //= FAN
    return lefts, rights


def fold(digest: str, lefts: Sequence[str], rights: Sequence[str]) -> str:
    """The root that a leaf and its proof lead to."""
    for left, right in zip(lefts, rights):
        digest = joined(left, digest, right)
    return digest


def _top(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
    part, block = key
    top = block_levels(nodes.sort_values("at")["digest"].tolist(), block)[-1][0]
    return pd.DataFrame({"part": [part], "at": [block], "name": [part], "digest": [top]})


def _paths(key: tuple, nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """The inner nodes of a superblock with their paths to the root."""
    nodes = nodes.sort_values("at")
    above = outer.iloc[0]
    found = [siblings(levels, i) for levels in [block_levels(nodes["digest"].tolist(), key[1])] for i in range(len(nodes))]
    return nodes[["part", "at", "name", "digest"]].assign(
        subroot=above["subroot"], root=above["root"], lefts=[[*f[0], *above["lefts"]] for f in found],
        rights=[[*f[1], *above["rights"]] for f in found])


def _proofs(key: tuple, leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """The leaves of a superblock with their proofs, and the root that the received leaves lead to."""
    leaves = leaves.sort_values("at")
    above = outer.iloc[0]
    levels = block_levels(leaves["digest"].tolist(), key[1])
    rows = []
    for place, (name, digest, received) in enumerate(zip(leaves["id"], leaves["digest"], leaves["received"])):
        lefts, rights = siblings(levels, place)
        lefts, rights = [*lefts, *above["lefts"]], [*rights, *above["rights"]]
        rows.append((name, digest, above["subroot"], above["root"], lefts, rights, fold(received, lefts, rights)))
    return pd.DataFrame(rows, columns=["id", "leaf", "subroot", "root", "lefts", "rights", "folded_root"])


def _block() -> Column:
    return F.expr(f"at DIV {BLOCK}").alias("block")


def _tops(nodes: DataFrame) -> list[DataFrame]:
    """`nodes`, and above them the tops of their superblocks, again and again until each part has one."""
    last = nodes.agg(F.max("at")).first()[0] or 0
    levels = [nodes]
    while len(levels) == 1 or last:
        last //= BLOCK
        levels.append(saved(levels[-1].groupBy("part", _block()).applyInPandas(_top, NODE), "superblocks"))
    return levels


def _down(levels: list[DataFrame], outer: DataFrame) -> DataFrame:
    """The paths of the lowest of `levels`, from those of the nodes above the highest."""
    for nodes in reversed(levels):
        outer = saved(nodes.groupBy("part", _block()).cogroup(outer.groupBy("part", "at")).applyInPandas(_paths, PATH), "paths")
    return outer


def audit(docs: DataFrame, received: Mapping[str, Column] | None = None, part: str = "source", order: str = "doc_id",
          fields: Sequence[str] = FIELDS) -> DataFrame:
    """Every row's `leaf`, `subroot`, `root` and proof (`lefts`, `rights`: the digests beside its path, lowest level first), with
    `folded_root`, the root that its received copy leads to, and `verified`, whether that is the root.

    `received` has the fields that differ in the copy, as columns over `docs`; without it, the rows check themselves. A null part
    is a part of its own and comes first. Rows without a key come first in their part; rows that share a key stand in the order of
    their leaves, so repeated rows are leaves of their own and the root does not depend on how the table is stored. An
    empty table has no rows to check. Other columns are ignored.
    """
    copy = [(received or {}).get(f, F.col(f)) for f in fields]
    leaves = saved(docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit("")).alias("part"), F.col(order).alias("key"),
        leaf(*fields).alias("digest"), leaf(*copy).alias("received"), F.monotonically_increasing_id().alias("row")), "leaves")
    placed = saved(sums_before(leaves, ["part"], ["key", "digest", "row"], {"n": F.lit(1)}).select(
        "part", F.col("n_before").alias("at"), F.col("part").alias("name"), "digest", "received",
        F.col("key").cast("string").alias("id")), "placed-leaves")
    of_parts = _tops(placed)
    subroots = saved(sums_before(of_parts[-1], [], ["part"], {"n": F.lit(1)}).select(
        F.lit("").alias("part"), F.col("n_before").alias("at"), "name", "digest"), "subroots")
    of_all = _tops(subroots)
    no_digests = F.array().cast("array<string>")
    top = of_all[-1].select("*", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"),
                            no_digests.alias("lefts"), no_digests.alias("rights"))
    outer = _down(of_all[:-1], top).select(
        F.col("name").alias("part"), F.lit(0).cast("long").alias("at"), "name", "digest", F.col("digest").alias("subroot"), "root",
        "lefts", "rights")
    outer = _down(of_parts[1:-1], outer)
    proofs = placed.groupBy("part", _block()).cogroup(outer.groupBy("part", "at")).applyInPandas(_proofs, PROOF)
    return proofs.select(F.col("id").cast(docs.schema[order].dataType).alias(order), "leaf", "subroot", "root", "lefts", "rights",
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
