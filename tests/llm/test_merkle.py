"""The Merkle manifest against one built in plain Python, for parts of all sizes and odd rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from ctrkit.llm import merkle

FIELDS = "doc_id long, source string, lang string, n_chars long, text string, digest string, part int"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(fields) -> str:
    return sha(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The last node, and what stands beside the path of each of `nodes`."""
    beside, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, members in enumerate(below):
            run = nodes[i - i % 3:i - i % 3 + 3]
            for m in members:
                beside[m].append("".join(run[:i % 3] + run[i % 3 + 1:]))
        nodes = [sha(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
        below = [sum(below[i:i + 3], []) for i in range(0, len(below), 3)]
    return nodes[0], beside


def plain_manifest(rows):
    parts: dict = {}
    for row in rows:
        parts.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, plain_leaf(row[:5]), row[0]))
    order = sorted(parts, key=lambda s: (s is not None, (s or "").encode()))
    tops = {s: climb([leaf for _, _, leaf, _ in sorted(parts[s], key=lambda r: r[:3])]) for s in order}
    root, above = climb([tops[s][0] for s in order])
    return sorted(repr((key, leaf, tops[s][0], root, "".join(tops[s][1][i] + above[order.index(s)])))
                  for s in order for i, (_, _, leaf, key) in enumerate(sorted(parts[s], key=lambda r: r[:3])))


@pytest.fixture(scope="module")
def rows():
    sizes = {"large": 2 * merkle.BLOCK + 1, "whole": merkle.BLOCK, "ä": 5, "Z": 1, None: 4, "": 3}
    made = [(7 * i + n, source, "en" if i % 2 else None, i, f"text {i % 50}\nof {source}")
            for n, (source, size) in enumerate(sizes.items()) for i in range(size)]
    odd = [(None, "ä", None, None, None), (None, None, "x", 1, ""), (3, "Z", None, 0, "é\U0001F600" * 40000), (3, "Z", None, 0, "twice"),
           (3, "Z", None, 0, "twice")]
    return [(*r, "extra", 1) for r in made + odd]


def test_matches_a_plain_tree(spark, rows):
    docs = spark.createDataFrame(rows, FIELDS).repartition(5)
    got = merkle.audit(docs).collect()
    assert sorted(repr((r["doc_id"], r["leaf"], r["subroot"], r["root"], "".join(a + b for a, b in zip(r["lefts"], r["rights"]))))
                  for r in got) == plain_manifest(rows)
    assert all(r["verified"] and r["folded_root"] == r["root"] for r in got)


def test_only_altered_copies_fail(spark, rows):
    docs = spark.createDataFrame([r for r in rows if r[0] is not None], FIELDS)
    altered = F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    for r in merkle.audit(docs, {"text": altered}).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        if r["doc_id"] != 3:
            assert r["verified"] == (r["doc_id"] % 2 == 1 or "\n" not in (r["text"] or ""))


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, None, None, None, None, None, None)], FIELDS)
    (row,) = merkle.audit(one).collect()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] == plain_leaf((1, None, None, None, None))
    assert row["lefts"] == [] and row["verified"]
    assert merkle.audit(one.limit(0)).count() == 0
