"""Document fingerprints: a quartile digest of hashed byte triplets.

Triplets of bytes from a sliding window are hashed into buckets and counted. The digest holds, for each bucket,
which quarter of the bucket counts it falls in (two bits), after two hex digits for the logarithm of the length.
Texts that share much of their content agree in most quarters, so two digests can be compared without the texts.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrkit.llm.batches import map_slices

BUCKETS = 512
#: Byte distances of a triplet. Wide gaps tell texts apart better than neighbouring bytes, which mostly show
#: the language.
TRIPLETS = ((0, 2, 5), (0, 3, 7))
#: A quarter's distance costs 1 or 2, opposite quarters 6: a bucket that swings from least to most is no noise.
STEP_COST = np.array([0, 1, 2, 6])
LENGTH_COST_LIMIT = 64
_MIX = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)


def bucket_counts(data: bytes) -> np.ndarray:
    """How often the byte triplets of `data` fall in each bucket."""
    raw = np.frombuffer(data, dtype=np.uint8).astype(np.uint32)
    counts = np.zeros(BUCKETS, dtype=np.int64)
    shift = np.uint32(32 - int(np.log2(BUCKETS)))
    for a, b, c in TRIPLETS:
        n = len(raw) - c
        if n > 0:
            mixed = raw[a:a + n] * np.uint32(_MIX[0]) + raw[b:b + n] * np.uint32(_MIX[1]) + raw[c:] * np.uint32(_MIX[2])
            mixed ^= mixed >> np.uint32(15)
            counts += np.bincount((mixed * np.uint32(0x2C1B3C6D)) >> shift, minlength=BUCKETS)
    return counts


def digest(text: str | None) -> str:
    """The fingerprint of a text as hex: two digits for the length, then the quarters of all buckets.

    Null counts as empty. A text too short for a triplet has only zero quarters and its length.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    counts = bucket_counts(data)
    low, mid, high = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, BUCKETS * 3 // 4 - 1]]
    quarter = (counts > low).astype(np.uint8) + (counts > mid) + (counts > high)
    packed = quarter.reshape(-1, 4) @ np.array([64, 16, 4, 1], dtype=np.uint8)
    length = min(255, round(8 * np.log2(1 + len(data))))
    return f"{length:02x}{packed.astype(np.uint8).tobytes().hex()}"


def _quarters(fingerprint: str) -> np.ndarray:
    packed = np.frombuffer(bytes.fromhex(fingerprint[2:]), dtype=np.uint8)
    return (packed[:, None] >> np.array([6, 4, 2, 0], dtype=np.uint8)) & 3


def likeness(one: str, other: str) -> float:
    """1 for equal digests, 0 for the largest difference of quarters and length."""
    apart = np.abs(_quarters(one).astype(np.int8) - _quarters(other).astype(np.int8))
    length = min(LENGTH_COST_LIMIT, abs(int(one[:2], 16) - int(other[:2], 16)))
    worst = BUCKETS * int(STEP_COST[3]) + LENGTH_COST_LIMIT
    return 1.0 - (int(STEP_COST[apart].sum()) + length) / worst


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`key` and `fingerprint` of every row; nothing is shuffled. A null text counts as empty."""
    kind = docs.schema[key].dataType.simpleString()
    return map_slices(docs.select(F.col(key), F.col(text)), lambda: lambda k, t: (k, [digest(x) for x in t]),
                      f"`{key}` {kind}, fingerprint string")


def half_replaced(text: str, following: str) -> str:
    """The last half (rounded down) of a text replaced by the first as many characters of the following one."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def edit_likeness(docs: DataFrame) -> DataFrame:
    """How far each fingerprint survives an edit: compare it with that of the half-replaced text and of the next text.

    The next text is that of the next lower `doc_id`; after the lowest comes the highest. Texts move once: ids alone
    are cut into ranges, each text goes to its range, and the first text of each range also goes to the range
    before it. A range is then read in order, one text behind the other. Null texts are empty; a null id comes
    last; rows equal in `doc_id` are ordered by text; a single row follows itself.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce("doc_id", F.expr("-9223372036854775807L")).alias("_at"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Two numbers for each range reach the driver, never ids of all rows. Several ranges for each task keep tasks even.
    ranges = sorted((r[1], r[2]) for r in rows.select("_at").repartitionByRange(8 * tasks, "_at").groupBy(
        F.spark_partition_id()).agg(F.min("_at"), F.max("_at")).collect())
    lowest = np.array([r[0] for r in ranges], dtype=np.int64)
    heads = np.array([r[1] for r in ranges], dtype=np.int64)

    @F.pandas_udf("array<int>")
    def places(at: pd.Series) -> pd.Series:
        """The row's own range, and for the highest id of a range also the one read before it (-1 - range)."""
        own = np.searchsorted(lowest, at.to_numpy(), "right") - 1
        return pd.Series([[b, -1 - (b + 1) % len(lowest)] if a == heads[b] else [b] for a, b in zip(at, own)])

    placed = rows.withColumn("_place", F.explode(places("_at"))).select(
        "doc_id", "text", "_at", (F.col("_place") < 0).alias("_guest"),
        F.when(F.col("_place") < 0, -1 - F.col("_place")).otherwise(F.col("_place")).alias("_range"))
    ordered = placed.repartition(tasks, "_range").sortWithinPartitions("_range", "_guest", F.desc("_at"), F.desc("text"))

    def start():
        waiting: list = []  # the last row read, until its following text is known

        def pair(ids, texts, _at, guests, in_range):
            out = []
            for i, text, guest, at in zip(ids, texts, guests, in_range):
                now = (i, text, None if guest and not waiting else digest(text), at)
                if waiting and waiting[0][3] == at:
                    out.append(compare(waiting[0], now))
                waiting[:] = [] if guest else [now]
            return list(zip(*out)) or [[]] * 7

        return pair

    def compare(row, following):
        i, text, own, _ = row
        edited = half_replaced(text, following[1])
        mark = digest(edited)
        return (i, len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), own, mark,
                likeness(own, mark), likeness(own, following[2]))

    return map_slices(ordered, start, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                      "edited_fingerprint string, near_edited double, near_next double")
