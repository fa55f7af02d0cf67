"""Encode categorical fields with a fitted vocabulary.

Each field is one left equi-join of the wide table to that field's slice of the vocabulary, so a row never has
to be unpivoted and regrouped. The smallest vocabularies, as many as fit in `broadcast_bytes` together, are sent to every
task and their joins stay on the map side. Fields with few values share a table, so there are few tables to send, and none has
much more than the fields that look things up in it need. Each other field is a shuffle join, where
adaptive execution splits hot values and rows without a value are spread over all tasks. Those never match and take
the fallback id.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctrkit.spec import LayoutPolicy

DEFAULT_BROADCAST_BYTES = 256 << 20
#: What a vocabulary row takes in a broadcast beside the text of its value.
ROW_BYTES = 64
#: Fields share a table of their vocabularies up to this size.
SHARED_BYTES = 4 << 20


def layout_rows(layout: DataFrame) -> list[dict]:
    """The layout on the driver: one small row per declared field."""
    return [r.asDict() for r in layout.orderBy("field_pos").collect()]


def fields_to_broadcast(vocab: DataFrame, broadcast_bytes: int, shared_bytes: int = SHARED_BYTES) -> list[list[int]]:
    """Positions of the fields with the smallest vocabularies, as many as fit in `broadcast_bytes` together.

    They come in groups that take `shared_bytes` at most; a field that takes more is alone.
    """
    sizes = vocab.groupBy("field_pos").agg(F.sum(F.octet_length("value") + ROW_BYTES).alias("bytes")).collect()
    groups, total, shared = [], 0, shared_bytes
    for row in sorted(sizes, key=lambda r: (r["bytes"], r["field_pos"])):
        total += row["bytes"]
        if total > broadcast_bytes:
            break
        shared += row["bytes"]
        if shared > shared_bytes:
            groups.append([])
            shared = row["bytes"]
        groups[-1].append(row["field_pos"])
    return groups


def value_key(field_pos: Column, value: Column, seed: int) -> Column:
    """A number for a field's value, which takes less room in a join than the text."""
    return F.xxhash64(F.lit(seed), field_pos.cast("int"), value.cast("string"))


def distinct_seed(vocab: DataFrame) -> int:
    """The first seed under which all values of a vocabulary have different keys."""
    for seed in count():
        n, keys = vocab.agg(F.count(F.lit(1)), F.count_distinct(value_key(F.col("field_pos"), F.col("value"), seed))).first()
        if n == keys:
            return seed


def encode_categorical(
    df: DataFrame,
    fields: Sequence[str],
    vocab: DataFrame,
    layout: DataFrame,
    policy: LayoutPolicy,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    index_name: str = "cat_index",
    value_name: str | None = "cat_value",
    presence_values: bool = True,
) -> DataFrame:
    """Add `index_name` (array<bigint>, one id per field) and optionally `value_name` (array<double>).

    presence_values: 0.0 for a missing value and 1.0 otherwise; when False every value is 1.0.
    """
    rows = {r["field"]: r for r in layout_rows(layout) if r["kind"] == "categorical"}
    groups = fields_to_broadcast(vocab, broadcast_bytes)
    small = {pos: at for at, group in enumerate(groups) for pos in group}
    seed = distinct_seed(vocab.where(F.col("field_pos").isin(*small))) if small else 0
    shared = [F.broadcast(vocab.where(F.col("field_pos").isin(*group)).select(
        value_key(F.col("field_pos"), F.col("value"), seed).alias("_vkey"), F.col("value").alias("_vtext"),
        F.col("feature_id").alias("_vid"))) for group in groups]
    out = df
    ids: list[Column] = []
    vals: list[Column] = []
    for i, name in enumerate(fields):
        info = rows[name]
        if info["field_pos"] in small:
            right = shared[small[info["field_pos"]]].alias(f"_s{i}")
            # A value outside the vocabulary can have the key of one in it, so the texts decide.
            found = F.when(F.col(f"_s{i}._vtext") == F.col(name).cast("string"), F.col(f"_s{i}._vid"))
            out = out.join(right, value_key(F.lit(info["field_pos"]), F.col(name), seed) == F.col(f"_s{i}._vkey"), "left").select(
                *out.columns, found.alias(f"_id{i}"))
        else:
            slice_ = vocab.where(F.col("field_pos") == info["field_pos"]).select(
                F.col("value").alias(f"_v{i}"), F.col("feature_id").alias(f"_id{i}"))
            # Rows without a value would all meet in one task; a text that no value has spreads them out.
            probe = F.coalesce(F.col(name), F.concat(F.lit("\0"), F.xxhash64(*fields).cast("string")))
            out = out.join(slice_, probe == F.col(f"_v{i}"), "left").drop(f"_v{i}")
        value = F.col(name)
        missing = value.isNull()
        if policy.missing_values:
            missing = missing | value.isin(*policy.missing_values)
        if policy.global_missing_id is not None:
            idx = F.when(value.isNull(), F.lit(policy.global_missing_id)).otherwise(
                F.coalesce(F.col(f"_id{i}"), F.lit(policy.global_rare_id)))
        else:
            idx = F.coalesce(F.col(f"_id{i}"), F.lit(int(info["fallback_id"])))
        ids.append(idx.cast("long"))
        vals.append(F.when(missing, F.lit(0.0)).otherwise(F.lit(1.0)) if presence_values else F.lit(1.0))
    helper = [f"_id{i}" for i in range(len(fields))]
    cols = [F.array(*ids).alias(index_name)]
    if value_name:
        cols.append(F.array(*vals).alias(value_name))
    return out.select(*df.columns, *cols).drop(*[h for h in helper if h in df.columns])
