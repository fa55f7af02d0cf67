"""A store of token ids with constant-time access by document key.

Documents are written in the order of their keys, in shards of a bounded number of tokens. A shard is one row of a Parquet table:
the raw ids of its documents, end to end, and an index. The index is a minimal perfect hash of the keys: each level
is a bit array in which a key that hits a bit alone stays, and the others go on to the next level. A key's rank among all
set bits is its slot, which holds a fingerprint of the key (to tell foreign keys) and its document's place. Tables are
committed by Spark, so a lost executor leaves no half-written shard.
"""

from __future__ import annotations

import functools
import io
import os
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ctrkit.llm.batches import SLICE_ROWS, map_slices, schema_of

SHARD_TOKENS = 2_000_000
#: Bits of a level for each key.
ROOM = 2
CACHE_WORDS = 1_000_000
SIGNS = ".,!?;:|"
#: The letter that stands for each byte in byte-level vocabularies: itself if it can be seen, else the next from 256 on.
_SEEN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_SEEN)))}
SHARD = "shard long, first_key long, last_key long, n_docs long, n_tokens long, payload binary, index binary"
NO_KEY = -(2 ** 63)


def _spread(keys: np.ndarray, level: int) -> np.ndarray:
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Gives each of n distinct keys its own number below n."""

    def __init__(self, bits: np.ndarray, sizes: np.ndarray):
        self.bits, self.sizes = bits, sizes
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        self.rank = np.concatenate([[0], np.cumsum(np.bitwise_count(bits).astype(np.int64))])

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels, left = [], keys
        while len(left):
            size = 64 * -(-ROOM * len(left) // 64)
            at = (_spread(left, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            left = left[~alone[at]]
        return cls(np.concatenate([*levels, np.zeros(0, dtype=np.uint64)]),
                   np.array([64 * len(x) for x in levels], dtype=np.int64))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1, or any number, for a key that isn't one of those it was made for."""
        out = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, size in enumerate(self.sizes.tolist()):
            at = self.starts[level] + (_spread(keys[left], level) % np.uint64(size)).astype(np.int64)
            word, bit = self.bits[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1))).astype(np.int64)
            out[left[hit]] = (self.rank[at >> 6] + below)[hit]
            left = left[~hit]
        return out


class Shard:
    """A shard's documents by key."""

    def __init__(self, payload: bytes, index: bytes):
        parts = np.load(io.BytesIO(index))
        self.keys, self.offsets = parts["keys"], parts["offsets"]
        self._hash = PerfectHash(parts["bits"], parts["sizes"])
        self._marks, self._first = parts["marks"], parts["first"]
        self._ids = np.frombuffer(payload, dtype=str(parts["kind"]))

    @staticmethod
    def pack(keys: list[int], documents: list[np.ndarray]) -> tuple[bytes, bytes]:
        """The raw ids and the index. Documents of equal key lie side by side and share a slot."""
        every, first = np.unique(np.array(keys, dtype=np.int64), return_index=True)
        hashed = PerfectHash.of(every)
        slots = hashed.slots(every)
        marks, place = np.zeros(len(every), dtype=np.uint16), np.zeros(len(every), dtype=np.int32)
        marks[slots], place[slots] = (_spread(every, 99) >> np.uint64(48)).astype(np.uint16), first
        ids = np.concatenate(documents)
        kind = "<u2" if ids.max(initial=0) < 2 ** 16 else "<u4"
        index = io.BytesIO()
        np.savez(index, keys=np.array(keys, dtype=np.int64), bits=hashed.bits, sizes=hashed.sizes, marks=marks,
                 first=place, offsets=np.concatenate([[0], np.cumsum(list(map(len, documents)))]), kind=np.array(kind))
        return ids.astype(kind).tobytes(), index.getvalue()

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key's first document, or -1 if the shard hasn't got it."""
        if not len(self._first):
            return np.full(len(keys), -1, dtype=np.int64)
        slots = self._hash.slots(keys)
        known = (slots >= 0) & (self._marks[slots] == (_spread(keys, 99) >> np.uint64(48)).astype(np.uint16))
        places = np.where(known, self._first[slots], 0)
        # A foreign key passes the fingerprint once in 65,536 times; the stored key settles it.
        return np.where(known & (self.keys[places] == keys), places, -1)

    def ids(self, place: int) -> np.ndarray:
        return self._ids[self.offsets[place]:self.offsets[place + 1]]


class WordEncoder:
    """Token ids of texts by a tokenizer that drops white space and ignores case: each distinct word is encoded once."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._merge = self._tokenizer.model.tokenize
        self._known: dict[bytes, bytes] = {}

    def _learn(self, word: bytes) -> bytes:
        text = word.decode("utf-8")
        letters = text.rstrip(SIGNS)
        if letters.isalpha() and letters == letters.lower() and unicodedata.is_normalized("NFC", letters):
            # Such a word is one piece, and the signs after it another; both go straight to the merges.
            pieces = (letters, text[len(letters):])
            ids = [t.id for p in pieces if p for t in self._merge(p.encode("utf-8").decode("latin-1").translate(BYTE_LETTERS))]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        found = self._known[word] = np.array(ids, dtype=np.uint32).tobytes()
        return found

    def encode(self, texts: list[str], end: int) -> list[np.ndarray]:
        """The ids of each text, with `end` after them."""
        if len(self._known) > CACHE_WORDS:
            self._known.clear()
        known, learn, last = self._known.get, self._learn, np.uint32(end).tobytes()
        # A-Z become small before the tokenizer makes all letters small, so fewer words differ.
        return [np.frombuffer(b"".join([known(w) or learn(w) for w in t.encode("utf-8").lower().split()]) + last,
                              dtype=np.uint32) for t in texts]


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def write(docs: DataFrame, tokenizer: str, path: str, end: int = 1, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every text and write the shards to `path`, in ascending order of `doc_id`.

    A null text has only the end id. Rows with equal `doc_id` lie side by side in one shard; rows without one come first.
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.coalesce("doc_id", F.lit(NO_KEY + 1).cast("long")).alias("key"), "text").repartitionByRange(
        tasks, "key").sortWithinPartitions("key", "text")
    out = to_arrow_schema(schema_of(SHARD))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        shard = TaskContext.get().partitionId() << 32
        keys: list[int] = []
        documents: list[np.ndarray] = []
        size = 0

        def packed():
            row = shard, keys[0], keys[-1], len(keys), size, *Shard.pack(keys, documents)
            return pa.RecordBatch.from_arrays([pa.array([v], type=f.type) for v, f in zip(row, out)], schema=out)

        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_ROWS):
                new, texts = (c.to_pylist() for c in batch.slice(first, SLICE_ROWS).columns)
                for key, ids in zip(new, encoder.encode([t or "" for t in texts], end)):
                    if size >= shard_tokens and key != keys[-1]:
                        yield packed()
                        shard, size = shard + 1, 0
                        keys.clear()
                        documents.clear()
                    keys.append(key)
                    documents.append(ids)
                    size += len(ids)
        if keys:
            yield packed()

    ordered.mapInArrow(run, SHARD).write.parquet(path)


def ids_before(shards: DataFrame) -> dict[int, int]:
    """For each shard, the ids in all shards before it. Two numbers for each shard reach the driver."""
    sizes = sorted((r["shard"], r["n_tokens"]) for r in shards.select("shard", "n_tokens").collect())
    before = np.concatenate([[0], np.cumsum([n for _, n in sizes], dtype=np.int64)]).tolist()
    return {shard: n for (shard, _), n in zip(sizes, before)}


def read_digests(shards: DataFrame) -> DataFrame:
    """Read every document of a store by its key: `doc_id`, `start` (ids before it in the store), `n_tokens`, `ids_crc32`."""
    before = ids_before(shards)

    def start():
        def read(numbers, payloads, indexes):
            rows = []
            for number, payload, index in zip(numbers, payloads, indexes):
                shard = Shard(payload, index)
                places = shard.places(shard.keys)
                # Documents that share a key follow its first one.
                places = places + np.arange(len(places)) - np.searchsorted(shard.keys, shard.keys)
                for key, place in zip(shard.keys.tolist(), places.tolist()):
                    ids = shard.ids(place)
                    rows.append((None if key == NO_KEY + 1 else key, before[number] + int(shard.offsets[place]), len(ids),
                                 zlib.crc32(ids.astype("<u4").tobytes())))
            return list(zip(*rows)) or [[]] * 4

        return read

    return map_slices(shards.select("shard", "payload", "index"), start,
                      "doc_id long, start long, n_tokens long, ids_crc32 long")


def look_up(shards: DataFrame, keys: DataFrame) -> DataFrame:
    """`doc_id` and `ids` for each wanted `doc_id` in `keys`; `ids` is null for an unknown one.

    A key's shard follows from the shards' first keys, so only the shards that hold wanted keys are read. Of documents
    with equal key, the first is returned.
    """
    ranges = sorted((r["first_key"], r["shard"]) for r in shards.select("first_key", "shard").collect())
    firsts = np.array([r[0] for r in ranges], dtype=np.int64)
    numbers = np.array([r[1] for r in ranges], dtype=np.int64)

    @F.pandas_udf("long")
    def shard_of(key: pd.Series) -> pd.Series:
        return pd.Series(numbers[np.maximum(np.searchsorted(firsts, key.to_numpy(), "right") - 1, 0)])

    wanted = keys.where(F.col("doc_id").isNotNull()).select("doc_id").distinct().withColumn(
        "shard", shard_of("doc_id")).groupBy("shard").agg(F.collect_list("doc_id").alias("wanted"))

    def start():
        def read(payloads, indexes, wanted_keys):
            rows = []
            for payload, index, some in zip(payloads, indexes, wanted_keys):
                shard = Shard(payload, index)
                for key, place in zip(some, shard.places(np.array(some, dtype=np.int64)).tolist()):
                    rows.append((key, shard.ids(place).tolist() if place >= 0 else None))
            return list(zip(*rows)) or [[]] * 2

        return read

    return map_slices(shards.join(wanted, "shard").select("payload", "index", "wanted"), start,
                      "doc_id long, ids array<long>")
