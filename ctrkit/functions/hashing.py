"""A portable seeded hash, computable the same way in Spark, DuckDB and Python.

h(seed, key) is the first 15 hex digits of md5('<seed>:<key>') read as a non-negative long (60 bits). It drives
fold assignment, stand-in weights and seeded shuffles, so results do not depend on partitioning or cluster size.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60


def portable_hash(seed: str | Column, key: Column) -> Column:
    seed_col = F.lit(seed) if isinstance(seed, str) else seed
    digest = F.md5(F.concat(seed_col, F.lit(":"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def portable_hash_py(seed: str, key) -> int:
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:15], 16)


def stand_in_weight(name: str | Column, index: Column) -> Column:
    """Deterministic small weight in [-0.2, 0.2]: (h(name, index) mod 2001 - 1000) / 5000."""
    return (F.pmod(portable_hash(name, index), F.lit(2001)) - F.lit(1000)).cast("double") / F.lit(5000.0)


def stand_in_weight_py(name: str, index: int) -> float:
    return (portable_hash_py(name, index) % 2001 - 1000) / 5000.0
