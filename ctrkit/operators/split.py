"""Folds, roles and batches.

Stratified folds: within each label, rows are put in the order (h(seed, key), key) and the i-th row (0-based)
goes to fold i mod k + 1, so every class's fold counts differ by at most one and the assignment depends only on
the data, k and the seed. The top bits of the uniform 60-bit hash are an order-preserving bucket, which makes
the per-class positions parallel without sampling. A larger table uses more of these bits, so buckets stay of one size;
the order, and with it every fold, is the same for any number of bits. It is also sorted by more tasks, each with about as
many rows, so their memory does not grow with the table. Exact copies (same key, same content) are
pre-aggregated first, so a much repeated key is one row in the shuffle; its copies are written out again in runs of
bounded length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctrkit.functions.hashing import HASH_BITS, portable_hash
from ctrkit.operators.ordering import sums_before

LEAST_BUCKET_BITS = 12
BUCKET_ROWS = 1_000_000
#: Rows that one task puts in order, as far as buckets allow.
TASK_ROWS = 100_000
#: More tasks than this cost more than they save; those of a still larger table spill.
MOST_TASKS = 2000
#: Copies of one row that are held in memory at once when they are written out.
COPIES_AT_ONCE = 100_000


def bucket_bits(rows: int) -> int:
    """How many leading bits of the hash cut `rows` rows into buckets of about a million at most."""
    return min(HASH_BITS, max(LEAST_BUCKET_BITS, (rows // BUCKET_ROWS).bit_length()))


def hash_bucket(h: Column, rows: int) -> Column:
    return F.shiftright(h, HASH_BITS - bucket_bits(rows))


def sorting_tasks(rows: int, cores: int) -> int | None:
    """How many tasks put `rows` rows in order; None leaves it to Spark, for a table that a single task can hold."""
    return max(cores, min(-(-rows // TASK_ROWS), MOST_TASKS)) if rows > TASK_ROWS else None


def numbered_copies(df: DataFrame, copies: str, name: str) -> DataFrame:
    """Each row `copies` times, numbered from 0 in column `name`."""
    last = F.col(copies) - 1
    runs = df.withColumn("_run", F.explode(F.sequence(F.lit(0).cast("long"), last, F.lit(COPIES_AT_ONCE).cast("long"))))
    return runs.withColumn(name, F.explode(F.sequence(
        "_run", F.least(F.col("_run") + COPIES_AT_ONCE - 1, last)))).drop("_run")


def stratified_folds(df: DataFrame, key: str, label: str = "label", k: int = 10, seed: int | str = 2018,
                     collapse_copies: bool = False, fold_name: str = "fold", rows: int | None = None) -> DataFrame:
    """Add `fold` in 1..k, stratified by `label`, seeded by h(seed, key).

    collapse_copies: rows equal in every column are counted once in the shuffle and expanded afterwards; use it
    when the key is not unique (copies of one key get consecutive positions, hence different folds).
    rows: about how many rows `df` has, where that is known; otherwise they are counted, which is cheap for a stored
    table. It decides how finely the work is cut up, never which fold a row gets.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    seed = str(seed)
    rows = df.count() if rows is None else rows
    tasks = sorting_tasks(rows, df.sparkSession.sparkContext.defaultParallelism)
    single = grouped = df.withColumn("_copies", F.lit(1).cast("long"))
    if collapse_copies:
        # In a large table the copies of each part of the input are a group of their own, so a much repeated row is spread over tasks.
        dealt = df.withColumn("_from", F.spark_partition_id()).repartition(tasks, key, "_from") if tasks else df
        grouped = dealt.groupBy(*dealt.columns).agg(F.count(F.lit(1)).alias("_copies")).drop("_from")
    h = portable_hash(seed, F.col(key))
    ordered = sums_before(grouped.withColumn("_h", h), [label], [F.col("_h"), F.col(key)], {"n": F.col("_copies")},
                          bucket=hash_bucket(F.col("_h"), rows), tasks=tasks, ungrouped=single.withColumn("_h", h))
    pos = F.col("n_before")
    if collapse_copies:
        ordered = numbered_copies(ordered, "_copies", "_j")
        pos = pos + F.col("_j")
    return ordered.select(*df.columns, (F.pmod(pos, F.lit(k)) + 1).cast("int").alias(fold_name))


def split_roles(df: DataFrame, protocol: str = "disjoint", fold: str = "fold") -> DataFrame:
    """Role per fold. 'disjoint': 1 test, 2 validation, 3.. train. 'runner': 1 test (also the validation set,
    returned by `role_rows`), 2.. train."""
    if protocol == "disjoint":
        role = F.when(F.col(fold) == 1, "test").when(F.col(fold) == 2, "validation").otherwise("train")
    elif protocol == "runner":
        role = F.when(F.col(fold) == 1, "test").otherwise("train")
    else:
        raise ValueError(f"unknown protocol {protocol!r}")
    return df.withColumn("role", role)


def role_rows(df: DataFrame, role: str, protocol: str = "disjoint", fold: str = "fold",
              folds: Sequence[int] | None = None) -> DataFrame:
    """Rows of one role; under the 'runner' protocol validation is fold 1 too. Absent folds are skipped."""
    if role == "test":
        wanted = [1]
    elif role == "validation":
        wanted = [2] if protocol == "disjoint" else [1]
    elif role == "train":
        first = 3 if protocol == "disjoint" else 2
        wanted = list(folds) if folds is not None else list(range(first, 11))
    else:
        raise ValueError(f"unknown role {role!r}")
    return df.where(F.col(fold).isin(*wanted))


def shuffle_batches(df: DataFrame, key: str = "row_id", role: str = "role", batch_size: int = 1024,
                    seed: int | str = 0, epoch: int = 0, shuffled_roles: Sequence[str] = ("train",)) -> DataFrame:
    """Position and batch number per row within its role; shuffled roles are ordered by a seeded hash."""
    tag = F.concat(F.lit(f"{seed}/{epoch}/"), F.col(role))
    h = portable_hash(tag, F.col(key))
    shuffled = F.col(role).isin(*shuffled_roles)
    keyed = df.withColumn("_h", F.when(shuffled, h).otherwise(F.col(key).cast("long")))
    # Evaluation rows are ordered by key: bucket them by key range of the 60-bit space too (keys are non-negative
    # line numbers); the bucket must only never decrease along the order.
    bucket = F.when(shuffled, hash_bucket(F.col("_h"), df.count())).otherwise(F.shiftright(F.col("_h"), 20))
    ordered = sums_before(keyed, [role], [F.col("_h"), F.col(key)], {"rows": F.lit(1)}, bucket=bucket)
    pos = F.col("rows_before")
    return ordered.select(*df.columns, F.floor(pos / batch_size).cast("int").alias("batch"), pos.alias("position"))


def head_rows(df: DataFrame, n: int, order: str = "line_no") -> DataFrame:
    """The n rows with the smallest `order`; a top-n that each task pre-cuts before one small merge."""
    return df.orderBy(F.col(order).asc()).limit(n)
