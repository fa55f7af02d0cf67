"""Shared steps of the preparation jobs: fit-and-materialise, write-and-read-back, output folders."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrkit.operators.vocab import fit_vocabulary
from ctrkit.session import cut_lineage, run_dir
from ctrkit.spec import LayoutPolicy


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or run_dir(spark, job)


def write_read(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a table as Parquet and return it read back: the write is the lineage cut."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def side_by_side(*jobs: Callable[[], DataFrame]) -> list[DataFrame]:
    """The results of independent jobs that run at the same time, so that one's last tasks and planning leave no cores idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [job.result() for job in [pool.submit(job) for job in jobs]]


def materialise(df: DataFrame, path: str | None) -> DataFrame:
    return write_read(df, path) if path else cut_lineage(df)


def fit_and_store(df: DataFrame, fields: Sequence[str], policy: LayoutPolicy, out_dir: str | None = None,
                  weight: Column | None = None, layout_extra: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Fit a vocabulary and materialise it (written under out_dir when given, else checkpointed)."""
    vocab, layout = fit_vocabulary(df, fields, policy, weight=weight)
    vocab = materialise(vocab, f"{out_dir}/vocabulary" if out_dir else None)
    layout = materialise(layout, f"{out_dir}/layout" if out_dir else None)
    return vocab, layout


def ones(n: int) -> Column:
    return F.array(*[F.lit(1.0) for _ in range(n)])
