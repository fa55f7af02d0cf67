"""Session helpers: a tuned local session, the shared checkpoint folder and per-run output folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def build_session(app_name: str = "ctrkit", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution, skew-join splitting and the UI off.

    Shuffles get 8 partitions on a local master; on a cluster the cluster's own setting holds, unless
    `shuffle_partitions` is given.

    On a cluster pass `master=None` and let the launcher decide; `spark.checkpoint.dir` must then name a shared
    folder (HDFS, S3, ...), because jobs cut lineage and write their fitted tables there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions or (master or "").startswith("local"):
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions or 8)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`, registered with the context.

    Only a local-mode session without that setting gets a private temporary folder; a cluster session without it
    is an error, since a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    key = sc.applicationId
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="ctrkit-checkpoints-")
    sc.setCheckpointDir(_LOCAL_FALLBACK[key])
    return sc.getCheckpointDir() or _LOCAL_FALLBACK[key]


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of a job, under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/ctrkit-runs/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint to the shared folder: pins non-deterministic assignments and survives executor loss."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def table_path(data_dir: str, name: str) -> str:
    """Path of a Parquet table `name` inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Read a Parquet table. With `spread`, a scan that yields fewer splits than the cluster has cores (a small
    file written as one row group) is spread over all cores before heavy per-row work; a large table already
    has enough splits and is left as it is, so no shuffle is added at scale."""
    df = spark.read.parquet(table_path(data_dir, name))
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df
