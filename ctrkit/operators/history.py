"""Training history and run results: early-stopping selection and repeated-run summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def best_step(history: DataFrame, patience: int = 3, metric: str = "val_auc", run: str = "run_id",
              step: str = "epoch", version: str = "log_id", min_delta: float = 0.0) -> DataFrame:
    """Per run: the best step by `metric` (higher is better) and the step where `patience` non-improving
    steps in a row stop training; steps after the stop are ignored.

    A step logged twice keeps its row with the larger `version`. A null metric counts as 0.0. A step improves
    when its value is above the best so far plus `min_delta` (the first step always improves). Runs are
    independent, so the window is partitioned by run and stays parallel.
    """
    latest = history.groupBy(run, step).agg(
        F.max_by(F.struct("model", F.col(metric).alias("_m")), F.col(version)).alias("_r"))
    rows = latest.select(run, step, F.col("_r.model").alias("model"),
                         F.coalesce(F.col("_r._m"), F.lit(0.0)).alias("_v"))
    ordered = Window.partitionBy(run).orderBy(step)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select("*", F.row_number().over(ordered).alias("_i"), F.max("_v").over(before).alias("_best"))
    rows = rows.withColumn("_imp", F.col("_best").isNull() | (F.col("_v") > F.col("_best") + F.lit(min_delta)))
    rows = rows.withColumn("_last", F.max(F.when(F.col("_imp"), F.col("_i"))).over(upto))
    whole = Window.partitionBy(run)
    rows = rows.withColumn("_stop", F.min(F.when(F.col("_i") - F.col("_last") >= patience, F.col("_i"))).over(whole))
    used = rows.where(F.col("_stop").isNull() | (F.col("_i") <= F.col("_stop")))
    agg = used.groupBy(run).agg(
        F.first("model").alias("model"),
        F.max_by(F.col(step), F.when(F.col("_imp"), F.col("_i"))).alias("best_epoch"),
        F.max_by(F.col("_v"), F.when(F.col("_imp"), F.col("_i"))).alias("best_val_auc"),
        F.max(F.when(F.col("_i") == F.col("_stop"), F.col(step))).alias("stop_epoch"),
        F.count(F.lit(1)).alias("epochs_used"))
    return agg.select(F.col(run).cast("long").alias("run_id"), "model", F.col("best_epoch").cast("int"),
                      F.col("best_val_auc").cast("double"), F.col("stop_epoch").cast("int"),
                      F.col("epochs_used").cast("int"))


def run_summary(results: DataFrame, group: str = "model", auc: str = "test_auc", loss: str = "test_loss"):
    """Per model: runs, failed runs (a null metric), and mean / population sd of AUC and loss over the rest."""
    ok = F.col(auc).isNotNull() & F.col(loss).isNotNull()
    agg = results.groupBy(group).agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(~ok).alias("failed"),
        F.avg(F.when(ok, F.col(auc))).alias("auc_mean"), F.stddev_pop(F.when(ok, F.col(auc))).alias("auc_std"),
        F.avg(F.when(ok, F.col(loss))).alias("loss_mean"), F.stddev_pop(F.when(ok, F.col(loss))).alias("loss_std"))
    return agg.select(group, F.col("runs").cast("long"), F.col("failed").cast("long"), "auc_mean", "auc_std",
                      "loss_mean", "loss_std")
