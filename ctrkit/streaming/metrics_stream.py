"""Running AUC, log loss and counts per model over predictions that arrive as a stream.

Each micro-batch is reduced to small partial aggregates — per (model, threshold bin) counts and loss sums, per
(model, arrival batch) loss sums, per model skipped rows — and written under its epoch id with overwrite, so a
replayed epoch after a failure replaces its own output instead of adding to it. The stream itself keeps no
state beyond its source offsets; the final metrics are one batch aggregation over the partials. Binned AUC
needs only 200 counts per model, which is what keeps the state bounded; the result does not depend on arrival
order or on how the stream is cut into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrkit.operators.metrics import _auc_from_bins, log_loss_terms, threshold_bin
from ctrkit.plans.common import output_dir
from ctrkit.session import table_path


def _partials(batch: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    valid = batch.where(F.col("score").isNotNull())
    bins = valid.groupBy("model", threshold_bin(F.col("score")).alias("i")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("label") == 1).alias("_p"),
        F.count_if(F.col("label") == 0).alias("_q"), F.sum(log_loss_terms("label", "score")).alias("_ll"))
    losses = valid.where(F.col("loss").isNotNull()).groupBy("model", "batch_id").agg(
        F.sum("loss").alias("_ls"), F.count(F.lit(1)).alias("_lc"))
    skipped = batch.groupBy("model").agg(F.count_if(F.col("score").isNull()).alias("_skipped"))
    return bins, losses, skipped


def start_metrics_stream(spark: SparkSession, source: str, state_dir: str, max_files_per_trigger: int = 1000,
                         available_now: bool = True):
    """Start the stream from Parquet files at `source` (a folder or glob); partials go under state_dir.

    `max_files_per_trigger` bounds a micro-batch; what is left over comes in the next one.
    """
    schema = spark.read.parquet(source).schema
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(source).select("model", "label", "score", "loss", "batch_id"))

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()  # all three outputs read it
        try:
            for name, part in zip(("bins", "losses", "skipped"), _partials(batch)):
                part.write.mode("overwrite").parquet(f"{state_dir}/partials/{name}/epoch={epoch_id}")
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(write_epoch).option("checkpointLocation", f"{state_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_stream_metrics(spark: SparkSession, state_dir: str) -> DataFrame:
    """Final metrics from the partials written so far: one row per model."""
    base = f"{state_dir}/partials"
    bins = spark.read.parquet(f"{base}/bins").groupBy("model", "i").agg(
        *[F.sum(c).alias(c) for c in ("_n", "_p", "_q", "_ll")])
    losses = spark.read.parquet(f"{base}/losses").groupBy("model", "batch_id").agg(
        (F.sum("_ls") / F.sum("_lc")).alias("_m")).groupBy("model").agg(F.avg("_m").alias("mean_batch_loss"))
    skipped = spark.read.parquet(f"{base}/skipped").groupBy("model").agg(F.sum("_skipped").alias("skipped"))
    auc = _auc_from_bins(bins, ["model"])
    totals = bins.groupBy("model").agg(F.sum("_p").alias("positives"), F.sum("_ll").alias("_ll"),
                                       F.sum("_n").alias("_n"))
    out = skipped.join(auc, "model", "left").join(totals, "model", "left").join(losses, "model", "left")
    return out.select(
        "model", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.coalesce(F.col("positives"), F.lit(0)).cast("long").alias("positives"),
        F.col("skipped").cast("long"), "auc",
        F.when(F.col("_n") > 0, F.col("_ll") / F.col("_n")).alias("log_loss"), "mean_batch_loss")


def stream_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   source: str | None = None) -> DataFrame:
    """Run the prediction stream over score_log to completion and return the final per-model metrics."""
    state_dir = output_dir(spark, "stream_metrics", out_dir)
    if source is None:
        path = table_path(data_dir, "score_log")
        source = path[:-1] + "[" + path[-1] + "]"  # a one-file glob: the stream source lists files by pattern
    q = start_metrics_stream(spark, source, state_dir)
    q.awaitTermination()
    return read_stream_metrics(spark, state_dir)
