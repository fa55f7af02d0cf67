"""Score ad impressions as they arrive, each once, with a frozen vocabulary and a stored model.

Impressions can be delivered again, however late. The stream remembers the ids it has let through in its state, which it restores from its
checkpoint, so an id is scored the first time alone. Scores are written under the number of their batch, in place of what a stopped
batch may have left there. After a stop, nothing is therefore missing or there twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from ctrkit.operators import features
from ctrkit.operators.weights import load_model
from ctrkit.plans import mobile, models
from ctrkit.plans.common import output_dir
from ctrkit.session import table_path
from ctrkit.sources.logs import mobile_ad_rows
from ctrkit.spec import MOBILE_FIELDS

SCORES = "id string, label int, logit double, probability double"


def score_impressions(rows: DataFrame, encoder_path: str, model_path: str) -> DataFrame:
    """`id`, `label`, `logit` and `probability` of impressions with distinct ids, by a stored linear model."""
    encoded = mobile.encode_frozen(rows, f"{encoder_path}/vocabulary", f"{encoder_path}/layout", keep=("id",))
    weights, config = load_model(rows.sparkSession, model_path)
    linear = weights.where(F.col("name") == "linear").select("row", "vec")
    keyed = encoded.select(F.struct("id", "label").alias("_row"), "feat_index", "feat_value")
    scored = features.linear_term(keyed, linear, config["feature_space"], len(MOBILE_FIELDS), key="_row")
    return scored.select("_row.id", "_row.label", F.col("linear").alias("logit"), models.sigmoid(F.col("linear")).alias("probability"))


def start_scoring(spark: SparkSession, source: str, encoder_path: str, model_path: str, out_dir: str, since: str = mobile.HOLDOUT_HOUR,
                  max_files_per_trigger: int = 1000) -> StreamingQuery:
    """Score all impressions from hour `since` on that lie in the Parquet files at `source` (a folder or pattern) and weren't scored yet.

    Scores go to `<out_dir>/scores`. Started again with the same `out_dir`, the stream goes on where it stopped.
    """
    arriving = spark.readStream.schema(spark.read.parquet(source).schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    fresh = mobile_ad_rows(arriving).where(F.col("hour") >= since).dropDuplicates(["id"])

    def write(batch: DataFrame, number: int) -> None:
        score_impressions(batch, encoder_path, model_path).write.mode("overwrite").parquet(f"{out_dir}/scores/batch={number}")

    return fresh.writeStream.foreachBatch(write).option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start()


def stream_score_clicks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit a vocabulary on the mobile log's earlier rows and store a model, then score the later rows as a stream."""
    out_dir = output_dir(spark, "stream_score_clicks", out_dir)
    mobile.encode_holdout(spark, data_dir, out_dir=f"{out_dir}/encoder")
    space = models._feature_space(spark, f"{out_dir}/encoder/layout")
    models.stand_in_model(spark, space, f"{out_dir}/model", {})
    path = table_path(data_dir, "mobile_ad_log")
    # A pattern that fits this one file: the stream source lists files by pattern.
    start_scoring(spark, path[:-1] + "[" + path[-1] + "]", f"{out_dir}/encoder", f"{out_dir}/model", out_dir).awaitTermination()
    return spark.read.schema(SCORES).parquet(f"{out_dir}/scores").select("id", "label", "logit", "probability")
