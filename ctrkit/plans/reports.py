"""Reports over stored predictions, training history, run results and the prepared datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrkit.operators import history as hist
from ctrkit.operators import metrics as m
from ctrkit.plans.common import output_dir, side_by_side
from ctrkit.session import load_table


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "score_log", spread=True).select("model", "label", "score", "loss", "batch_id")


def auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC per model over non-null scores, redelivered rows counted each time."""
    return m.auc_exact(_scores(spark, data_dir))


def auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 200-threshold trapezoid AUC per model, as reported by the training runs."""
    return m.auc_binned(_scores(spark, data_dir))


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean clipped binary cross-entropy per model."""
    return m.log_loss(_scores(spark, data_dir))


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and accuracy, precision, recall, F1 per model at 0.5, inclusive and strict."""
    return m.threshold_metrics(_scores(spark, data_dir))


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One metrics row per model."""
    return m.metrics_report(_scores(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population sd of test AUC and loss per model over successful runs."""
    return hist.run_summary(load_table(spark, data_dir, "run_results"))


def best_step(spark: SparkSession, data_dir: str, patience: int = 3) -> DataFrame:
    """Best epoch by validation AUC and the patience-3 stop epoch of every run."""
    return hist.best_step(load_table(spark, data_dir, "train_history"), patience=patience)


def label_distribution(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows, class counts and positive ratio of every prepared dataset."""
    from ctrkit.plans import display, mobile, search, shop

    base = output_dir(spark, "label_distribution", out_dir)
    parts = side_by_side(
        lambda: display.prepare_display_log(spark, data_dir, f"{base}/display").select(F.lit("display").alias("dataset"), "label"),
        lambda: mobile.prepare_mobile_ad_log(spark, data_dir, f"{base}/mobile").select(F.lit("mobile").alias("dataset"), "label"),
        lambda: search.prepare_search_ad_log(spark, data_dir, f"{base}/search").select(F.lit("search").alias("dataset"), "label"),
        lambda: shop.prepare_shop_log(spark, data_dir, f"{base}/shop").select(
            F.concat(F.lit("shop_"), F.col("sample_set")).alias("dataset"), "label"))
    allx = parts[0]
    for p in parts[1:]:
        allx = allx.unionByName(p)
    return m.label_counts(allx, ["dataset"])


def field_offsets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Size, offset and fallback id of every field of the four prepared logs, and each feature space."""
    from ctrkit.operators.vocab import fit_vocabulary
    from ctrkit.plans import display, shop
    from ctrkit.sources.logs import read_mobile_ad_log, read_search_ad_log
    from ctrkit.spec import (DISPLAY_CATEGORICAL, MOBILE_FIELDS, SEARCH_FIELDS, display_policy, mobile_policy,
                             search_policy, shop_policy)

    from ctrkit.sources.logs import read_display_log

    _, lay_d = fit_vocabulary(read_display_log(spark, data_dir), DISPLAY_CATEGORICAL, display_policy())
    _, lay_m = fit_vocabulary(read_mobile_ad_log(spark, data_dir), MOBILE_FIELDS, mobile_policy())
    _, lay_s = fit_vocabulary(read_search_ad_log(spark, data_dir), SEARCH_FIELDS, search_policy())
    ids = shop._ids_and_weights(shop.project_fields(spark, data_dir))
    _, lay_h = fit_vocabulary(ids.where(F.col("sample_set") == "train"), shop.FIELD_COLUMNS, shop_policy())
    cols = ["field_pos", "field", "kind", "size", "offset", "fallback_id", "feature_space"]
    out = display.display_layout(lay_d).select(F.lit("display").alias("dataset"), *cols)
    for name, lay in (("mobile", lay_m), ("search", lay_s), ("shop", lay_h)):
        out = out.unionByName(lay.select(F.lit(name).alias("dataset"), *cols))
    return out


def dataset_info(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows, array widths, id and value ranges and feature space of each encoded dataset, over all rows."""
    from ctrkit.plans import display, mobile, search

    base = output_dir(spark, "dataset_info", out_dir)
    frames, names = [], ("display", "mobile", "search")
    prepared = side_by_side(
        lambda: display.prepare_display_log(spark, data_dir, f"{base}/display"),
        lambda: mobile.prepare_mobile_ad_log(spark, data_dir, f"{base}/mobile"),
        lambda: search.prepare_search_ad_log(spark, data_dir, f"{base}/search"))
    for name, ex in zip(names, prepared):
        space = spark.read.parquet(f"{base}/{name}/layout").agg(F.max("feature_space")).first()[0]
        info = ex.agg(
            F.count(F.lit(1)).alias("rows"), F.min(F.size("feat_index")).alias("min_width"),
            F.max(F.size("feat_index")).alias("max_width"),
            F.min(F.array_min("feat_index")).alias("min_id"), F.max(F.array_max("feat_index")).alias("max_id"),
            F.min(F.array_min("feat_value")).alias("min_value"), F.max(F.array_max("feat_value")).alias("max_value"))
        frames.append(info.select(F.lit(name).alias("dataset"), "*", F.lit(space).alias("feature_space")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("dataset", F.col("rows").cast("long"), F.col("min_width").cast("int"),
                      F.col("max_width").cast("int"), F.col("min_id").cast("long"), F.col("max_id").cast("long"),
                      "min_value", "max_value", F.col("feature_space").cast("long"))


def derive_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer training label of every parsed row of the display, mobile and search logs, by each log's rule."""
    from ctrkit.functions.labels import display_label, mobile_label, search_label
    from ctrkit.sources.logs import read_display_log, read_mobile_ad_log, read_search_ad_log

    d = read_display_log(spark, data_dir).select(F.lit("display").alias("source"),
                                                  F.col("row_id").cast("string").alias("row_ref"),
                                                  display_label(F.col("raw_label")).alias("label"))
    m_ = read_mobile_ad_log(spark, data_dir).select(F.lit("mobile").alias("source"), F.col("id").alias("row_ref"),
                                                    mobile_label(F.col("raw_label")).alias("label"))
    s = read_search_ad_log(spark, data_dir).select(F.lit("search").alias("source"),
                                                   F.col("row_id").cast("string").alias("row_ref"),
                                                   search_label(F.col("raw_clicks")).alias("label"))
    return d.unionByName(m_).unionByName(s)
