"""Reference SQL by job name: DuckDB statements over the raw tables that state what a job returns."""

from __future__ import annotations

from ctrkit.plans import reference_sql as plans_sql
from ctrkit.sources import reference_sql as sources_sql

REFERENCE_SQL: dict[str, str] = {
    "read_display_log": sources_sql.READ_DISPLAY_LOG_SQL,
    "read_mobile_ad_log": sources_sql.READ_MOBILE_AD_LOG_SQL,
    "normalize_nulls": sources_sql.NORMALIZE_NULLS_SQL,
    "read_search_ad_log": sources_sql.READ_SEARCH_AD_LOG_SQL,
    "drop_malformed": sources_sql.DROP_MALFORMED_SQL,
    "parse_feature_bag": sources_sql.PARSE_FEATURE_BAG_SQL,
    "read_shop_common": sources_sql.READ_SHOP_COMMON_SQL,
    "read_shop_samples": sources_sql.READ_SHOP_SAMPLES_SQL,
    "drop_inconsistent_labels": sources_sql.DROP_INCONSISTENT_LABELS_SQL,
    "vocab_display": plans_sql.VOCAB_DISPLAY_SQL,
    "vocab_mobile": plans_sql.VOCAB_MOBILE_SQL,
    "vocab_shared": plans_sql.VOCAB_SHARED_SQL,
    "vocab_search": plans_sql.VOCAB_SEARCH_SQL,
    "value_counts": plans_sql.VALUE_COUNTS_SQL,
    "encode_categorical": plans_sql.ENCODE_CATEGORICAL_SQL,
    "encode_numeric": plans_sql.ENCODE_NUMERIC_SQL,
    "scale_log_square": plans_sql.SCALE_LOG_SQUARE_SQL,
    "scale_log_square_smooth": plans_sql.SCALE_LOG_SQUARE_SMOOTH_SQL,
    "scale_minmax": plans_sql.SCALE_MINMAX_SQL,
    "scale_standard": plans_sql.SCALE_STANDARD_SQL,
    "head_rows": plans_sql.HEAD_ROWS_SQL,
    "cardinality_report": plans_sql.CARDINALITY_REPORT_SQL,
    "quantile_edges": plans_sql.QUANTILE_EDGES_SQL,
    "bucketize": plans_sql.BUCKETIZE_SQL,
    "auc_exact": plans_sql.AUC_EXACT_SQL,
    "auc_binned": plans_sql.AUC_BINNED_SQL,
    "log_loss": plans_sql.LOG_LOSS_SQL,
    "threshold_metrics": plans_sql.THRESHOLD_METRICS_SQL,
    "metrics_report": plans_sql.METRICS_REPORT_SQL,
    "run_summary": plans_sql.RUN_SUMMARY_SQL,
    "best_step": plans_sql.BEST_STEP_SQL,
    "derive_label": plans_sql.DERIVE_LABEL_SQL,
    "label_distribution": plans_sql.LABEL_DISTRIBUTION_SQL,
    "stratified_kfold": plans_sql.STRATIFIED_KFOLD_SQL,
}
