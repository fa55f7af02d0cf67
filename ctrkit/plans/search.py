"""Jobs on the multi-file search-ad log: a click count and 11 categorical fields per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrkit.functions.labels import search_label
from ctrkit.operators.encode import encode_categorical
from ctrkit.operators.split import stratified_folds
from ctrkit.operators.vocab import fit_vocabulary
from ctrkit.plans.common import fit_and_store, output_dir, write_read
from ctrkit.sources.logs import read_search_ad_log
from ctrkit.spec import SEARCH_FIELDS, search_policy

FOLD_SEED = 2018


def vocab_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every seen value kept; ids from 1; missing and unseen at each field's offset."""
    vocab, _ = fit_vocabulary(read_search_ad_log(spark, data_dir), SEARCH_FIELDS, search_policy())
    return vocab


def prepare_search_ad_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Search log -> binary-labelled encoded examples with presence values and ten stratified folds.

    Writes `vocabulary`, `layout` and `examples` (partitioned by fold); returns the examples read back.
    """
    out_dir = output_dir(spark, "prepare_search_ad_log", out_dir)
    raw = read_search_ad_log(spark, data_dir)
    policy = search_policy()
    vocab, layout = fit_and_store(raw, SEARCH_FIELDS, policy, out_dir)
    enc = encode_categorical(raw, SEARCH_FIELDS, vocab, layout, policy, index_name="feat_index",
                             value_name="feat_value", presence_values=True)
    ex = enc.select("row_id", "file_name", "feat_index", "feat_value",
                    search_label(F.col("raw_clicks")).alias("label"))
    ex = stratified_folds(write_read(ex, f"{out_dir}/encoded"), "row_id", "label", k=10, seed=FOLD_SEED)
    written = write_read(ex, f"{out_dir}/examples", partition_by=["fold"])
    return written.select("row_id", "file_name", "feat_index", "feat_value", "label", F.col("fold").cast("int"))

