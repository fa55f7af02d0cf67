"""Rules at their edges: one-class models, missing scores, large labels and numeric fields."""

from __future__ import annotations

import math
import os
import threading
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ctrkit.functions.labels import mobile_label
from ctrkit.operators import features, metrics, split
from ctrkit.plans import display, mobile, reports, search
from ctrkit.sources.logs import drop_inconsistent_labels
from ctrkit.spec import DatasetSpec, mobile_policy

SCORES = [("both", 1, 0.9), ("both", 0, 0.2), ("both", 0, None), ("clicks", 1, 0.7), ("clicks", 1, 0.4), ("unscored", 1, None)]


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame(SCORES, "model string, label int, score double").withColumns(
        {"loss": F.lit(None).cast("double"), "batch_id": F.lit(1)})


@pytest.mark.parametrize("auc", [metrics.auc_exact, metrics.auc_binned])
def test_auc_is_null_without_both_classes(scored, auc):
    assert {r["model"]: (r["n"], r["auc"]) for r in auc(scored).collect()} == {
        "both": (2, 1.0), "clicks": (2, None), "unscored": (0, None)}


def test_every_model_keeps_its_row(scored):
    loss = {r["model"]: (r["n"], r["log_loss"]) for r in metrics.log_loss(scored).collect()}
    assert loss["unscored"] == (0, None)
    assert loss["clicks"][1] == pytest.approx(-(math.log(0.7) + math.log(0.4)) / 2)
    assert metrics.threshold_metrics(scored).count() == 6
    report = {r["model"]: r for r in metrics.metrics_report(scored).collect()}
    assert set(report) == set(loss) and report["clicks"]["recall"] == 0.5
    assert [report["unscored"][c] for c in ("accuracy", "precision", "recall", "f1")] == [None] * 4


def test_evaluation_of_a_one_class_set(spark):
    rows = spark.createDataFrame([(1, [5], [1.0], 1), (2, [6], [1.0], 1)],
                                 "row_id long, feat_index array<long>, feat_value array<double>, label int")
    got = metrics.binned_report(rows.select("label", F.lit(0.5).alias("score")))
    assert got == {"n": 2, "auc": None, "loss": pytest.approx(math.log(2))}
    assert metrics.binned_report(rows.select("label", F.lit(None).cast("double").alias("score"))) == {"n": 0, "auc": None, "loss": None}


def test_report_in_one_pass_equals_the_two_metrics(spark, sf0001):
    scores = spark.read.parquet(os.path.join(sf0001, "score_log.parquet")).withColumn("model", F.lit("all"))
    got = metrics.binned_report(scores)
    auc, loss = metrics.auc_binned(scores).first(), metrics.log_loss(scores).first()
    assert got == {"n": auc["n"], "auc": pytest.approx(auc["auc"]), "loss": pytest.approx(loss["log_loss"])}


def test_mobile_label_of_large_numbers(spark):
    rows = spark.createDataFrame([("3000000000", 1), ("-1", 1), ("0.5", 0), ("0", 0), (None, 0), ("x", 0)], "raw string, want int")
    assert rows.where(mobile_label(F.col("raw")) != F.col("want")).count() == 0


def test_declared_numeric_fields_are_encoded(spark, scratch):
    rows = spark.createDataFrame([(i, float(i) if i else None, "a" if i % 2 else "b", "R") for i in range(12)],
                                 "id long, amount double, kind string, flag string")
    spec = DatasetSpec("typed", label="flag", label_value="R", key="id", numeric=["amount"], categorical=["kind"],
                       policy=mobile_policy(5))
    got = {r["id"]: r for r in mobile.prepare_dataset(rows, spec, f"{scratch}/typed").collect()}
    assert (got[0]["feat_index"], got[0]["feat_value"]) == ([1, 4], [0.0, 1.0])
    assert (got[3]["feat_index"], got[3]["feat_value"], got[3]["label"]) == ([1, 3], [3.0, 1.0], 1)
    with pytest.raises(ValueError):
        mobile.prepare_dataset(rows.withColumn("amount", F.lit("1")), spec, f"{scratch}/text")


def test_typed_table_has_every_row_in_even_folds(spark, sf0001):
    got = mobile.prepare_typed_table(spark, sf0001)
    lines = spark.read.parquet(os.path.join(sf0001, "lineitem.parquet"))
    assert got.count() == lines.count()
    assert got.where("label = 1").count() == lines.where("l_returnflag = 'R'").count()
    for label in (0, 1):
        sizes = [r["count"] for r in got.where(F.col("label") == label).groupBy("fold").count().collect()]
        assert len(sizes) == 10 and max(sizes) - min(sizes) <= 1


def test_layer_norm(spark):
    v = [1.0, 2.0, 4.0, 9.0]
    row = spark.createDataFrame([(v,)], "v array<double>").select(features.layer_norm(F.col("v"), 4, 1e-8)).first()[0]
    assert row == pytest.approx(list((np.array(v) - np.mean(v)) / np.sqrt(np.var(v) + 1e-8)))


def test_encoding_is_the_same_by_broadcast_and_by_shuffle(spark, scratch):
    from ctrkit.operators.encode import encode_categorical
    from ctrkit.plans.common import fit_and_store

    rows = spark.createDataFrame([(i, f"v{i % 4}" if i % 3 else None, f"w{i % 2}") for i in range(60)], "id long, a string, b string")
    vocab, layout = fit_and_store(rows, ["a", "b"], mobile_policy(5), f"{scratch}/encode")
    both = [{r["id"]: (r["cat_index"], r["cat_value"]) for r in encode_categorical(
        rows, ["a", "b"], vocab, layout, mobile_policy(5), broadcast_bytes=limit).collect()} for limit in (10_000, 150, 0)]
    assert both[0] == both[1] == both[2] and len(both[0]) == 60


def test_fields_with_many_values_do_not_share_a_table(spark):
    from ctrkit.operators.encode import distinct_seed, fields_to_broadcast

    sizes = {0: 3, 1: 40, 2: 2, 3: 5, 4: 90}
    vocab = spark.createDataFrame([(pos, f"v{i:03}") for pos, n in sizes.items() for i in range(n)], "field_pos int, value string")
    row = 64 + 4
    assert fields_to_broadcast(vocab, 1000 * row, 10 * row) == [[2, 0, 3], [1], [4]]
    assert fields_to_broadcast(vocab, 60 * row, 10 * row) == [[2, 0, 3], [1]]
    assert fields_to_broadcast(vocab, row, 10 * row) == []
    assert distinct_seed(vocab) == 0


def test_a_value_with_the_key_of_another_takes_the_fallback_id(spark, scratch, monkeypatch):
    from ctrkit.operators import encode
    from ctrkit.plans.common import fit_and_store

    monkeypatch.setattr(encode, "value_key", lambda pos, value, seed: F.length(value).cast("long") + 100 * pos + F.lit(seed) * 0)
    rows = spark.createDataFrame([(i, "x" if i < 20 else "y" if i < 22 else "long") for i in range(40)], "id long, a string")
    vocab, layout = fit_and_store(rows, ["a"], mobile_policy(5), f"{scratch}/same_key")
    got = {r["a"]: r["cat_index"][0] for r in encode.encode_categorical(rows, ["a"], vocab, layout, mobile_policy(5)).collect()}
    ids = {r["value"]: r["feature_id"] for r in vocab.collect()}
    assert set(ids) == {"x", "long"} and got == {**ids, "y": layout.first()["fallback_id"]}


def test_folds_do_not_depend_on_the_number_of_buckets(spark):
    rows = spark.range(500).select("id", (F.col("id") % 3).cast("int").alias("label"))
    few, many = ({r["id"]: r["fold"] for r in split.stratified_folds(rows, "id", rows=n).collect()} for n in (500, 10 ** 11))
    assert few == many and len(few) == 500
    assert [split.bucket_bits(n) for n in (0, 10 ** 9, 4 * 10 ** 11)] == [12, 12, 19]


def test_larger_tables_get_their_folds_from_more_tasks(spark, monkeypatch):
    rows = spark.range(2000).select("id", (F.col("id") % 3).cast("int").alias("label"))
    want = {r["id"]: r["fold"] for r in split.stratified_folds(rows, "id").collect()}
    monkeypatch.setattr(split, "TASK_ROWS", 50)
    got = split.stratified_folds(rows, "id").withColumn("task", F.spark_partition_id()).collect()
    assert {r["id"]: r["fold"] for r in got} == want
    assert max(Counter(r["task"] for r in got).values()) <= 200


def test_folds_group_copies_once(spark, scratch, monkeypatch):
    spark.createDataFrame([("a", 1)] * 30 + [("b", 0)] * 5, "id string, label int").write.parquet(f"{scratch}/rows")
    for task_rows in (100, 10):
        monkeypatch.setattr(split, "TASK_ROWS", task_rows)
        folds = split.stratified_folds(spark.read.parquet(f"{scratch}/rows"), "id", k=10, collapse_copies=True)
        assert sorted(Counter((r["id"], r["fold"]) for r in folds.collect()).values()) == [1] * 5 + [3] * 10
        assert folds._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [id") == 1


def test_logs_are_prepared_side_by_side(spark, scratch, monkeypatch):
    all_begun = threading.Barrier(3, timeout=60)

    def prepare(spark, data_dir, out_dir):
        all_begun.wait()
        spark.createDataFrame([(9,)], "feature_space long").write.parquet(f"{out_dir}/layout")
        return spark.createDataFrame([([1, 8], [0.5, 1.0])], "feat_index array<long>, feat_value array<double>")

    for module, name in ((display, "prepare_display_log"), (mobile, "prepare_mobile_ad_log"), (search, "prepare_search_ad_log")):
        monkeypatch.setattr(module, name, prepare)
    got = [tuple(r) for r in reports.dataset_info(spark, "", scratch).collect()]
    assert got == [(name, 1, 2, 2, 1, 8, 0.5, 1.0, 9) for name in ("display", "mobile", "search")]


def test_copies_of_a_row_are_numbered_without_gaps(spark, monkeypatch):
    monkeypatch.setattr(split, "COPIES_AT_ONCE", 4)
    rows = spark.createDataFrame([("a", 9), ("b", 1), ("c", 4)], "k string, n long")
    got = sorted((r["k"], r["j"]) for r in split.numbered_copies(rows, "n", "j").collect())
    assert got == [("a", i) for i in range(9)] + [("b", 0)] + [("c", i) for i in range(4)]
