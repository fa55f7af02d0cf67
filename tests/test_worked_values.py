"""Worked values of the layouts, label rules, scalers, quantiles, buckets, folds and stopping rule, on small rows
built here (including nulls and repeats)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ctrkit.functions import labels
from ctrkit.operators import numeric as num
from ctrkit.operators.history import best_step
from ctrkit.operators.split import stratified_folds
from ctrkit.operators.vocab import fit_vocabulary
from ctrkit.operators.encode import encode_categorical
from ctrkit.spec import display_policy, mobile_policy, search_policy, shared_policy, shop_policy


@pytest.fixture(scope="module")
def one_field(spark):
    values = ["a"] * 11 + ["b"] * 10 + ["c"] * 6 + ["d"] * 5 + ["e"] * 4 + [None, None]
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "row_id long, f string")


@pytest.mark.parametrize("policy, expected, space", [
    (shared_policy(5), {"a": 1, "b": 2, "c": 3, "d": 4, "e": 1, None: 0, "zz": 1}, 5),
    (display_policy(10, start=13), {"a": 15, "b": 14, "c": 14, "d": 14, "e": 14, None: 14, "zz": 14}, 16),
    (mobile_policy(5), {"a": 1, "b": 2, "c": 3, "d": 4, "e": 0, None: 0, "zz": 0}, 5),
    (search_policy(), {"a": 2, "b": 3, "c": 4, "d": 5, "e": 6, None: 1, "zz": 1}, 7),
    (shop_policy(5), {"a": 1, "b": 2, "c": 3, "d": 0, "e": 0, None: 0, "zz": 0}, 4),
])
def test_layouts(spark, one_field, policy, expected, space):
    vocab, layout = fit_vocabulary(one_field, ["f"], policy)
    assert layout.first()["feature_space"] == space
    probe = spark.createDataFrame([(k,) for k in expected], "f string")
    enc = encode_categorical(probe, ["f"], vocab, layout, policy, index_name="ids", value_name=None)
    got = {r["f"]: r["ids"][0] for r in enc.collect()}
    assert got == expected


def test_label_rules(spark):
    df = spark.createDataFrame([("3",), ("0.5",), ("-1",), ("abc",), (None,), ("NA",), ("1d",)], "t string")
    rows = df.select(labels.display_label(F.col("t")).alias("d"), labels.mobile_label(F.col("t")).alias("m"),
                     labels.search_label(F.col("t")).alias("s")).collect()
    assert [r.d for r in rows] == [3, 0, -1, 0, 0, 0, 0]
    assert [r.m for r in rows] == [1, 0, 1, 0, 0, 0, 0]
    assert [r.s for r in rows] == [1, 1, 0, 0, 0, 0, 0]


def test_log_scales(spark):
    df = spark.createDataFrame([([-1.0, 2.0, 2.5, 3.0, 10.0, 1000.0],)], "x array<double>")
    assert df.select(F.transform("x", num.log_square)).first()[0] == [-1, 2, 0, 1, 5, 47]
    smooth = df.select(F.transform("x", num.log_square_smooth)).first()[0]
    assert smooth[1] == 2 and smooth[2] == pytest.approx(0.839589, abs=1e-6) and smooth[4] == pytest.approx(5.301898, abs=1e-6)


def test_affine_scalers(spark):
    df = spark.createDataFrame([([1.0, 5.0],), ([3.0, 5.0],)], "v array<double>")
    mm = num.fit_minmax(df, "v", 2)
    sd = num.fit_standard(df, "v", 2)
    assert sorted(r[0] for r in df.select(num.apply_minmax(F.col("v"), mm)).collect()) == [[0.0, 0.0], [1.0, 0.0]]
    assert sorted(r[0] for r in df.select(num.apply_standard(F.col("v"), sd)).collect()) == [[0.0, 1.0], [2.0, 1.0]]


def test_quantile_edges_and_buckets(spark):
    vals = [0, 0, 0, 0, 1, 2, 3, 10, None]
    df = spark.createDataFrame([(float(v) if v is not None else None, 7.0 if v is not None else None, None)
                                for v in vals], "a double, b double, c double")
    edges = num.collect_edges(num.quantile_edges(df, ["a", "b", "c"], buckets=4))
    assert edges[0] == [0.0, 0.5, 2.25, 10.0]
    assert edges[1] == [7.0] and edges[2] == []
    probe = spark.createDataFrame([(None,), (-5.0,), (0.0,), (0.5,), (2.25,), (99.0,)], "x double")
    assert [r[0] for r in probe.select(num.bucket_ids(F.col("x"), edges[0])).collect()] == [0, 1, 1, 2, 3, 3]
    assert [r[0] for r in probe.select(num.bucket_ids(F.col("x"), edges[1])).collect()] == [0, 1, 1, 1, 1, 1]
    assert num.bucket_field_size(edges[1]) == 2 and num.bucket_field_size([]) == 1


def test_quantile_edges_match_numpy(spark):
    import numpy as np

    rng = np.random.default_rng(11)
    xs = [float(v) for v in np.round(rng.exponential(20, size=997))]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = num.collect_edges(num.quantile_edges(df, ["x"]))[0]
    want = sorted(set(float(v) for v in np.quantile(np.array(xs), np.linspace(0, 1, 101))))
    assert len(got) == len(want) and all(math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12) for a, b in zip(got, want))


def test_approx_edges_bracketed_by_exact(spark):
    import numpy as np

    rng = np.random.default_rng(5)
    xs = [float(v) for v in np.round(rng.lognormal(2, 1.5, size=3000), 1)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    approx = num.collect_edges(num.quantile_edges_approx(df, ["x"]))[0]
    arr = np.array(xs)
    assert approx[0] == arr.min() and approx[-1] == arr.max()
    for e in approx:
        # every approximate edge lies within the exact quantile band of some j/B +- 0.001
        ok = any(np.quantile(arr, max(q - 0.001, 0)) - 1e-9 <= e <= np.quantile(arr, min(q + 0.001, 1)) + 1e-9
                 for q in np.linspace(0, 1, 101))
        assert ok, e


def test_stratified_folds_counts_and_layout_independence(spark):
    rows = [(i, 0) for i in range(7)] + [(100 + i, 1) for i in range(4)]
    df = spark.createDataFrame(rows, "row_id long, label int")
    folds = stratified_folds(df, "row_id", "label", k=3, seed=2018)
    counts = {(r.fold, r.label): r["count"] for r in folds.groupBy("fold", "label").count().collect()}
    negs = sorted(counts.get((f, 0), 0) for f in (1, 2, 3))
    poss = sorted(counts.get((f, 1), 0) for f in (1, 2, 3))
    assert negs == [2, 2, 3] and poss == [1, 1, 2]
    again = stratified_folds(df.repartition(5), "row_id", "label", k=3, seed=2018)
    assert sorted(folds.collect()) == sorted(again.collect())


def test_folds_with_copies(spark):
    rows = [("x", 1)] * 7 + [("y", 0)] * 3 + [("z", 0)]
    df = spark.createDataFrame(rows, "id string, label int")
    folds = stratified_folds(df, "id", "label", k=3, seed=1, collapse_copies=True)
    assert folds.count() == 11
    per = {(r.fold, r.label): r["count"] for r in folds.groupBy("fold", "label").count().collect()}
    for label in (0, 1):
        c = [per.get((f, label), 0) for f in (1, 2, 3)]
        assert max(c) - min(c) <= 1


def test_best_step_rule(spark):
    aucs = [0.70, 0.72, 0.72, 0.71, 0.715, 0.90]
    rows = [(i, 7, "m", i + 1, v) for i, v in enumerate(aucs)]
    rows.append((50, 7, "m", 2, 0.60))   # a restarted run logs epoch 2 again; the later log wins
    rows.append((60, 8, "m", 1, None))   # a null metric counts as 0.0
    h = spark.createDataFrame(rows, "log_id long, run_id long, model string, epoch int, val_auc double")
    got = {r.run_id: r for r in best_step(h).collect()}
    assert (got[7].best_epoch, got[7].stop_epoch, got[7].epochs_used, got[7].best_val_auc) == (6, None, 6, 0.9)
    assert got[8].best_epoch == 1 and got[8].best_val_auc == 0.0 and got[8].stop_epoch is None
    h2 = spark.createDataFrame(rows[:6], "log_id long, run_id long, model string, epoch int, val_auc double")
    r = best_step(h2).first()
    assert (r.best_epoch, r.stop_epoch, r.epochs_used) == (2, 5, 5)
