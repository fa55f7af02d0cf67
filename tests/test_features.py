"""Vector operators against worked values and a NumPy brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ctrkit.operators import features as feat

def _one(spark, col, x):
    df = spark.createDataFrame([(x,)], "x array<double>")
    return df.select(col.alias("y")).first()["y"]

def test_view_indices_known_values():
    assert feat.view_indices(8, 4, 1, 0) == [2, 6, 5, 1]
    assert feat.view_indices(8, 4, 1, 1) == [6, 2, 4, 0]
    chained = feat.view_indices(8, 12, 1, 0)
    assert chained[:8] == list(np.random.RandomState(1000).permutation(8))
    assert len(chained) == 12

def test_competitive_sparsify_steps(spark):
    x = [-1.0, 0.2, 1.0, 2.8]
    one = _one(spark, feat.competitive_sparsify(F.col("x"), [0.5], 4), x)
    two = _one(spark, feat.competitive_sparsify(F.col("x"), [0.5, 0.5], 4), x)
    assert np.allclose(one, [0, 0, 0.5, 2.3])
    assert np.allclose(two, [0, 0, 0.15, 1.95])

def test_sparsify_never_revives_a_zero(spark):
    rng = np.random.default_rng(3)
    x = [float(v) for v in rng.normal(size=16)]
    out = _one(spark, feat.competitive_sparsify(F.col("x"), [0.3] * 5, 16), x)
    assert all(o == 0.0 for xi, o in zip(x, out) if xi <= 0)

def test_fm_and_pairs(spark):
    x = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]
    assert _one(spark, feat.fm_term(F.col("x"), 3, 2), x) == pytest.approx(67)
    assert _one(spark, feat.pairwise_dots(F.col("x"), 3, 2), x) == pytest.approx([11, 17, 39])
    assert _one(spark, feat.pairwise_dots(F.col("x"), 3, 2, mask=[1, 0, 1]), x) == pytest.approx([11, 0, 39])

def test_fm_equals_sum_of_pairs(spark):
    rng = np.random.default_rng(7)
    x = [float(v) for v in rng.normal(size=44)]
    fm = _one(spark, feat.fm_term(F.col("x"), 11, 4), x)
    pairs = _one(spark, feat.pairwise_dots(F.col("x"), 11, 4), x)
    assert fm == pytest.approx(sum(pairs))

def test_layer_norm_ends(spark):
    y6 = _one(spark, feat.layer_norm(F.col("x"), 3, 1e-6), [1.0, 2.0, 3.0])
    y3 = _one(spark, feat.layer_norm(F.col("x"), 3, 1e-3), [1.0, 2.0, 3.0])
    assert y6[0] == pytest.approx(-1.224744, abs=1e-6) and y6[2] == pytest.approx(1.224744, abs=1e-6)
    assert y3[2] == pytest.approx(1.223827, abs=1e-6)

def test_topk_keeps_repeats(spark):
    assert _one(spark, feat.topk(F.col("x"), 3), [0.1, 0.5, 0.5, -1.0]) == [0.5, 0.5, 0.1]

def test_prune_mask_ties_stay(spark):
    gates = spark.createDataFrame([(0, 0.9), (1, 0.5), (2, 0.5), (3, -1.0)], "pair_index int, gate double")
    out = feat.prune_mask(gates, 0.5).orderBy("pair_index").select("keep").collect()
    assert [r[0] for r in out] == [1, 1, 1, 0]

def test_lookup_matches_numpy(spark):
    table = spark.createDataFrame([(i, [float(i), -float(i)]) for i in range(5)], "row bigint, vec array<double>")
    ex = spark.createDataFrame([(1, [0, 3], [1.0, 0.5]), (2, [4, 2], [0.0, 2.0])],
                               "row_id bigint, feat_index array<bigint>, feat_value array<double>")
    for budget in (1 << 30, 0):  # broadcast and shuffle join
        got = {(r.row_id, r.field_pos): r.vec for r in feat.lookup(ex, table, 5, 2, budget).collect()}
        assert got[(1, 1)] == [1.5, -1.5] and got[(2, 0)] == [0.0, -0.0] and got[(2, 1)] == [4.0, -4.0]


def test_flat_lookup_and_linear_agree_across_join_strategies(spark):
    table = spark.createDataFrame([(i, [float(i), -float(i)]) for i in range(5)], "row bigint, vec array<double>")
    lin = spark.createDataFrame([(i, [0.5 * i]) for i in range(5)], "row bigint, vec array<double>")
    # id 7 is outside the table: it looks up zeros, as an unseen feature would
    ex = spark.createDataFrame([(1, [0, 3], [1.0, 0.5]), (2, [4, 2], [0.0, 2.0]), (3, [7, 1], [1.0, 1.0])],
                               "row_id bigint, feat_index array<bigint>, feat_value array<double>")
    want_x = {1: [0.0, -0.0, 1.5, -1.5], 2: [0.0, -0.0, 4.0, -4.0], 3: [0.0, 0.0, 1.0, -1.0]}
    want_lin = {1: 0.75, 2: 2.0, 3: 0.5}
    for budget in (1 << 30, 0):  # per-field broadcast joins, then the shuffle join with regrouping
        x = {r.row_id: r.x for r in feat.lookup_flat(ex, table, 5, 2, 2, budget).collect()}
        assert x == want_x
        li = {r.row_id: r.linear for r in feat.linear_term(ex, lin, 5, 2, budget).collect()}
        assert li == pytest.approx(want_lin)
        both = {r.row_id: (r.x, r.linear) for r in feat.lookup_flat_linear(ex, table, lin, 5, 2, 2, budget).collect()}
        assert {k: v[0] for k, v in both.items()} == want_x
        assert {k: v[1] for k, v in both.items()} == pytest.approx(want_lin)


def test_squeeze_excite_matches_numpy(spark):
    rng = np.random.default_rng(11)
    shapes = {"squeeze_w": (4, 2), "squeeze_b": (1, 2), "excite_w": (2, 4), "excite_b": (1, 4)}
    tables = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    rows = rng.normal(size=(6, 4, 3))
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "i int, v array<array<double>>")
    got = {r["i"]: r["y"] for r in df.select("i", feat.squeeze_excite(F.col("v"), 3, tables).alias("y")).collect()}
    hidden = np.maximum(0, rows.mean(axis=2) @ tables["squeeze_w"] + tables["squeeze_b"])
    gates = 1 / (1 + np.exp(-(hidden @ tables["excite_w"] + tables["excite_b"])))
    assert np.allclose([got[i] for i in range(6)], (rows * gates[:, :, None]).sum(axis=1))


def test_views_merged_with_stored_weights(spark, sf0001, scratch):
    from ctrkit.operators import weights as W
    from ctrkit.plans import models

    got = {r["row_id"]: r["vec"] for r in models.fuse_views_weighted(spark, sf0001, scratch).collect()}
    stored = W.load_model(spark, f"{scratch}/model")[0]
    t = W.dense_matrices(stored, list(models.FUSE_TABLES))
    embedding = {r["row"]: np.array(r["vec"]) for r in stored.where("name = 'embedding'").collect()}
    rows = spark.read.parquet(f"{scratch}/search/examples").select("row_id", "feat_index", "feat_value").collect()
    x = np.array([np.concatenate([embedding[i] * v for i, v in zip(r["feat_index"], r["feat_value"])]) for r in rows])
    views = np.stack([x[:, feat.view_indices(44, 16, 1, v)] for v in range(2)], axis=1)
    views = (views - views.mean(axis=2, keepdims=True)) / np.sqrt(views.var(axis=2, keepdims=True) + 1e-6)
    views = views * t["view_scale"] + t["view_shift"]
    hidden = np.maximum(0, views.mean(axis=2) @ t["squeeze_w"] + t["squeeze_b"])
    gates = 1 / (1 + np.exp(-(hidden @ t["excite_w"] + t["excite_b"])))
    assert len(got) == len(rows)
    assert np.allclose([got[r["row_id"]] for r in rows], (views * gates[:, :, None]).sum(axis=1))
