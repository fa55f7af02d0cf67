"""Scoring of saved examples, and ranking within users, against plain-Python results."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ctrkit.operators import metrics as m
from ctrkit.operators import weights as W
from ctrkit.plans import models


def _auc(rows):
    pos, neg = [s for y, s in rows if y == 1], [s for y, s in rows if y == 0]
    return sum((p > q) + (p == q) / 2 for p in pos for q in neg) / (len(pos) * len(neg)) if pos and neg else None


def _expected(rows):
    users = {}
    for user, y, s in rows:
        if user is not None:
            users.setdefault(user, []).append((y, s))
    rated = [(len(r), _auc(r)) for r in users.values() if _auc(r) is not None]
    n = sum(c for c, _ in rated)
    return (len(rows), len(users), len(rated), n, _auc([r[1:] for r in rows]), sum(c * a for c, a in rated) / n if n else None)


def test_grouped_auc_matches_all_pairs(spark):
    draw = np.random.default_rng(5)
    rows = [(["a", "A", "b ", "b", "c", None][draw.integers(6)], int(draw.integers(2)), float(draw.integers(-9, 9)) / 10)
            for _ in range(400)] + [("only clicks", 1, 0.5)] * 3
    schema = "user string, label int, score double"
    got = m.grouped_auc(spark.createDataFrame(rows, schema)).first()
    assert tuple(got) == pytest.approx(_expected(rows))
    moved = m.grouped_auc(spark.createDataFrame([(u, y, s + (5.0 if u == "a" else 0.0)) for u, y, s in rows], schema)).first()
    assert moved["gauc"] == pytest.approx(got["gauc"]) and moved["auc"] != pytest.approx(got["auc"])
    assert tuple(m.grouped_auc(spark.createDataFrame([], schema)).first()) == (0, 0, 0, 0, None, None)
    assert tuple(m.grouped_auc(spark.createDataFrame([("a", 1, 0.1), (None, 0, 0.2)], schema)).first()) == (2, 1, 0, 0, 0.0, None)


def test_grouped_auc_of_the_mobile_log(spark, odd, scratch):
    from ctrkit.plans import mobile

    got = models.grouped_auc(spark, odd, scratch).first()
    hold = mobile.encode_holdout(spark, odd, keep=("device_id",)).collect()
    weights = {r["row"]: r["vec"][0] for r in W.load_model(spark, f"{scratch}/model")[0].where("name = 'linear'").collect()}
    rows = [(r["device_id"], r["label"], round(sum(weights[i] * v for i, v in zip(r["feat_index"], r["feat_value"])), 4))
            for r in hold]
    assert tuple(got) == pytest.approx(_expected(rows))


def test_saved_examples_are_scored_with_stored_statistics(spark, sf0001, scratch):
    got = {r["row_id"]: r for r in models.score_saved_examples(spark, sf0001, scratch).collect()}
    saved = spark.read.parquet(f"{scratch}/search/examples")
    rows = saved.collect()
    embedding = {r["row"]: r["vec"] for r in W.load_model(spark, f"{scratch}/model")[0].where("name = 'embedding'").collect()}
    w0, b0, w1, b1 = (W.stand_in_matrix(n, *models.MLP_TABLES[n]) for n in ("dense_0", "bias_0", "dense_1", "bias_1"))
    x = np.array([np.concatenate([np.array(embedding[i]) * v for i, v in zip(r["feat_index"], r["feat_value"])]) for r in rows])
    a = x @ w0 + b0
    train = np.array([r["fold"] >= 3 for r in rows])
    h = np.maximum(0, (a - a[train].mean(axis=0)) / np.sqrt(a[train].var(axis=0) + 0.001))
    logit = (h @ w1 + b1)[:, 0]
    assert len(got) == len(rows)
    assert np.allclose([got[r["row_id"]]["logit"] for r in rows], logit)
    assert np.allclose([got[r["row_id"]]["probability"] for r in rows], 1 / (1 + np.exp(-logit)))
    assert all(got[r["row_id"]]["role"] == {1: "test", 2: "validation"}.get(r["fold"], "train") for r in rows)
    saved.where("fold = 1").write.parquet(f"{scratch}/one-fold")
    alone = models.score_saved(spark, f"{scratch}/one-fold", f"{scratch}/model").collect()
    assert alone and all(r["logit"] == got[r["row_id"]]["logit"] for r in alone)


def test_statistics_need_training_examples(spark):
    tables = {n: W.stand_in_matrix(n, *s) for n, s in models.MLP_TABLES.items()}
    with pytest.raises(ValueError, match="no training examples"):
        models.hidden_statistics(spark.createDataFrame([], "x array<double>").where(F.lit(True)), tables)


def test_field_importance_of_the_mobile_log(spark, odd, scratch):
    from ctrkit.plans import mobile
    from ctrkit.spec import MOBILE_FIELDS

    got = {r["field"]: r for r in models.field_importance(spark, odd, scratch).collect()}
    hold = mobile.encode_holdout(spark, odd).collect()
    weights = {r["row"]: r["vec"][0] for r in W.load_model(spark, f"{scratch}/model")[0].where("name = 'linear'").collect()}
    terms = np.array([[weights[i] * v for i, v in zip(r["feat_index"], r["feat_value"])] for r in hold])
    labels = np.array([r["label"] for r in hold])

    def expected(logits):
        logits = np.round(logits, 4)
        return _auc(list(zip(labels, logits))), np.mean(np.log1p(np.exp(np.where(labels == 1, -logits, logits))))

    whole = expected(terms.sum(axis=1))
    without = [expected(terms.sum(axis=1) - terms[:, i]) for i in range(len(MOBILE_FIELDS))]
    assert len(got) == len(MOBILE_FIELDS)
    for name, (auc, loss) in zip(MOBILE_FIELDS, without):
        row = got[name]
        assert (row["auc"], row["loss"], row["auc_without"], row["loss_without"]) == pytest.approx((*whole, auc, loss))
        assert row["place"] == 1 + sum(other < auc - 1e-12 for other, _ in without)


def test_field_importance_without_both_labels(spark):
    schema = "label int, terms array<double>"
    none = models.importance(spark.createDataFrame([], schema), ["a", "b"]).collect()
    assert [tuple(r) for r in sorted(none)] == [("a", None, None, None, None, None), ("b", None, None, None, None, None)]
    clicks = models.importance(spark.createDataFrame([(1, [0.1, 0.0]), (1, [0.2, 0.0])], schema), ["a", "b"]).collect()
    rows = {r["field"]: r for r in clicks}
    assert rows["a"]["auc"] is None and rows["a"]["place"] is None
    assert rows["b"]["loss_without"] == rows["b"]["loss"] < rows["a"]["loss_without"] == pytest.approx(np.log(2))
