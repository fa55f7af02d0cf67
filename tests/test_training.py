"""Training against plain Python: every step's weights, gradients by finite differences, stopping, and planted signals."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ctrkit.functions.hashing import stand_in_weight_py
from ctrkit.operators import networks, training
from ctrkit.operators.history import best_step
from ctrkit.plans import training as jobs

FIELDS = "row_id long, feat_index array<bigint>, feat_value array<double>, label int, fold int"
V, N_FIELDS = 14, 4


def made_up(n: int = 200, seed: int = 7, folds: int = 10) -> list[tuple]:
    draw = random.Random(seed)
    return [(r, [draw.choice([0, 1, 2]), draw.choice([3, 4, 5, 6]), draw.choice([7, 8]), 9 + r % 4],
             [draw.choice([0.0, 1.0, 2.5, -1.0]) for _ in range(N_FIELDS)], int(draw.random() < 0.3), r % folds + 1) for r in range(n)]


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def examples(spark, rows):
    return spark.createDataFrame(rows, FIELDS).cache()


def plain_logit(ids, values, w, factors):
    e = [[w[i][1 + c] * v for c in range(factors)] for i, v in zip(ids, values)]
    return sum(w[i][0] * v for i, v in zip(ids, values)) + sum(sum(a * b for a, b in zip(x, y)) for x, y in combinations(e, 2))


def plain_steps(rows, factors, cfg, folds=range(3, 11)):
    """Weights and loss of every step of a factorisation machine, one example and one weight at a time."""
    w = [[stand_in_weight_py("linear", i) / 20, *(stand_in_weight_py("embedding", i * factors + c) / 20 for c in range(factors))]
         for i in range(V)]
    m, v = [[0.0] * (1 + factors) for _ in w], [[0.0] * (1 + factors) for _ in w]
    step = 0
    for _ in range(cfg.passes):
        for fold in folds:
            batch = [r for r in rows if r[4] == fold]
            if not batch:
                continue
            step, loss, g = step + 1, 0.0, [[0.0] * (1 + factors) for _ in w]
            for _, ids, values, label, _ in batch:
                p = 1 / (1 + math.exp(-plain_logit(ids, values, w, factors)))
                loss -= math.log(p if label else 1 - p)
                for f, (i, value) in enumerate(zip(ids, values)):
                    g[i][0] += (p - label) * value
                    for c in range(factors):
                        others = sum(w[j][1 + c] * u for k, (j, u) in enumerate(zip(ids, values)) if k != f)
                        g[i][1 + c] += (p - label) * value * others
            for i in range(V):
                for c in range(1 + factors):
                    d = g[i][c] / len(batch) + cfg.l2 * w[i][c]
                    if cfg.optimizer == "adam":
                        m[i][c], v[i][c] = 0.9 * m[i][c] + 0.1 * d, 0.999 * v[i][c] + 0.001 * d * d
                        d = m[i][c] / (1 - 0.9**step) / (math.sqrt(v[i][c] / (1 - 0.999**step)) + 1e-7)
                    elif cfg.optimizer == "rmsprop":
                        v[i][c] = 0.9 * v[i][c] + 0.1 * d * d
                        d /= math.sqrt(v[i][c]) + 1e-7
                    elif cfg.optimizer == "adagrad":
                        v[i][c] += d * d
                        d /= math.sqrt(v[i][c]) + 1e-7
                    w[i][c] -= cfg.learning_rate * d
            yield loss / len(batch), [list(x) for x in w]


@pytest.mark.parametrize("optimizer", training.OPTIMIZERS)
def test_steps_equal_plain_python(examples, rows, scratch, optimizer):
    cfg = training.FitConfig(passes=1, optimizer=optimizer, learning_rate=0.05, l2=0.01)
    got = list(training.steps(examples, networks.pairwise(3), V, scratch, cfg))
    want = list(plain_steps(rows, 3, cfg))
    assert [(s.step, s.fold) for s in got] == list(zip(range(1, 9), range(3, 11)))
    for step, (loss, weights) in zip(got, want, strict=True):
        assert step.loss == pytest.approx(loss)
        assert step.weights.tables[training.FEATURES] == pytest.approx(np.array(weights), abs=1e-9)


def test_tasks_and_joined_weights_change_nothing(examples, scratch):
    def last(df, name, network, **config):
        cfg = training.FitConfig(passes=1, **config)
        return list(training.steps(df, network, V, f"{scratch}/{name}", cfg, [3, 4]))[-1].weights

    for kind, network in (("deep", networks.deep(N_FIELDS, 2)), ("gated", networks.gated(N_FIELDS, 2))):
        one = last(examples.coalesce(1), f"{kind}-one", network)
        many = last(examples.repartition(50), f"{kind}-many", network)
        joined = last(examples, f"{kind}-joined", network, broadcast_bytes=0)
        assert one.features is None and joined.features is not None
        features = np.array([r["vec"] for r in joined.features.orderBy("row").collect()])
        assert many.tables[training.FEATURES] == pytest.approx(one.tables[training.FEATURES], abs=1e-8)
        assert features == pytest.approx(one.tables[training.FEATURES], abs=1e-8)
        for name in network.dense:
            assert many.tables[name] == pytest.approx(one.tables[name], abs=1e-8)
            assert joined.tables[name] == pytest.approx(one.tables[name], abs=1e-8)


@pytest.mark.parametrize("network", [networks.wide(2), networks.pairwise(2), networks.deep(N_FIELDS, 2), networks.gated(N_FIELDS, 2),
                                     networks.sparse(N_FIELDS, 2, blocks=2, views=2, width=3, rounds=2)])
def test_gradients_are_the_slope_of_the_loss(rows, network):
    draw = np.random.default_rng(1)
    table = draw.normal(size=(V, 3)) * 0.4
    dense = {name: start + draw.normal(size=start.shape) * 0.3 for name, start in network.dense.items()}
    ids, values = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    labels = np.array([r[3] for r in rows], dtype=float)

    def batch():
        b = networks.Batch(table[ids], values, labels, dense, [])
        for part in network.passes:
            b = b._replace(means=[*b.means, part(b) / len(labels)])
        return b

    def loss():
        return training.log_losses(network.forward(batch())[0], labels).sum()

    logits, back = network.forward(batch())
    by_entry, by_table = back(networks.errors(logits, labels))
    by_feature = np.zeros_like(table)
    np.add.at(by_feature, ids.ravel(), by_entry.reshape(-1, 3))
    for values_of, gradient in [(table, by_feature), *((dense[name], by_table[name]) for name in dense)]:
        for at in np.ndindex(values_of.shape):
            kept, ends = values_of[at], []
            for change in (1e-5, -1e-5):
                values_of[at] = kept + change
                ends.append(loss())
            values_of[at] = kept
            assert gradient[at] == pytest.approx((ends[0] - ends[1]) / 2e-5, rel=1e-4, abs=1e-4)


def test_sparse_views_follow_their_formula(rows):
    """One example at a time, in plain steps, with random values in every table."""
    draw = np.random.default_rng(5)
    network = networks.sparse(N_FIELDS, 2, blocks=2, views=3, width=4, rounds=3)
    dense = {name: start + draw.normal(size=start.shape) * 0.4 for name, start in network.dense.items()}
    table = draw.normal(size=(V, 3))
    ids, values = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    batch = networks.Batch(table[ids], values, np.zeros(len(rows)), dense, [])
    got = network.forward(batch._replace(means=[network.passes[0](batch) / len(rows)]))[0]
    e = table[ids][..., 1:] * values[..., None]
    e = (e - e.mean(axis=(0, 1))) / np.sqrt(e.var(axis=(0, 1)) + 1e-3) * dense["input_factor"] + dense["input_shift"]
    for example, logit in zip(e, got):
        x = example.ravel()
        for block in (1, 2):
            views = []
            for v in range(3):
                p = {name: dense[f"{name}_{block}_{v}"] for name in ("A", "B", "C", "c", "alphas", "gammas", "factor", "shift")}
                s = np.maximum(x @ p["A"], 0)
                for alpha in p["alphas"][0]:
                    s = np.maximum(s - alpha * s.mean(), 0)
                t = p["gammas"][0] * s * (x @ p["B"])
                u = t @ p["C"] + p["c"][0]
                r = t + np.array([0.5 * a * (1 + math.erf(a / math.sqrt(2))) for a in u])
                views.append((r - r.mean()) / math.sqrt(r.var() + 1e-6) * p["factor"][0] + p["shift"][0])
            x = np.concatenate(views)
        assert logit == pytest.approx((np.mean(views, axis=0) @ dense["D"] + dense["d"])[0, 0])


def test_sparse_history_has_every_step_and_view(spark, examples, scratch):
    network = networks.sparse(N_FIELDS, 2, blocks=2, views=2, width=3, rounds=2)
    got = jobs.sparse_history(jobs.Examples(examples, V), network, 2, 2, scratch, training.FitConfig(passes=1)).collect()
    assert sorted((r["step"], r["block"], r["view"]) for r in got) == [(s, b, v) for s in range(1, 9) for b in (1, 2) for v in (0, 1)]
    assert all(0 <= r["zero_share"] <= 1 and len(r["alphas"]) == 2 and len(r["gammas"]) == 3 for r in got)
    assert any(r["alphas"] != [0.1, 0.1] for r in got) and spark.read.parquet(f"{scratch}/report").first()["n"] == 20


def test_history_follows_the_stop_rule(spark, examples, scratch):
    rows, best = jobs.early_stopping(jobs.Examples(examples, V), networks.pairwise(), scratch, training.FitConfig(learning_rate=0.05))
    history = spark.createDataFrame(rows, jobs.HISTORY)
    (rule,) = best_step(history.select(F.lit(1).alias("run_id"), F.lit("fm").alias("model"), F.col("step").alias("epoch"), "val_auc",
                                       F.col("step").alias("log_id"))).collect()
    last = rows[-1]
    assert [r[0] for r in rows if r[-1]] == [best.step] == [rule["best_epoch"]]
    assert rule["stop_epoch"] == (last[0] if last[7] == 3 else None)
    assert rule["best_val_auc"] == pytest.approx(last[6]) and all(r[7] < 3 for r in rows[:-1])
    stored = {r["row"]: r["vec"] for r in spark.read.parquet(f"{scratch}/model/weights").where("name = 'embedding'").collect()}
    assert [stored[i] for i in range(V)] == best.weights.tables[training.FEATURES][:, 1:].tolist()


def test_held_out_labels_do_not_matter(spark, rows, scratch):
    """Folds without examples give no step, and a label is seen by its own fold's steps alone."""
    some = [r for r in rows if r[4] not in (5, 6)]
    changed = [(*r[:3], 1 - r[3], r[4]) if r[4] == 1 else r for r in some]
    ends = []
    for name, data in (("as-is", some), ("changed", changed)):
        ends.append(list(training.steps(spark.createDataFrame(data, FIELDS), networks.pairwise(), V, f"{scratch}/{name}",
                                        training.FitConfig(passes=1))))
    assert [s.fold for s in ends[0]] == [3, 4, 7, 8, 9, 10]
    assert ends[0][-1].weights.tables[training.FEATURES] == pytest.approx(ends[1][-1].weights.tables[training.FEATURES], abs=1e-12)


def test_feature_weights_stay_off_the_driver(spark, scratch):
    """At the default settings, tens of thousands of features are trained where their weights are stored."""
    n_features = 50_000
    rows = [(r, [r * 7 % n_features, r * 11 % n_features], [1.0, 2.0], r % 2, r % 10 + 1) for r in range(300)]
    (step,) = training.steps(spark.createDataFrame(rows, FIELDS), networks.pairwise(), n_features, scratch, training.FitConfig(passes=1), [3])
    assert training.FEATURES not in step.weights.tables
    moved = training.updated(step.weights.state, training.gradient_sums(spark.createDataFrame(rows, FIELDS), step.weights).hint("merge"),
                             300, 2, training.FitConfig())
    plan = moved._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan and "Bucketed: true" in plan and plan.count("Exchange") == 3  # features asked for, blocks, gradients


def test_each_fold_is_scored_by_a_model_without_it(spark, rows, scratch):
    """Models that share their first steps give the scores of models trained one by one; folds 4 and 5 have no examples."""
    some = [r for r in rows if r[4] not in (4, 5)]
    ex = jobs.Examples(spark.createDataFrame(some, FIELDS).cache(), V)
    got = {r["row_id"]: r for r in jobs.held_out_scores(ex, networks.pairwise(), scratch).collect()}
    assert got.keys() == {r[0] for r in some}
    for fold in (1, 3, 6, 10):
        *_, (_, weights) = plain_steps(some, 4, training.FitConfig(passes=1), [f for f in range(1, 11) if f != fold])
        for row_id, ids, values, label, own in some:
            if own == fold:
                assert got[row_id]["logit"] == pytest.approx(plain_logit(ids, values, weights, 4), abs=1e-9)
                assert (got[row_id]["fold"], got[row_id]["label"]) == (fold, label)


def test_selection_finds_the_pair_that_decides_the_label(spark, scratch):
    """The label says whether fields 0 and 2 agree; no other pair, and no field alone, tells anything."""
    draw = random.Random(2)
    rows = []
    for r in range(1500):
        values = [draw.randrange(3) for _ in range(4)]
        rows.append((r, [3 * f + v for f, v in enumerate(values)], [1.0] * 4, int(values[0] == values[2]), r % 10 + 1))
    ex = jobs.Examples(spark.createDataFrame(rows, FIELDS).cache(), 12)
    cfg = training.FitConfig(passes=4, learning_rate=0.05)
    pairs = jobs.select_pairs(ex, 4, scratch, 1 / 6, cfg).collect()
    assert [(r["i"], r["j"]) for r in pairs if r["keep"]] == [(0, 2)] and len(pairs) == 6
    found = jobs.refit(ex, 4, scratch, cfg).first()
    assert found["test_auc"] > 0.95


def test_comparison_prefers_the_model_that_can_learn_the_rule(spark, scratch):
    draw = random.Random(4)
    rows = [(r, [a, 2 + b], [1.0, 1.0], int(a == b), r % 10 + 1) for r in range(800) for a, b in [(draw.randrange(2), draw.randrange(2))]]
    ex = jobs.Examples(spark.createDataFrame(rows, FIELDS).cache(), 4)
    got = {r["model"]: r for r in jobs.compare(ex, {"wide": networks.wide(), "fm": networks.pairwise()}, scratch,
                                               training.FitConfig(learning_rate=0.1)).collect()}
    assert (got["fm"]["place"], got["wide"]["place"]) == (1, 2) and got["fm"]["test_auc"] > 0.95
    assert got["fm"]["n"] == 80 and got["wide"]["steps"] >= got["wide"]["best_step"]


def test_places():
    assert jobs.places([0.7, None, 0.7 + 1e-14, 0.9, 0.1]) == [2, None, 2, 1, 4]


def test_no_training_examples(spark, rows, scratch):
    ex = jobs.Examples(spark.createDataFrame([r for r in rows if r[4] < 3], FIELDS), V)
    assert jobs.early_stopping(ex, networks.wide(), scratch) == ([], None)
    (row,) = jobs.compare(ex, {"wide": networks.wide()}, f"{scratch}/compared").collect()
    assert (row["n"], row["steps"], row["best_step"], row["test_auc"], row["place"]) == (20, 0, None, None, None)
