"""Jobs without reference SQL, checked against brute-force Python, exact round trips and stated laws."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ctrkit.functions.hashing import stand_in_weight_py
from ctrkit.plans import display, mobile, models
from ctrkit.sources import logs
from ctrkit.streaming import metrics_stream

SEPARATORS = re.compile("[\x01\x02\x03]")


def _bag_map(bag):
    toks = SEPARATORS.split(bag)
    out = {}
    for k in range(len(toks) // 3):
        out[toks[3 * k]] = toks[3 * k + 1]
    return toks, out


def _brute_shop(data_dir):
    common = {}
    for r in sorted(pq.read_table(os.path.join(data_dir, "shop_common.parquet")).to_pylist(), key=lambda r: r["line_no"]):
        parts = r["line"].split(",")
        if len(parts) < 3:
            continue
        toks, m = _bag_map(parts[2])
        if len(toks) < 3:
            continue
        common[parts[0]] = m
    samples = {}
    for r in pq.read_table(os.path.join(data_dir, "shop_samples.parquet")).to_pylist():
        parts = re.sub(r"^\s+|\s+$", "", r["line"]).split(",")
        if len(parts) < 6 or (parts[1] == "0" and parts[2] == "1"):
            continue
        toks, m = _bag_map(parts[5])
        if len(toks) < 3:
            continue
        merged = dict(m)
        merged.update(common.get(parts[3], {}))
        samples[r["line_no"]] = (r["sample_set"], int(parts[1]), int(parts[2]), parts[3], parts[3] in common, merged)
    return common, samples


def test_read_display_log_fails_on_empty(spark, tmp_path):
    path = tmp_path / "display_log.parquet"
    spark.createDataFrame([(0, "")], "line_no long, line string").write.parquet(str(path))
    with pytest.raises(ValueError):
        logs.read_display_log(spark, str(tmp_path))


def test_prepare_display_log_laws(spark, sf001, scratch):
    ex = display.prepare_display_log(spark, sf001, scratch)
    asm = {r.row_id: r for r in display.assemble_examples(spark, sf001).collect()}
    rows = ex.collect()
    assert len(rows) == len(asm)
    space = spark.read.parquet(f"{scratch}/layout").agg(F.max("feature_space")).first()[0]
    for r in rows:
        a = asm[r.row_id]
        assert r.feat_index == a.feat_index and r.feat_value == a.feat_value and r.label == a.label
        assert len(r.feat_index) == 39 and 0 <= min(r.feat_index) and max(r.feat_index) < space
        assert r.feat_value_scaled == [float(np.floor(np.log(x) ** 2)) if x > 2 else x for x in r.feat_value]
    counts = {}
    for r in rows:
        counts.setdefault(r.label, {}).setdefault(r.fold, 0)
        counts[r.label][r.fold] += 1
    for per in counts.values():
        vals = [per.get(f, 0) for f in range(1, 11)]
        assert max(vals) - min(vals) <= 1
    assert os.path.isdir(f"{scratch}/examples/fold=1") and os.path.isdir(f"{scratch}/vocabulary")


def test_prepare_mobile_keeps_copies_and_presence(spark, odd, scratch):
    ex = mobile.prepare_mobile_ad_log(spark, odd, scratch)
    raw = pq.read_table(os.path.join(odd, "mobile_ad_log.parquet")).to_pylist()
    assert ex.count() == len(raw)
    rows = ex.collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r.id, []).append(r)
    for id_, group in by_id.items():
        assert len({(tuple(g.feat_index), tuple(g.feat_value), g.label) for g in group}) == 1
    tokens = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
              "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
    first = {}
    for r in raw:
        first.setdefault(r["id"], r)
    fields = [c for c in raw[0] if c != "click"]
    for id_, group in list(by_id.items())[:300]:
        src = first[id_]
        want = [0.0 if (src[f] is None or src[f] in tokens) else 1.0 for f in fields]
        assert group[0].feat_value == want


def test_stream_metrics_equal_batch_and_survive_restart(spark, sf001, tmp_path):
    from ctrkit.plans import reports

    # The stream source: score_log cut into several files, replayed one file per trigger.
    src = tmp_path / "scores"
    spark.read.parquet(os.path.join(sf001, "score_log.parquet")).repartition(6, "batch_id") \
        .write.parquet(str(src))
    state = str(tmp_path / "state")
    q = metrics_stream.start_metrics_stream(spark, str(src), state, max_files_per_trigger=2)
    q.awaitTermination()
    first = {r.model: r for r in metrics_stream.read_stream_metrics(spark, state).collect()}
    q = metrics_stream.start_metrics_stream(spark, str(src), state, max_files_per_trigger=2)
    q.awaitTermination()
    again = {r.model: r for r in metrics_stream.read_stream_metrics(spark, state).collect()}
    assert first == again
    binned = {r.model: r.auc for r in reports.auc_binned(spark, sf001).collect()}
    ll = {r.model: r.log_loss for r in reports.log_loss(spark, sf001).collect()}
    rep = {r.model: r.mean_batch_loss for r in reports.metrics_report(spark, sf001).collect()}
    for mdl, r in first.items():
        assert r.auc == pytest.approx(binned[mdl], abs=1e-12)
        assert r.log_loss == pytest.approx(ll[mdl], rel=1e-12)
        assert r.mean_batch_loss == pytest.approx(rep[mdl], rel=1e-12)


def test_score_mlp_and_deepfm_match_numpy(spark, sf0001, scratch):
    mlp = {r.row_id: r for r in models.score_mlp(spark, sf0001, f"{scratch}/mlp").collect()}
    dfm = {r.row_id: r.logit for r in models.score_deepfm(spark, sf0001, f"{scratch}/dfm").collect()}
    ex = spark.read.parquet(f"{scratch}/mlp/search/examples").collect()

    def mat(name, rows, cols):
        return np.array([[stand_in_weight_py(name, i * cols + j) for j in range(cols)] for i in range(rows)])

    w0, b0, w1, b1 = mat("dense_0", 44, 4), mat("bias_0", 1, 4)[0], mat("dense_1", 4, 1), mat("bias_1", 1, 1)[0]
    for r in ex[:200]:
        E = np.array([[stand_in_weight_py("embedding", 4 * f + c) * v for c in range(4)]
                      for f, v in zip(r.feat_index, r.feat_value)])
        x = E.reshape(-1)
        logit = float(np.maximum(x @ w0 + b0, 0) @ w1[:, 0] + b1[0])
        assert mlp[r.row_id].logit == pytest.approx(logit, abs=1e-9)
        assert mlp[r.row_id].probability == pytest.approx(1 / (1 + np.exp(-logit)), abs=1e-9)
        lin = sum(stand_in_weight_py("linear", f) * v for f, v in zip(r.feat_index, r.feat_value))
        fm = 0.5 * float(((E.sum(0)) ** 2 - (E ** 2).sum(0)).sum())
        assert dfm[r.row_id] == pytest.approx(lin + fm + logit, abs=1e-9)


def test_model_roundtrip_and_counts(spark, sf0001, scratch):
    w = models.model_roundtrip(spark, sf0001, scratch)
    rows = {(r.name, r.row): r.vec for r in w.collect()}
    assert rows[("dense_0", 3)] == [stand_in_weight_py("dense_0", 6), stand_in_weight_py("dense_0", 7)]
    assert rows[("embedding", 5)][2] == stand_in_weight_py("embedding", 22)
    V = sum(1 for k in rows if k[0] == "linear")
    counts = models.parameter_counts(spark, sf0001, f"{scratch}/pc").first()
    assert counts.total == 5 * V + 184 and counts.trainable_dense == 184
    stats = {r.name: r for r in models.weight_stats(spark, sf0001, f"{scratch}/ws").collect()}
    assert sum(stats["dense_0"].hist) == 184 and stats["dense_0"].n == 184


@pytest.mark.parametrize("name", ["cross_stacked", "log_network_fused", "gated_pairs"])
def test_kernel_scores_are_finite_and_complete(spark, sf0001, scratch, name):
    out = models.score_model(spark, sf0001, name, f"{scratch}/{name}")
    n = spark.read.parquet(f"{scratch}/{name}/search/examples").count()
    rows = out.collect()
    assert len(rows) == n and len({r.row_id for r in rows}) == n
    assert all(np.isfinite(r.logit) and 0 < r.probability < 1 for r in rows)
