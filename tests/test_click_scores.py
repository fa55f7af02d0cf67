"""Scoring impressions as a stream equals scoring them at once, whatever the order, the cuts and the stops."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ctrkit.plans import mobile, models
from ctrkit.sources.logs import mobile_ad_rows
from ctrkit.streaming import click_scores


@pytest.fixture(scope="module")
def fitted(spark, odd, tmp_path_factory):
    """An encoder and a model fitted on the earlier rows, and the scores of the later ones, each id once."""
    path = str(tmp_path_factory.mktemp("click-scores"))
    mobile.encode_holdout(spark, odd, out_dir=f"{path}/encoder")
    models.stand_in_model(spark, models._feature_space(spark, f"{path}/encoder/layout"), f"{path}/model", {})
    log = spark.read.parquet(os.path.join(odd, "mobile_ad_log.parquet"))
    late = mobile_ad_rows(log).where(F.col("hour") >= mobile.HOLDOUT_HOUR).dropDuplicates(["id"])
    want = {r["id"]: r for r in click_scores.score_impressions(late, f"{path}/encoder", f"{path}/model").collect()}
    return path, log, want


def check(spark, out_dir, want):
    got = spark.read.schema(click_scores.SCORES).parquet(f"{out_dir}/scores").collect()
    assert len(got) == len(want) > 50
    for r in got:
        assert r["label"] == want[r["id"]]["label"]
        assert (r["logit"], r["probability"]) == pytest.approx((want[r["id"]]["logit"], want[r["id"]]["probability"]))


def test_any_order_and_copies_that_come_late(spark, fitted, scratch):
    path, log, want = fitted
    source, out = f"{scratch}/arriving", f"{scratch}/out"
    log.orderBy(F.xxhash64("id", "site_id")).repartition(5).write.parquet(source)
    for more in (None, log.sample(0.5, seed=1), log):
        if more is not None:
            more.repartition(2).write.mode("append").parquet(source)
        click_scores.start_scoring(spark, source, f"{path}/encoder", f"{path}/model", out, max_files_per_trigger=2).awaitTermination()
        check(spark, out, want)


def test_a_stop_within_a_batch(spark, fitted, scratch, monkeypatch):
    path, log, want = fitted
    source, out = f"{scratch}/arriving", f"{scratch}/out"
    log.repartition(4).write.parquet(source)
    score, calls = click_scores.score_impressions, []

    def fails_once(*given):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("made up for the test")
        return score(*given)

    monkeypatch.setattr(click_scores, "score_impressions", fails_once)
    with pytest.raises(StreamingQueryException):
        click_scores.start_scoring(spark, source, f"{path}/encoder", f"{path}/model", out, max_files_per_trigger=1).awaitTermination()
    click_scores.start_scoring(spark, source, f"{path}/encoder", f"{path}/model", out, max_files_per_trigger=1).awaitTermination()
    check(spark, out, want)


def test_an_unfitted_encoder_is_an_error(fitted, scratch):
    path, log, _ = fitted
    with pytest.raises(ValueError):
        click_scores.score_impressions(mobile_ad_rows(log), f"{scratch}/none", f"{path}/model")
