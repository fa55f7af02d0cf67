"""Scalers fitted on each fold alone."""

from __future__ import annotations

import numpy as np
import pytest

from ctrkit.plans import display


@pytest.mark.parametrize("method", ["minmax", "standard"])
def test_each_fold_is_scaled_as_if_it_were_alone(spark, odd, scratch, method):
    got = display.scale_folds(spark, odd, method, scratch).collect()
    values = {r["row_id"]: r["num_value"] for r in display.encode_numeric(spark, odd).collect()}
    folds = {r["row_id"]: r["fold"] for r in display.stratified_kfold(spark, odd).collect()}
    assert len(got) == len(folds) and {r["fold"] for r in got} == set(range(1, 11))
    for fold in range(1, 11):
        rows = [r for r in got if r["fold"] == fold]
        assert all(folds[r["row_id"]] == fold for r in rows)
        x = np.array([values[r["row_id"]] for r in rows])
        low, spread = (x.min(axis=0), np.ptp(x, axis=0)) if method == "minmax" else (x.mean(axis=0), x.std(axis=0))
        constant = np.ptp(x, axis=0) == 0
        want = np.where(constant, 0.0, (x - low) / np.where(constant, 1, spread)) + (method == "standard")
        assert np.allclose([r["scaled"] for r in rows], want)


def test_an_unknown_scaler_is_an_error(spark, odd):
    with pytest.raises(ValueError, match="unknown scaler"):
        display.scale_folds(spark, odd, "median")
