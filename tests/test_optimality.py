"""Fits that must reach the minimum of their penalized loss."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from tabclf.plans.logistic import LogisticSettings, converged, estimator, fit_assembled, optimality_gap


def loss(x, y, b, w, s):
    z, beta = x @ w + b, w * x.std(axis=0, ddof=1)
    penalty = s.elastic_net_param * np.abs(beta).sum() + (1 - s.elastic_net_param) / 2 * (beta**2).sum()
    return np.mean(np.logaddexp(0, z) - y * z) + s.reg_param * penalty


@pytest.mark.parametrize("share", [0.0, 0.5, 1.0])
def test_the_gap_closes_only_at_the_minimum(spark, share):
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.normal(size=(300, 3)) * [1, 20, 0.1], rng.integers(0, 2, 300), np.zeros(300)])
    y = (x[:, 0] + x[:, 3] + rng.normal(size=300) > 0.5).astype(int)
    rows = spark.createDataFrame([(Vectors.dense(r), int(k)) for r, k in zip(x, y)], ["features", "label"]).cache()
    short = LogisticSettings(0.01, share, 1)
    assert optimality_gap(estimator(short).fit(rows), rows, short, "label") > 1e-3
    with pytest.raises(ValueError, match="away from its minimum"):
        fit_assembled(rows, "abcde", replace(short, max_gap=1e-6))
    best = replace(converged(0.01, share), max_gap=1e-6)
    fit = fit_assembled(rows, "abcde", best)
    w = np.array(fit.coefficients)
    lowest = loss(x, y, fit.intercept, w, best)
    for step in rng.normal(size=(200, 6)) * 1e-2:
        assert loss(x, y, fit.intercept + step[0], w + step[1:] / np.maximum(x.std(axis=0), 0.1), best) >= lowest - 1e-12
