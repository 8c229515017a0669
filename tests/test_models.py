"""Fitting and scoring: converged fits against a brute-force Newton solver, the document
quality figures, label checks and the fixed model's threshold."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabclf.jobs import prepared, quality
from tabclf.operators.columns import with_label
from tabclf.plans.logistic import LogisticFit, converged, fit_logistic, score
from tabclf.sources.schemas import FEATURE_COLUMNS


def newton(x: np.ndarray, y: np.ndarray, lam: float, w: np.ndarray | None = None) -> np.ndarray:
    """Minimise weighted mean log-loss + lam/2 * sum (s_j b_j)^2 (intercept free) by Newton steps."""
    n, d = x.shape
    w = np.ones(n) if w is None else w
    total = w.sum()
    mean = (w[:, None] * x).sum(0) / total
    var = (w[:, None] * (x - mean) ** 2).sum(0) / (total - (w ** 2).sum() / total)
    s2 = np.where(var > 0, var, 0.0)
    xb = np.hstack([np.ones((n, 1)), x])
    beta = np.zeros(d + 1)
    penalty = np.concatenate([[0.0], lam * s2])
    for _ in range(100):
        p = 1 / (1 + np.exp(-xb @ beta))
        grad = xb.T @ (w * (p - y)) / total + penalty * beta
        hess = (xb * (w * p * (1 - p))[:, None]).T @ xb / total + np.diag(penalty)
        free = np.concatenate([[True], var > 0])
        step = np.zeros_like(beta)
        step[free] = np.linalg.solve(hess[np.ix_(free, free)], grad[free])
        beta -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    return beta


def _train_arrays(spark, data_dir):
    rows = prepared.training_rows(prepared.prepared(spark, data_dir), "row_key").collect()
    x = np.array([[r[c] for c in FEATURE_COLUMNS] for r in rows])
    y = np.array([r["y"] for r in rows])
    return x, y


def test_converged_ridge_matches_newton(spark, sf0001):
    x, y = _train_arrays(spark, sf0001)
    expected = newton(x, y, 0.01)
    got = {r["term"]: r["coefficient"] for r in prepared.logistic_fit_converged(spark, sf0001).collect()}
    values = np.array([got["intercept"]] + [got[c] for c in FEATURE_COLUMNS])
    assert np.allclose(values, expected, rtol=1e-5, atol=1e-6)


def test_weighted_ridge_matches_newton(spark, sf0001):
    x, y = _train_arrays(spark, sf0001)
    w = np.where(y == 0, 0.883015, 1.1)
    expected = newton(x, y, 0.01, w)
    got = {r["term"]: r["coefficient"] for r in prepared.weighted_logistic_fit(spark, sf0001).collect()}
    values = np.array([got["intercept"]] + [got[c] for c in FEATURE_COLUMNS])
    assert np.allclose(values, expected, rtol=1e-5, atol=1e-6)


def test_document_quality_report_figures(spark, sf001):
    report = {r["metric"]: r["value"] for r in quality.document_quality_report(spark, sf001).collect()}
    assert (report["TP"], report["FP"], report["TN"], report["FN"]) == (106.0, 8.0, 8.0, 0.0)


def test_document_ridge_on_letter_share(spark, sf001):
    got = {r["term"]: r["coefficient"] for r in quality.document_quality_ridge_one_feature(spark, sf001).collect()}
    assert got["intercept"] == pytest.approx(-2.370782, abs=1e-5)
    assert got["f_alpha"] == pytest.approx(5.465092, abs=1e-5)


def test_document_tuning_one_step_candidates(spark, sf001):
    got = {r["candidate_id"]: r["mean_auc"] for r in quality.document_quality_tuning(spark, sf001).collect()}
    one_step = {0: 0.895443886, 1: 0.899418311, 2: 0.902746386, 9: 0.895443886, 10: 0.963714758,
                11: 0.5, 18: 0.895443886, 19: 0.5, 20: 0.5}
    for cid, value in one_step.items():
        assert got[cid] == pytest.approx(value, abs=1e-8)


@pytest.mark.parametrize("bad", [0.9, 2.0, None])
def test_label_other_than_zero_or_one_fails(spark, bad):
    df = spark.createDataFrame([(1.0, 0.0), (2.0, bad)], "x double, y double")
    with pytest.raises(Exception, match="label must be 0 or 1"):
        with_label(df).collect()


def test_fixed_model_predicts_zero_exactly_at_half(spark):
    fit = LogisticFit(("x",), 0.0, (1.0,))
    df = spark.createDataFrame([(1, 0.0, 1), (2, 1e-3, 0), (3, -2.0, 0)], "k int, x double, y int")
    got = {r["k"]: (r["prediction"], r["probability"]) for r in score(df, fit, ["k"], "y").collect()}
    assert got[1][0] == 0.0 and got[1][1] == [0.5, 0.5]
    assert got[2][0] == 1.0 and got[3][0] == 0.0
    assert all(abs(sum(p) - 1.0) < 1e-12 for _, p in got.values())


def test_constant_feature_gets_zero_coefficient(spark):
    rows = [(float(i % 7), 1.0, int(i % 7 > 3)) for i in range(200)]
    df = spark.createDataFrame(rows, "x double, k double, y int")
    fit = fit_logistic(df.withColumn("x", F.col("x") + F.rand(1)), ["x", "k"], "y", converged(0.1))
    assert fit.coefficients[1] == 0.0


def test_pipeline_fit_equals_the_direct_fit(spark, sf0001):
    direct = {r["term"]: r["coefficient"] for r in prepared.logistic_fit_converged(spark, sf0001).collect()}
    piped = {r["term"]: r["coefficient"] for r in prepared.pipeline_fit(spark, sf0001).collect()}
    assert piped.keys() == direct.keys()
    for term, value in direct.items():
        assert piped[term] == pytest.approx(value, rel=1e-6, abs=1e-8)
