"""Cross-validated scores against independent computations in numpy: converged ridge fits by
Newton's method, and the closed form of one solver step for the one-iteration candidates."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from tabclf.jobs import prepared
from tabclf.sources.schemas import FEATURE_COLUMNS
from tests.test_models import newton


def draw(salt: str, key: int) -> int:
    return int(hashlib.md5(f"{salt}{key}".encode()).hexdigest()[:8], 16)


def auc(score: np.ndarray, y: np.ndarray) -> float:
    pos, neg = score[y == 1], score[y == 0]
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return wins / (len(pos) * len(neg))


@pytest.fixture(scope="module")
def folds(spark, sf0001):
    rows = prepared.prepared(spark, sf0001).collect()
    train = [r for r in rows if draw("split:42:", r["row_key"]) / 2**32 < 0.7]
    x = np.array([[r[c] for c in FEATURE_COLUMNS] for r in train])
    y = np.array([r["y"] for r in train])
    fold = np.array([draw("fold:42:", r["row_key"]) * 5 // 2**32 for r in train])
    return x, y, fold


def test_converged_ridge_cross_validation(spark, sf0001, folds):
    x, y, fold = folds
    got = {r["reg_param"]: r["mean_auc"] for r in prepared.cross_validate_converged_ridge(spark, sf0001).collect()}
    for lam in (0.01, 0.5, 2.0):
        values = []
        for k in range(5):
            beta = newton(x[fold != k], y[fold != k], lam)
            values.append(auc(x[fold == k] @ beta[1:] + beta[0], y[fold == k]))
        assert got[lam] == pytest.approx(np.mean(values), abs=1e-6)


def test_one_step_candidates_follow_the_closed_form(spark, sf0001, folds):
    x, y, fold = folds
    per_fold = {(r["candidate_id"], r["fold"]): r["auc"] for r in prepared.fold_candidate_auc(spark, sf0001).collect()}
    one_step = [(0, 0.01, 0.0), (1, 0.01, 0.5), (2, 0.01, 1.0), (9, 0.5, 0.0), (10, 0.5, 0.5), (11, 0.5, 1.0),
                (18, 2.0, 0.0), (19, 2.0, 0.5), (20, 2.0, 1.0)]
    for cid, lam, alpha in one_step:
        for k in range(5):
            xt, yt = x[fold != k], y[fold != k]
            sigma = xt.std(axis=0, ddof=1)
            c = ((xt - xt.mean(0)) * (yt - yt.mean())[:, None]).mean(0) / np.where(sigma > 0, sigma, 1)
            step = np.sign(c) * np.maximum(np.abs(c) - lam * alpha, 0) / np.where(sigma > 0, sigma, 1)
            expected = 0.5 if not step.any() else auc(x[fold == k] @ step, y[fold == k])
            assert per_fold[(cid, k)] == pytest.approx(expected, abs=1e-9), (cid, k)


def test_capped_fits_cover_every_candidate_and_term(spark, sf0001):
    rows = prepared.logistic_fit_capped(spark, sf0001).collect()
    assert len(rows) == 27 * 17
    assert {r["candidate_id"] for r in rows} == set(range(27))


def test_tuned_holdout_scores_are_consistent(spark, sf0001):
    rows = prepared.score_holdout_tuned(spark, sf0001).collect()
    holdout = [r for r in prepared.prepared(spark, sf0001).collect() if draw("split:42:", r["row_key"]) / 2**32 >= 0.7]
    assert len(rows) == len(holdout)
    for r in rows:
        p0, p1 = r["probability"]
        assert abs(p0 + p1 - 1) < 1e-12
        assert r["prediction"] == (1.0 if p1 > 0.5 else 0.0)
