"""Model selection: shared feature preparation gives the same scores as evaluating each
candidate alone, fits are shared, caches are released, ties go to the lowest id."""

from __future__ import annotations

import pytest

import tabclf.plans.search as search
from tabclf.jobs import prepared
from tabclf.plans.logistic import LogisticSettings
from tabclf.plans.search import Candidate, best_candidate, fold_auc, leaderboard
from tabclf.plans.workflow import keyed_frames
from tabclf.sources.schemas import FEATURE_COLUMNS

SHORT = ("age", "duration", "poutcome")


@pytest.fixture()
def train(spark, sf0001):
    rows, _ = keyed_frames(prepared.prepared(spark, sf0001), "row_key", "y", 2)
    kept = rows.cache()
    yield kept
    kept.unpersist()


def _scores(df):
    return {(r["candidate_id"], r["fold"]): r["auc"] for r in df.collect()}


def test_shared_search_equals_each_candidate_alone(train):
    grid = [
        Candidate(0, FEATURE_COLUMNS, LogisticSettings(0.01, 0.0, 5)),
        Candidate(1, SHORT, LogisticSettings(0.01, 0.0, 5)),
        Candidate(2, SHORT, LogisticSettings(0.5, 0.5, 10)),
        Candidate(3, FEATURE_COLUMNS, LogisticSettings(0.01, 0.0, 5)),
    ]
    together = _scores(fold_auc(train, grid, "y", "fold", 2, parallelism=4))
    for cand in grid:
        alone = _scores(fold_auc(train, [cand], "y", "fold", 2, parallelism=1))
        for key, value in alone.items():
            assert together[key] == pytest.approx(value, abs=1e-12)
    assert together[(0, 0)] == together[(3, 0)] and together[(0, 1)] == together[(3, 1)]


def test_each_setting_is_fitted_once_per_fold(train, monkeypatch):
    calls = []
    real = search.fit_assembled

    def counting(table, names, settings, *args, **kwargs):
        calls.append((tuple(names), settings))
        return real(table, names, settings, *args, **kwargs)

    monkeypatch.setattr(search, "fit_assembled", counting)
    grid = [Candidate(i, feats, LogisticSettings(r, 0.0, 1)) for i, (feats, r) in enumerate(
        [(f, r) for f in (FEATURE_COLUMNS, SHORT) for r in (0.01, 0.5, 2.0)])]
    fold_auc(train, grid, "y", "fold", 2, parallelism=2).collect()
    assert len(calls) == 12


def test_caps_that_are_not_reached_share_one_fit(train, monkeypatch):
    asked = []
    real = search.fit_assembled
    monkeypatch.setattr(search, "fit_assembled", lambda rows, names, s, *rest: asked.append(s) or real(rows, names, s, *rest))
    # A strong L1 penalty stops at once; the weak ridge reaches every cap.
    settings = [LogisticSettings(r, e, cap) for r, e in ((2.0, 1.0), (0.01, 0.0)) for cap in (1, 3, 5)]
    grid = [Candidate(i, FEATURE_COLUMNS, s) for i, s in enumerate(settings)]
    fits = search.fit_fold_candidates(train, grid, "y", "fold", [0, 1], parallelism=3)
    assert sorted(s.max_iter for s in asked) == [1, 1, 3, 3, 5, 5, 5, 5]
    monkeypatch.undo()
    for cand in grid:
        alone = search.fit_candidates(train.where("fold != 0"), [cand], "y")[cand.candidate_id]
        assert fits[0, cand.candidate_id].coefficients == pytest.approx(alone.coefficients, abs=1e-9)


def test_fits_at_once_are_bounded_by_the_size_of_the_table(spark, monkeypatch):
    rows = spark.range(1000)
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(search, "FIT_VALUES_PER_CORE", 50_000)
    assert search.affordable_fits(rows, 10) == 5 * cores
    assert search.affordable_fits(rows, 10_000) == 2


def test_cache_is_released_after_a_failed_fit(spark, train):
    train.count()
    before = spark.sparkContext._jsc.sc().getPersistentRDDs().size()
    bad = [Candidate(0, SHORT, LogisticSettings(0.01, 2.0, 5))]
    with pytest.raises(Exception):
        fold_auc(train, bad, "y", "fold", 2)
    assert spark.sparkContext._jsc.sc().getPersistentRDDs().size() == before


def test_single_class_fold_fails_clearly(spark):
    df = spark.createDataFrame([(0, 1.0, 1), (0, 2.0, 1), (1, 1.0, 0), (1, 3.0, 1)], "fold int, x double, y int")
    with pytest.raises(ValueError, match="fold 0 holds classes"):
        fold_auc(df, [Candidate(0, ("x",), LogisticSettings(0.1, 0.0, 5))], "y", "fold", 2)


def test_ties_go_to_the_lowest_candidate(spark):
    board = spark.createDataFrame([(3, 0.9), (1, 0.9 + 1e-15), (2, 0.5), (0, 0.8)], "candidate_id int, mean_auc double")
    assert best_candidate(board).first()["candidate_id"] == 1
    per_fold = spark.createDataFrame([(0, 0, 0.5), (0, 1, 0.7)], "candidate_id int, fold int, auc double")
    assert leaderboard(per_fold).first()["mean_auc"] == pytest.approx(0.6)


def test_fold_of_one_class_has_a_null_auc(train):
    rows = train.where("fold = 0 OR y = 0")
    grid = [Candidate(0, SHORT, LogisticSettings(0.01, 0.0, 5))]
    both = train.where("fold = 1").withColumn("fold", search.F.lit(2)).unionByName(rows)
    with pytest.raises(ValueError, match="fold 1 holds classes"):
        fold_auc(both.select(*train.columns), grid, "y", "fold", 3)
    found = _scores(fold_auc(both.select(*train.columns), grid, "y", "fold", 3, one_class_folds=True))
    assert found[0, 1] is None and found[0, 0] > 0.5 and found[0, 2] > 0.5
