"""End-to-end report jobs: the four counts add up to the holdout, whose size SQL states exactly,
and the selection steps agree with each other."""

from __future__ import annotations

import pytest

from tabclf.jobs import prepared, raw
from tests.compare import duck

_SPLIT_CALL = "('0x' || substr(md5('split:42:' || call_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 >= 0.7"
_SPLIT_ROW = "('0x' || substr(md5('split:42:' || row_key::VARCHAR), 1, 8))::BIGINT / 4294967296.0 >= 0.7"
_MEASURES = "age IS NOT NULL AND balance IS NOT NULL AND duration IS NOT NULL AND campaign IS NOT NULL AND pdays IS NOT NULL AND previous IS NOT NULL"
_FLAGS = """"default" IN ('yes', 'no') AND housing IN ('yes', 'no') AND loan IN ('yes', 'no')"""
_FEATURES = " AND ".join(
    f'"{c}" IS NOT NULL' for c in ("age", "job", "marital", "education", "default", "balance", "housing", "loan",
                                   "contact", "day", "month", "duration", "campaign", "pdays", "previous", "poutcome")
)


def _counts(df):
    report = {r["metric"]: r["value"] for r in df.collect()}
    assert set(report) == {"TP", "FP", "TN", "FN", "Precision", "Recall", "Correctly Classified", "F1"}
    return report, report["TP"] + report["FP"] + report["TN"] + report["FN"]


def test_raw_ordinal_report_covers_the_good_holdout_rows(spark, sf0001):
    _, total = _counts(raw.raw_to_report(spark, sf0001))
    (expected,), = duck(sf0001, f"SELECT count(*) FROM campaign_calls WHERE y IN ('yes', 'no') AND {_FEATURES} AND {_SPLIT_CALL}")[1]
    assert total == expected


def test_raw_one_hot_report_covers_the_good_holdout_rows(spark, sf0001):
    _, total = _counts(raw.raw_one_hot_to_report(spark, sf0001))
    (expected,), = duck(sf0001, f"SELECT count(*) FROM campaign_calls WHERE y IN ('yes', 'no') AND {_MEASURES} AND {_FLAGS} AND {_SPLIT_CALL}")[1]
    assert total == expected


def test_two_fold_report_and_selection_agree(spark, sf0001):
    report, total = _counts(prepared.tune_report_two_folds(spark, sf0001))
    (expected,), = duck(sf0001, f"SELECT count(*) FROM campaign_features WHERE {_SPLIT_ROW}")[1]
    assert total == expected
    if report["Precision"] is not None and report["Recall"] is not None and report["Precision"] + report["Recall"] > 0:
        p, r = report["Precision"], report["Recall"]
        assert report["F1"] == pytest.approx(2 * p * r / (p + r))


def test_best_candidate_is_top_of_leaderboard(spark, sf0001):
    board = {r["candidate_id"]: r["mean_auc"] for r in prepared.cross_validate_leaderboard(spark, sf0001).collect()}
    best = prepared.select_best_candidate(spark, sf0001).first()
    top = max(round(v, 12) for v in board.values())
    assert round(best["mean_auc"], 12) == top
    assert best["candidate_id"] == min(c for c, v in board.items() if round(v, 12) == top)
    zero_l1 = [c for c in (11, 14, 17, 20, 23, 26) if board[c] == pytest.approx(0.5)]
    assert zero_l1, "strong L1 candidates zero every coefficient and score 0.5"
