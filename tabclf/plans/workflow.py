"""The train-and-report workflow: keyed split, k-fold search, refit and holdout report.

``tune_and_report`` is the whole tuning job as one function: it checks
the label, splits by a hash of the row key, cross-validates the candidates, refits the winner
on every training row, scores the holdout and returns the eight-row metric report.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclf.functions.hashing import fold_number, is_training
from tabclf.operators.columns import checked_binary_label
from tabclf.operators.metrics import metrics_report
from tabclf.plans.logistic import LogisticFit
from tabclf.storage import cached, settle
from tabclf.plans.search import (
    Candidate,
    MarginFn,
    best_candidate,
    candidate_by_id,
    default_parallelism,
    fit_candidates,
    fold_auc,
    leaderboard,
    predictions,
)


@dataclass
class TuningResult:
    """Everything a tuning run produces."""

    per_fold: DataFrame
    board: DataFrame
    best: DataFrame
    winner: Candidate
    model: LogisticFit
    holdout: DataFrame
    report: DataFrame


def keyed_frames(df: DataFrame, key_col: str, label_col: str, num_folds: int, train_fraction: float = 0.7, seed: int = 42):
    """(training rows with ``fold``, holdout rows); the label is checked to be 0 or 1."""
    key = F.col(key_col)
    checked = df.withColumn(label_col, checked_binary_label(F.col(label_col)))
    train = checked.where(is_training(key, train_fraction, seed)).withColumn("fold", fold_number(key, num_folds, seed))
    holdout = checked.where(~is_training(key, train_fraction, seed))
    return train, holdout


def tune_and_report(
    df: DataFrame,
    key_col: str,
    label_col: str,
    candidates: Sequence[Candidate],
    num_folds: int = 5,
    parallelism: int | None = None,
    train_fraction: float = 0.7,
    seed: int = 42,
    names: Callable[[tuple[str, ...]], tuple[str, ...]] | None = None,
    margin_fn: MarginFn | None = None,
    input_cols: Sequence[str] | None = None,
) -> TuningResult:
    """Search, refit and report. ``names``, ``margin_fn`` and ``input_cols`` describe feature
    layouts other than one numeric column per coefficient (see ``score_candidates``).

    The input is cached while the job runs; the per-fold scores and the report are small and
    are returned as local tables.
    """
    parallelism = parallelism or default_parallelism(df)
    with cached(df) as rows:
        train, holdout = keyed_frames(rows, key_col, label_col, num_folds, train_fraction, seed)
        per_fold = settle(
            fold_auc(train, candidates, label_col, "fold", num_folds, parallelism, names, margin_fn, input_cols)
        )
        board = settle(leaderboard(per_fold))
        best = settle(best_candidate(board))
        winner = candidate_by_id(candidates, int(best.first()["candidate_id"]))
        model = fit_candidates(train, [winner], label_col, parallelism, names=names)[winner.candidate_id]
        scored = predictions(holdout, model, label_col, keep=[key_col], margin_fn=margin_fn)
        report = settle(metrics_report(scored, [], "prediction", "label"))
    return TuningResult(per_fold, board, best, winner, model, scored, report)
