"""Document quality jobs over the ``documents`` and ``labels`` tables.

The text statistics are the expensive part (every character of every labelled document is
read), so jobs that make several passes compute them once into a cached table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabclf.operators.metrics import metrics_report
from tabclf.plans.logistic import LogisticSettings, converged, fit_logistic
from tabclf.plans.quality import QUALITY_FEATURES, document_features, document_split, usable_rows
from tabclf.plans.search import fold_auc, leaderboard, predictions, standard_grid
from tabclf.plans.workflow import keyed_frames
from tabclf.sources.tables import read_table
from tabclf.storage import cached, settle


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_features(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_quality_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five text statistics and the quality label of every labelled document."""
    return _features(spark, data_dir)


def document_quality_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed train/holdout split of the labelled documents, training rows in two folds."""
    return document_split(_features(spark, data_dir), num_folds=2)


def document_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one logistic regression (penalty 0.01, 10 iterations) on the training documents
    and report the eight holdout metrics."""
    with cached(usable_rows(_features(spark, data_dir))) as rows:
        train, holdout = keyed_frames(rows, "doc_id", "label", num_folds=2)
        fit = fit_logistic(train, QUALITY_FEATURES, "label", LogisticSettings(0.01, 0.0, 10))
        return settle(metrics_report(predictions(holdout, fit, "label"), [], "prediction", "label"))


def document_quality_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-fold cross-validation of the 27-point grid on the training documents."""
    grid = standard_grid(QUALITY_FEATURES)
    with cached(usable_rows(_features(spark, data_dir))) as rows:
        train, _ = keyed_frames(rows, "doc_id", "label", num_folds=2)
        board = leaderboard(settle(fold_auc(train, grid, "label", "fold", 2)))
    params = spark.createDataFrame(
        [(c.candidate_id, c.settings.reg_param, c.settings.max_iter, c.settings.elastic_net_param) for c in grid],
        "candidate_id int, reg_param double, max_iter int, elastic_net_param double",
    )
    return params.join(board, "candidate_id").select(
        "candidate_id", "reg_param", "max_iter", "elastic_net_param", "mean_auc"
    )


def document_quality_ridge_one_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converged ridge fit (penalty 0.5) of quality on the letter share alone."""
    rows = usable_rows(_features(spark, data_dir), ["f_alpha"])
    train, _ = keyed_frames(rows, "doc_id", "label", num_folds=2)
    return fit_logistic(train, ["f_alpha"], "label", converged(0.5)).terms(spark)


# Reference SQL (DuckDB) over ``documents`` and ``labels`` for the feature and split jobs.

_SHARE = "CASE WHEN length(text) > 0 THEN length(regexp_replace(text, '{cls}', '', 'g')) / length(text) END"

DOCUMENT_QUALITY_FEATURES_SQL = f"""
SELECT d.doc_id,
       {_SHARE.format(cls='[^A-Za-z]')} AS f_alpha,
       {_SHARE.format(cls='[^A-Z]')} AS f_upper,
       {_SHARE.format(cls='[^0-9]')} AS f_digit,
       {_SHARE.format(cls='[^ ]')} AS f_space,
       ln(n_chars + 1.0) AS f_log_len,
       l.quality::INTEGER AS label
FROM documents d JOIN labels l ON d.doc_id = l.doc_id
"""

DOCUMENT_QUALITY_SPLIT_SQL = """
WITH h AS (
  SELECT d.doc_id,
         ('0x' || substr(md5('split:42:' || d.doc_id::VARCHAR), 1, 8))::BIGINT AS hs,
         ('0x' || substr(md5('fold:42:' || d.doc_id::VARCHAR), 1, 8))::BIGINT AS hf
  FROM documents d JOIN labels l ON d.doc_id = l.doc_id
)
SELECT doc_id, CASE WHEN hs / 4294967296.0 < 0.7 THEN 'train' ELSE 'holdout' END AS split,
       CASE WHEN hs / 4294967296.0 < 0.7 THEN (hf * 2 // 4294967296)::INTEGER END AS fold
FROM h
"""
