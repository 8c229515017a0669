"""Jobs over scored holdout rows of many model runs (``model_scores``).

The score is P(class 1), the second element of ``probability``; every stored row counts,
repeated rows included. All per-run metrics are grouped aggregates, so one job evaluates every
run; a run holding a third of all rows is combined from partial aggregates (counts) or spread
over range blocks (exact AUC), never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclf.operators.metrics import class_counts, confusion, metrics_report, roc_auc, with_rates
from tabclf.operators.running import running_totals
from tabclf.operators.sketches import binned_roc_auc, score_quantiles
from tabclf.sources.tables import read_table

RUN = "run_id"
DECILES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "model_scores")
    return df.select(RUN, F.element_at("probability", 2).alias("score"), "prediction", "true_label")


def roc_auc_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC per run; null when a run lacks a class."""
    return roc_auc(_scores(spark, data_dir), [RUN], "score", "true_label")


def class_counts_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows per run and actual class."""
    return class_counts(_scores(spark, data_dir), [RUN], "true_label")


def confusion_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and false positives and negatives of each run (class 1 positive, stored prediction)."""
    return confusion(_scores(spark, data_dir), [RUN], "prediction", "true_label").drop("rows")


def classification_metrics_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, accuracy and F1 of each run; null on a zero denominator."""
    rates = with_rates(confusion(_scores(spark, data_dir), [RUN], "prediction", "true_label"))
    return rates.select(RUN, "precision", "recall", "accuracy", "f1")


def metrics_report_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight-row metric report of each run as (run_id, metric, value)."""
    return metrics_report(_scores(spark, data_dir), [RUN], "prediction", "true_label")


def approx_roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC per run from at most 1000 equal-count score bins (error below 0.001)."""
    return binned_roc_auc(_scores(spark, data_dir), [RUN], "score", "true_label", max_bins=1000)


def best_cutoff_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score cutoff with the highest F1 of each run, and precision, recall and F1 there.

    Rows at or above the cutoff count as class 1. Every distinct score is tried, and the highest wins
    ties. Runs without positives have nulls.
    """
    hit = F.col("true_label") == 1
    counts = _scores(spark, data_dir).groupBy(RUN, (-F.col("score")).alias("order")).agg(
        F.count_if(hit).alias("tp"), F.count_if(~hit).alias("fp")
    )
    positives = counts.groupBy(RUN).agg(F.sum("tp").alias("positives"))
    tp, fp = F.col("tp_before") + F.col("tp"), F.col("fp_before") + F.col("fp")
    tried = running_totals(counts, [RUN], ["order"], ["tp", "fp"]).join(positives, RUN)
    tried = tried.select(RUN, "positives", F.struct(
        (2 * tp / (tp + fp + F.col("positives"))).alias("f1"), (-F.col("order")).alias("cutoff"),
        (tp / (tp + fp)).alias("precision"), F.try_divide(tp, F.col("positives")).alias("recall"),
    ).alias("at"))
    best = tried.groupBy(RUN).agg(F.max(F.when(F.col("positives") > 0, F.col("at"))).alias("at"))
    return best.select(RUN, "at.cutoff", "at.precision", "at.recall", "at.f1")


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of each run's scores (rank error at most 1e-4 of the run's rows)."""
    return score_quantiles(_scores(spark, data_dir), [RUN], F.col("score"), DECILES)


# Reference SQL (DuckDB) over the ``model_scores`` table, stating exactly what the per-run
# jobs return; the tests compare each job with its statement.

ROC_AUC_BY_RUN_SQL = """
WITH counts AS (
  SELECT run_id, probability[2] AS score,
         count_if(true_label = 1)::DOUBLE AS pos, count_if(true_label = 0)::DOUBLE AS neg
  FROM model_scores GROUP BY run_id, probability[2]
), ranked AS (
  SELECT run_id, pos, neg,
         coalesce(sum(neg) OVER (PARTITION BY run_id ORDER BY score
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM counts
)
SELECT run_id,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM ranked GROUP BY run_id
"""

CLASS_COUNTS_BY_RUN_SQL = """
SELECT run_id, true_label, count(*)::BIGINT AS rows FROM model_scores GROUP BY run_id, true_label
"""

CONFUSION_BY_RUN_SQL = """
SELECT run_id,
       count_if(prediction = 1.0 AND true_label = 1)::BIGINT AS tp,
       count_if(prediction = 1.0 AND true_label = 0)::BIGINT AS fp,
       count_if(prediction = 0.0 AND true_label = 0)::BIGINT AS tn,
       count_if(prediction = 0.0 AND true_label = 1)::BIGINT AS fn
FROM model_scores GROUP BY run_id
"""

CLASSIFICATION_METRICS_BY_RUN_SQL = """
WITH c AS (
  SELECT run_id,
         count_if(prediction = 1.0 AND true_label = 1)::DOUBLE AS tp,
         count_if(prediction = 1.0 AND true_label = 0)::DOUBLE AS fp,
         count_if(prediction = 0.0 AND true_label = 0)::DOUBLE AS tn,
         count_if(prediction = 0.0 AND true_label = 1)::DOUBLE AS fn,
         count(*)::DOUBLE AS n
  FROM model_scores GROUP BY run_id
), r AS (
  SELECT run_id, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
         (tp + tn) / nullif(n, 0) AS accuracy
  FROM c
)
SELECT run_id, precision, recall, accuracy,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1
FROM r
"""

METRICS_REPORT_BY_RUN_SQL = """
WITH c AS (
  SELECT run_id,
         count_if(prediction = 1.0 AND true_label = 1)::DOUBLE AS tp,
         count_if(prediction = 1.0 AND true_label = 0)::DOUBLE AS fp,
         count_if(prediction = 0.0 AND true_label = 0)::DOUBLE AS tn,
         count_if(prediction = 0.0 AND true_label = 1)::DOUBLE AS fn,
         count(*)::DOUBLE AS n
  FROM model_scores GROUP BY run_id
), r AS (
  SELECT *, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
         (tp + tn) / nullif(n, 0) AS accuracy
  FROM c
)
SELECT run_id, metric, value FROM (
  SELECT run_id, 'TP' AS metric, tp AS value FROM r
  UNION ALL SELECT run_id, 'FP', fp FROM r
  UNION ALL SELECT run_id, 'TN', tn FROM r
  UNION ALL SELECT run_id, 'FN', fn FROM r
  UNION ALL SELECT run_id, 'Precision', precision FROM r
  UNION ALL SELECT run_id, 'Recall', recall FROM r
  UNION ALL SELECT run_id, 'Correctly Classified', accuracy FROM r
  UNION ALL SELECT run_id, 'F1', CASE WHEN precision + recall > 0
                                      THEN 2 * precision * recall / (precision + recall) END FROM r
)
"""

BEST_CUTOFF_BY_RUN_SQL = """
WITH counts AS (
  SELECT run_id, probability[2] AS cutoff, count(*) AS n, count(*) FILTER (true_label = 1) AS p FROM model_scores GROUP BY ALL
), tried AS (
  SELECT run_id, cutoff, sum(p) OVER above AS tp, sum(n) OVER above AS named, sum(p) OVER (PARTITION BY run_id) AS positives
  FROM counts WINDOW above AS (PARTITION BY run_id ORDER BY cutoff DESC)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY 2 * tp / (named + positives) DESC, cutoff DESC) AS place FROM tried
)
SELECT run_id, CASE WHEN positives > 0 THEN cutoff END AS cutoff, CASE WHEN positives > 0 THEN tp / named END AS precision,
  CASE WHEN positives > 0 THEN tp / positives END AS recall, CASE WHEN positives > 0 THEN 2 * tp / (named + positives) END AS f1
FROM ranked WHERE place = 1
"""
