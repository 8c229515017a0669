"""Evaluation aggregates of scored rows, per group (a model run, a fold, a candidate).

Every function takes the grouping columns, so one job evaluates any number of models at once
with a single pass over their scored rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabclf.functions.ratios import f1_score, safe_ratio

# Names of the eight rows of the metric report, in report order.
REPORT_METRICS = ("TP", "FP", "TN", "FN", "Precision", "Recall", "Correctly Classified", "F1")


def roc_auc(
    scored: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    label_col: str,
    num_blocks: int | None = None,
) -> DataFrame:
    """Exact area under the ROC curve per group; ties count half.

    With P positives and N negatives in a group, and for each distinct score p positives,
    n negatives and ``below`` negatives at lower scores, AUC = sum p * (below + n/2) / (P*N).

    Scores are first reduced to per-(group, score) counts (partial aggregation). These are
    range-partitioned on (group, score) into blocks, so a large group spans many blocks.
    Inside a block a window gives each score the negatives below it within the block, and
    the block's partial numerator, positives and negatives are summed; only this small
    per-(group, block) table is ordered by block, to add ``offset * positives`` where
    ``offset`` is the negatives of the group's earlier blocks. The blocks are read once, so
    their assignment needs no materialisation. Groups lacking a class get null.
    """
    group_cols = list(group_cols)
    label = F.col(label_col)
    counts = scored.groupBy(*group_cols, F.col(score_col).alias("_score")).agg(
        F.count_if(label == 1).alias("_pos"), F.count_if(label == 0).alias("_neg")
    )
    blocks = num_blocks or int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = counts.repartitionByRange(blocks, *[F.col(c) for c in group_cols], F.col("_score")).withColumn(
        "_block", F.spark_partition_id()
    )
    inside = Window.partitionBy(*group_cols, "_block").orderBy("_score").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_below", F.coalesce(F.sum("_neg").over(inside), F.lit(0)))
    per_block = local.groupBy(*group_cols, "_block").agg(
        F.sum(F.col("_pos").cast("double") * (F.col("_below").cast("double") + F.col("_neg") / F.lit(2.0))).alias("_num"),
        F.sum("_pos").alias("_P"),
        F.sum("_neg").alias("_N"),
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    with_offset = per_block.withColumn("_offset", F.coalesce(F.sum("_N").over(earlier), F.lit(0)))
    sums = with_offset.groupBy(*group_cols).agg(
        F.sum(F.col("_num") + F.col("_offset").cast("double") * F.col("_P")).alias("_num"),
        F.sum("_P").alias("_P"),
        F.sum("_N").alias("_N"),
    )
    auc = F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_num") / (F.col("_P").cast("double") * F.col("_N")))
    return sums.select(*group_cols, auc.alias("auc"))


def class_counts(scored: DataFrame, group_cols: Sequence[str], label_col: str, out_label: str | None = None) -> DataFrame:
    """Rows per group and actual class."""
    return scored.groupBy(*group_cols, F.col(label_col).alias(out_label or label_col)).agg(F.count("*").alias("rows"))


def confusion(scored: DataFrame, group_cols: Sequence[str], prediction_col: str, label_col: str) -> DataFrame:
    """tp, fp, tn, fn (class 1 positive) and the group's row count, in one aggregate."""
    pred, label = F.col(prediction_col), F.col(label_col)
    return scored.groupBy(*group_cols).agg(
        F.count_if((pred == 1.0) & (label == 1)).alias("tp"),
        F.count_if((pred == 1.0) & (label == 0)).alias("fp"),
        F.count_if((pred == 0.0) & (label == 0)).alias("tn"),
        F.count_if((pred == 0.0) & (label == 1)).alias("fn"),
        F.count("*").alias("rows"),
    )


def with_rates(counts: DataFrame) -> DataFrame:
    """Precision, recall, accuracy and F1 from confusion counts; a zero denominator gives null."""
    tp, fp, tn, fn, rows = (F.col(c) for c in ("tp", "fp", "tn", "fn", "rows"))
    precision = safe_ratio(tp, tp + fp)
    recall = safe_ratio(tp, tp + fn)
    return counts.withColumns(
        {"precision": precision, "recall": recall, "accuracy": safe_ratio(tp + tn, rows)}
    ).withColumn("f1", f1_score(F.col("precision"), F.col("recall")))


def classification_metrics(scored: DataFrame, group_cols: Sequence[str], prediction_col: str, label_col: str) -> DataFrame:
    rates = with_rates(confusion(scored, group_cols, prediction_col, label_col))
    return rates.select(*group_cols, "precision", "recall", "accuracy", "f1")


def metrics_report(scored: DataFrame, group_cols: Sequence[str], prediction_col: str, label_col: str) -> DataFrame:
    """The eight-row report per group: ``(metric, value)`` with counts as doubles."""
    rates = with_rates(confusion(scored, group_cols, prediction_col, label_col))
    sources = ("tp", "fp", "tn", "fn", "precision", "recall", "accuracy", "f1")
    rows = [
        F.struct(F.lit(name).alias("metric"), F.col(src).cast("double").alias("value"))
        for name, src in zip(REPORT_METRICS, sources)
    ]
    return rates.select(*group_cols, F.explode(F.array(*rows)).alias("r")).select(*group_cols, "r.metric", "r.value")
