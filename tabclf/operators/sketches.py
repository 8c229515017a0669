"""Approximate aggregates that trade a small, stated error for single-pass speed.

All three are mergeable sketches under Spark's partial aggregation, so a hot group is
combined from per-task sketches rather than gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest number of groups whose bin boundaries are shipped to every task.
BROADCAST_GROUPS = 2_000


def level_cardinality(df: DataFrame, columns: Sequence[str], lg_size: int = 14) -> DataFrame:
    """Approximate distinct non-null values per column: ``(column_name, levels)``.

    One pass with a HyperLogLog sketch of 2^``lg_size`` registers per column: about 1% off for many
    levels, and exact but for rare hash clashes up to some hundreds.
    """
    # The sketch ignores empty strings, which are levels like any other; the prefix keeps them.
    levels = [F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(f"`{c}`").cast("string")), lg_size)) for c in columns]
    one = df.agg(F.array(*[F.struct(F.lit(c).alias("column_name"), n.alias("levels")) for c, n in zip(columns, levels)]).alias("found"))
    return one.select(F.inline("found"))


def score_quantiles(
    df: DataFrame, group_cols: Sequence[str], score: Column, quantiles: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """``(group..., q, score)``: approximate quantiles, each an observed score.

    The rank error is at most n / accuracy.
    """
    qs = [float(q) for q in quantiles]
    found = df.groupBy(*group_cols).agg(F.percentile_approx(score, qs, accuracy).alias("_values"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_values").alias("score"))
    return found.select(*group_cols, F.explode(pairs).alias("_p")).select(*group_cols, "_p.q", "_p.score")


def _lower_bound(bounds: str, value: str, length: int, df: DataFrame, out: str) -> DataFrame:
    """Add ``out`` = number of entries of the sorted array column ``bounds`` below ``value``."""
    step = 1
    while step * 2 <= length:
        step *= 2
    df = df.withColumn(out, F.lit(0))
    while step >= 1:
        candidate = F.col(out) + F.lit(step)
        df = df.withColumn(
            out,
            F.when(
                (candidate <= F.size(F.col(bounds))) & (F.element_at(F.col(bounds), candidate) < F.col(value)),
                candidate,
            ).otherwise(F.col(out)),
        )
        step //= 2
    return df


def binned_roc_auc(
    scored: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    label_col: str,
    max_bins: int = 1000,
    accuracy: int = 10_000,
) -> DataFrame:
    """ROC AUC per group from at most ``max_bins`` score bins of about equal row counts.

    Bins lie between approximate quantiles of the group's scores, equal scores are never split, and
    every bin counts as one tied score. A score that fills a bin of its own, and so repeats among the
    quantiles, is kept apart from the scores just below it. Groups of at most ``max_bins`` distinct
    scores have one bin for each, so their AUC is exact. Elsewhere a bin holds at most about
    2/max_bins of the rows, and a tied bin costs at most half its pairs.
    """
    group_cols = list(group_cols)
    fractions = [i / max_bins for i in range(1, max_bins)]
    # A theta sketch counts exactly up to its nominal size, here at least twice the number of bins.
    distinct = F.theta_sketch_estimate(F.theta_sketch_agg(F.col(score_col), max(4, max_bins.bit_length() + 1)))
    edges = scored.groupBy(*group_cols).agg(
        distinct.alias("_distinct"), F.percentile_approx(F.col(score_col), fractions, accuracy).alias("_edges")
    )
    edges = edges.select(*group_cols, F.when(F.col("_distinct") > max_bins, F.col("_edges")).alias("_edges"))
    n_groups = edges.count()
    if n_groups <= BROADCAST_GROUPS:
        edges = F.broadcast(edges)
    joined = scored.select(*group_cols, F.col(score_col).alias("_score"), F.col(label_col).alias("_label")).join(
        edges, group_cols, "inner"
    )
    binned = _lower_bound("_edges", "_score", max_bins, joined, "_bin")
    repeats = (F.get("_edges", F.col("_bin")) == F.col("_score")) & (F.get("_edges", F.col("_bin") + 1) == F.col("_score"))
    place = F.col("_bin") + F.when(repeats, F.lit(0.5)).otherwise(F.lit(0.0))
    bin_key = F.when(F.col("_edges").isNull(), F.col("_score")).otherwise(place)
    counts = binned.groupBy(*group_cols, bin_key.alias("_key")).agg(
        F.count_if(F.col("_label") == 1).alias("_pos"), F.count_if(F.col("_label") == 0).alias("_neg")
    )
    below = Window.partitionBy(*group_cols).orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("_below", F.coalesce(F.sum("_neg").over(below), F.lit(0)))
    sums = ranked.groupBy(*group_cols).agg(
        F.sum(F.col("_pos").cast("double") * (F.col("_below") + F.col("_neg") / F.lit(2.0))).alias("_num"),
        F.sum("_pos").alias("_P"),
        F.sum("_neg").alias("_N"),
    )
    auc = F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_num") / (F.col("_P").cast("double") * F.col("_N")))
    return sums.select(*group_cols, auc.alias("auc"))
