"""Evaluation aggregates on small hand-built scored rows, including ties, a score exactly on
the threshold, empty input and single-class groups."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from tabclf.operators.metrics import classification_metrics, confusion, metrics_report, roc_auc
from tabclf.operators.sketches import binned_roc_auc, level_cardinality, score_quantiles

# Scored rows with tied scores and one score exactly on the threshold.
SCORED = [
    (0.9, 1.0, 1), (0.8, 1.0, 1), (0.8, 1.0, 0), (0.6, 1.0, 1),
    (0.5, 0.0, 1), (0.3, 0.0, 0), (0.3, 0.0, 1), (0.1, 0.0, 0),
]


def brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


@pytest.fixture()
def scored(spark):
    return spark.createDataFrame(SCORED, "score double, prediction double, trueLabel int").withColumn("g", F.lit(1))


def test_report_matches_hand_computed_values(scored):
    report = {r["metric"]: r["value"] for r in metrics_report(scored, [], "prediction", "trueLabel").collect()}
    assert report["TP"] == 3 and report["FP"] == 1 and report["TN"] == 2 and report["FN"] == 2
    assert report["Precision"] == pytest.approx(0.75)
    assert report["Recall"] == pytest.approx(0.6)
    assert report["Correctly Classified"] == pytest.approx(0.625)
    assert report["F1"] == pytest.approx(2 / 3)


def test_auc_counts_ties_half(scored):
    (row,) = roc_auc(scored, ["g"], "score", "trueLabel").collect()
    assert row["auc"] == pytest.approx(11 / 15)


def test_no_predicted_positives_gives_null_precision(spark):
    df = spark.createDataFrame([(0.0, 1), (0.0, 0)], "prediction double, label int")
    (row,) = classification_metrics(df, [], "prediction", "label").collect()
    assert row["precision"] is None and row["f1"] is None and row["recall"] == 0.0


def test_empty_input_has_zero_counts_and_null_ratios(spark):
    df = spark.createDataFrame([], "prediction double, label int")
    report = {r["metric"]: r["value"] for r in metrics_report(df, [], "prediction", "label").collect()}
    assert report["TP"] == 0.0 and report["Precision"] is None and report["Correctly Classified"] is None


def test_single_class_group_has_null_auc(spark):
    df = spark.createDataFrame([(1, 0.2, 1), (1, 0.4, 1), (2, 0.1, 0), (2, 0.9, 1)], "g int, s double, y int")
    got = {r["g"]: r["auc"] for r in roc_auc(df, ["g"], "s", "y").collect()}
    assert got == {1: None, 2: 1.0}


@pytest.mark.parametrize("blocks", [1, 3, 16])
def test_blockwise_auc_equals_brute_force_with_a_hot_group(spark, blocks):
    rng = random.Random(7)
    rows = []
    for g, n in [(1, 2000), (2, 40), (3, 5), (4, 1)]:
        for _ in range(n):
            rows.append((g, round(rng.random(), 2), int(rng.random() < 0.3)))
    df = spark.createDataFrame(rows, "g int, s double, y int").repartition(5)
    got = {r["g"]: r["auc"] for r in roc_auc(df, ["g"], "s", "y", num_blocks=blocks).collect()}
    for g in (1, 2, 3, 4):
        expected = brute_auc([(s, y) for gg, s, y in rows if gg == g])
        assert got[g] == (pytest.approx(expected) if expected is not None else None)


def test_auc_ignores_strictly_increasing_transforms(spark):
    rng = random.Random(3)
    rows = [(rng.random(), int(rng.random() < 0.5)) for _ in range(300)]
    df = spark.createDataFrame(rows, "s double, y int").withColumn("g", F.lit(0))
    a = roc_auc(df, ["g"], "s", "y").first()["auc"]
    b = roc_auc(df.withColumn("s", F.exp(F.col("s") * 3)), ["g"], "s", "y").first()["auc"]
    assert a == pytest.approx(b)


def test_binned_auc_is_exact_for_few_distinct_scores_and_close_otherwise(spark):
    rng = random.Random(11)
    few = [(1, round(rng.random(), 2), int(rng.random() < 0.4)) for _ in range(3000)]
    many = [(2, rng.random(), int(rng.random() < 0.4)) for _ in range(20000)]
    df = spark.createDataFrame(few + many, "g int, s double, y int")
    got = {r["g"]: r["auc"] for r in binned_roc_auc(df, ["g"], "s", "y").collect()}
    assert got[1] == pytest.approx(brute_auc([(s, y) for _, s, y in few]), abs=1e-12)
    exact = {r["g"]: r["auc"] for r in roc_auc(df, ["g"], "s", "y").collect()}
    assert abs(got[2] - exact[2]) <= 1e-3


def test_binned_auc_keeps_a_frequent_score_apart_from_those_just_below(spark):
    # Positives lie just below a score that most negatives share.
    rows = [(0.5, 0)] * 9000 + [(0.4999 + k * 1e-8, 1) for k in range(300)] + [(k / 5000, k % 7 == 0) for k in range(2000)]
    df = spark.createDataFrame([(1, float(s), int(y)) for s, y in rows], "g int, s double, y int")
    exact = roc_auc(df, ["g"], "s", "y").first()["auc"]
    assert abs(binned_roc_auc(df, ["g"], "s", "y").first()["auc"] - exact) <= 1e-3


def test_level_cardinality_counts_few_levels_exactly_and_many_closely(spark):
    df = spark.range(60_000).selectExpr(
        "CASE WHEN id % 5 = 0 THEN NULL WHEN id % 5 = 1 THEN '' ELSE concat('v', id % 5) END AS few",
        "concat('n', id % 400) AS some", "cast(id AS string) AS `all`", "cast(NULL AS string) AS none",
    )
    got = dict(map(tuple, level_cardinality(df, df.columns).collect()))
    assert got["few"] == 4 and got["some"] == 400 and got["none"] == 0
    assert abs(got["all"] - 60_000) <= 3_000


def test_score_quantiles_are_observed_and_ordered(spark):
    rng = random.Random(5)
    values = [rng.random() for _ in range(5000)]
    df = spark.createDataFrame([(1, v) for v in values], "g int, s double")
    rows = score_quantiles(df, ["g"], F.col("s"), [0.1, 0.5, 0.9]).orderBy("q").collect()
    ordered = sorted(values)
    assert [r["score"] for r in rows] == sorted(r["score"] for r in rows)
    for r in rows:
        assert r["score"] in set(values)
        rank = ordered.index(r["score"])
        assert abs(rank - r["q"] * len(values)) <= 0.01 * len(values)


def test_confusion_cells_add_up_to_rows(spark):
    rng = random.Random(1)
    rows = [(rng.randint(1, 4), float(rng.random() < 0.5), int(rng.random() < 0.5)) for _ in range(500)]
    df = spark.createDataFrame(rows, "g int, prediction double, label int")
    for r in confusion(df, ["g"], "prediction", "label").collect():
        assert r["tp"] + r["fp"] + r["tn"] + r["fn"] == r["rows"]
