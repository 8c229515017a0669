"""The command-line entry runs the tuning job on a prepared file and writes its report."""

from __future__ import annotations

import os

from tabclf.cli import main


def test_tune_report_writes_the_eight_metrics(spark, sf0001, scratch):
    out = os.path.join(scratch, "report")
    assert main(["tune-report", "--input", f"{sf0001}/campaign_features.parquet", "--folds", "2", "--parallelism", "3", "--output", out]) == 0
    rows = spark.read.option("header", True).csv(out).collect()
    assert sorted(r["metric"] for r in rows) == sorted(["TP", "FP", "TN", "FN", "Precision", "Recall", "Correctly Classified", "F1"])
