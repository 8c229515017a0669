"""Physical plan checks: no Python evaluation in the jobs' plans, one scan for a report, and
scans that read only the columns a job needs."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from tabclf.jobs import prepared, quality, raw, scores

JOBS = [
    scores.roc_auc_by_run,
    scores.metrics_report_by_run,
    scores.approx_roc_auc_binned,
    prepared.score_fixed_model,
    prepared.holdout_report_fixed_model,
    prepared.split_class_balance_job,
    quality.document_quality_features,
    raw.ordinal_encode,
    raw.minmax_scale_job,
    raw.one_hot_recipe_long,
]


def plan_of(df) -> str:
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_metric_report_scans_once(spark, sf0001):
    plan = plan_of(scores.metrics_report_by_run(spark, sf0001))
    scans = [line for line in plan.splitlines() if re.match(r"\(\d+\) Scan parquet", line)]
    assert len(scans) == 1


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_of(prepared.holdout_report_fixed_model(spark, sf0001))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read == ["ReadSchema: struct<row_key:bigint,housing:double,contact:double,duration:double,poutcome:double,y:double>"]
