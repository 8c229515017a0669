"""Streams resumed after a stop: nothing lost, nothing counted or written twice, and codes
that never change once given. Input files are written in steps to a folder the stream reads."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tabclf.jobs import streams
from tabclf.jobs.streams import table_stream
from tabclf.operators.encoding import category_dictionary
from tabclf.plans.logistic import LogisticFit
from tabclf.streaming.jobs import run_dictionary, run_ingest, run_scoring, run_update_aggregate

CALLS = "call_id bigint, source_file string, line_no bigint, job string, y string"
SCORES = "run_id bigint, prediction double, true_label int"


def _drop(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "_stage", name))
    src = os.path.join(folder, "_stage", name)
    part = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
    os.rename(os.path.join(src, part), os.path.join(folder, f"{name}.parquet"))


def test_ingest_resumes_without_loss_or_repeats(spark, scratch):
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    # Made-up call rows, including a repeated row and bad labels.
    first = [(1, "f1", 2, "admin.", "yes"), (2, "f1", 3, "retired", " no"), (2, "f1", 3, "retired", " no"), (3, "f1", 4, None, "no")]
    second = [(4, "f2", 2, "student", None), (5, "f2", 3, "student", "no"), (5, "f2", 3, "student", "no")]
    out = os.path.join(scratch, "out")

    def run():
        stream = table_stream(spark, inbox, "calls", CALLS, arriving="calls_*.parquet")
        return run_ingest(stream, out + "/calls", out + "/quarantine", out + "/checkpoint")

    _drop(spark, inbox, "calls_1", first, CALLS)
    assert sorted(r["call_id"] for r in run().collect()) == [1, 3]
    _drop(spark, inbox, "calls_2", second, CALLS)
    assert sorted(r["call_id"] for r in run().collect()) == [1, 3, 5, 5]
    assert sorted(r["call_id"] for r in run().collect()) == [1, 3, 5, 5]
    quarantine = spark.read.parquet(out + "/quarantine").select("call_id").collect()
    assert sorted(r["call_id"] for r in quarantine) == [2, 2, 4]


def test_dictionary_codes_never_change_across_restarts(spark, scratch):
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    first = [(1, "a", 2, "x", "no"), (2, "a", 3, None, "yes")]
    second = [(3, "b", 2, "y", "no"), (4, "b", 3, "x", "maybe"), (5, "b", 4, None, "yes")]
    out = os.path.join(scratch, "dict")

    def run():
        stream = table_stream(spark, inbox, "calls", CALLS, 1, "calls_*.parquet")
        return run_dictionary(stream, ["job", "y"], ["source_file", "line_no"], out + "/d", out + "/checkpoint")

    _drop(spark, inbox, "calls_1", first, CALLS)
    after_first = {(r["column_name"], r["value"]): r["code"] for r in run().collect()}
    _drop(spark, inbox, "calls_2", second, CALLS)
    after_second = {(r["column_name"], r["value"]): r["code"] for r in run().collect()}
    assert all(after_second[k] == v for k, v in after_first.items())
    batch = spark.createDataFrame(first + second, CALLS)
    expected = {(r["column_name"], r["value"]): r["code"] for r in category_dictionary(batch, ["job", "y"], ["source_file", "line_no"]).collect()}
    assert after_second == expected


def test_running_counts_resume_without_double_counting(spark, scratch):
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    out = os.path.join(scratch, "counts")

    def run():
        counts = table_stream(spark, inbox, "scores", SCORES, arriving="scores_*.parquet").groupBy("run_id", "true_label").agg(F.count("*").alias("rows"))
        return {(r["run_id"], r["true_label"]): r["rows"] for r in run_update_aggregate(counts, ["run_id", "true_label"], out + "/c", out + "/checkpoint").collect()}

    _drop(spark, inbox, "scores_1", [(1, 1.0, 1), (1, 0.0, 0), (2, 0.0, 0)], SCORES)
    assert run() == {(1, 1): 1, (1, 0): 1, (2, 0): 1}
    _drop(spark, inbox, "scores_2", [(1, 1.0, 1), (1, 1.0, 1)], SCORES)
    assert run() == {(1, 1): 3, (1, 0): 1, (2, 0): 1}
    assert run() == {(1, 1): 3, (1, 0): 1, (2, 0): 1}


def test_streaming_scores_are_written_once(spark, scratch):
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    out = os.path.join(scratch, "scores")
    schema = "row_key bigint, x double, y double"
    fit = LogisticFit(("x",), 0.0, (1.0,))

    def run():
        stream = table_stream(spark, inbox, "rows", schema, arriving="rows_*.parquet")
        return run_scoring(stream, fit, ["row_key"], "y", out + "/s", out + "/checkpoint")

    _drop(spark, inbox, "rows_1", [(1, 0.5, 1.0), (1, 0.5, 1.0)], schema)
    assert run().count() == 2
    _drop(spark, inbox, "rows_2", [(2, -1.0, 0.0)], schema)
    assert run().count() == 3
    assert run().count() == 3


def test_stream_reads_a_folder_of_part_files(spark, sf0001, scratch):
    scores = spark.read.parquet(f"{sf0001}/model_scores.parquet")
    scores.repartition(3).write.parquet(scratch + "/model_scores.parquet")
    assert streams.stream_class_counts(spark, scratch).agg({"rows": "sum"}).first()[0] == scores.count()
