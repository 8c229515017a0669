"""Preparation recipes on small hand-built export rows (made up for the tests)."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tabclf.jobs.raw import one_hot_recipe_file, profiled_one_hot_file
from tabclf.operators.encoding import apply_codes, binary_encode, category_dictionary
from tabclf.storage import job_dir

COLUMNS = ["age", "job", "balance", "loan", "day", "previous", "y"]
ROWS = [
    (1, 40, "technician", -100, "no", 5, 0, "no"),
    (2, 20, "admin.", 0, "yes", 10, 0, "no"),
    (3, 60, "admin.", 900, "no", 2, 0, "yes"),
    (4, 30, "blue-collar", 400, "no", 5, 0, "no"),
    (5, 50, "admin.", 150, "unknown", 10, 0, "yes"),
]
SCHEMA = "row_id int, age int, job string, balance int, loan string, day int, previous int, y string"


@pytest.fixture()
def raw(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def _written(folder) -> list[list[str]]:
    """The rows of a headed folder, after checking that all its files have the same header."""
    headers, rows = [], []
    for file in sorted(Path(folder).glob("part-*")):
        with file.open(newline="", encoding="utf-8") as lines:
            header, *rest = list(csv.reader(lines)) or [None]
        if header:
            headers.append(header)
        rows += rest
    assert headers and all(h == headers[0] for h in headers)
    return [headers[0], *rows]


def _many_levels(spark):
    """3,000 call records of 300 jobs, in one partition."""
    texts = {c: F.lit("no") for c in ("marital", "education", "default", "housing", "loan", "contact", "month", "poutcome", "y", "source_file")}
    numbers = {c: F.col("id").cast("int") for c in ("age", "balance", "duration", "campaign", "pdays", "previous")}
    job = F.concat(F.lit("job "), F.col("id") % 300)
    ids = {"call_id": F.col("id"), "client_id": F.col("id"), "line_no": F.col("id"), "logged_at": F.current_timestamp()}
    return spark.range(0, 3000, 1, 1).withColumns({**ids, **texts, **numbers, "job": job, "day": F.lit(1)}).drop("id")


def test_profiled_one_hot_file_takes_little_room(spark, tmp_path):
    profile = profiled_one_hot_file(_many_levels(spark), str(tmp_path / "file")).collect()
    size = sum(file.stat().st_size for file in (tmp_path / "file").glob("part-*"))
    assert 0 < size < 3000 * len(profile) / 5
    jobs = [(r["filled"], r["total"]) for r in profile if r["name"].startswith("job_")]
    assert jobs == [(3000, 10.0)] * 300


def test_one_hot_file_of_a_small_table_is_read_by_every_core(spark, tmp_path):
    _many_levels(spark).write.parquet(str(tmp_path / "campaign_calls.parquet"))
    one_hot_recipe_file(spark, str(tmp_path))
    folder = job_dir(spark, "one_hot_recipe_file", str(tmp_path)) + "/csv"
    assert len(spark.read.text(folder).inputFiles()) == spark.sparkContext.defaultParallelism


def test_first_row_with_yes_codes_yes_as_zero(spark):
    df = spark.createDataFrame([(1, "yes"), (2, "no"), (3, "yes")], "row_id int, y string")
    codes = {r["value"]: r["code"] for r in category_dictionary(df, ["y"], ["row_id"]).collect()}
    assert codes == {"yes": 0, "no": 1}


def test_null_is_a_level_and_unseen_values_give_null(spark):
    fit_rows = spark.createDataFrame([(1, None), (2, "a"), (3, None)], "row_id int, c string")
    dictionary = category_dictionary(fit_rows, ["c"], ["row_id"])
    assert {(r["value"], r["code"]) for r in dictionary.collect()} == {(None, 0), ("a", 1)}
    new_rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "row_id int, c string")
    got = {r["row_id"]: r["c"] for r in apply_codes(new_rows, dictionary, ["c"]).collect()}
    assert got == {1: 1, 2: None, 3: 0}


def test_codes_compare_text_exactly(spark):
    # Made-up levels differing only in case, spaces and Unicode form.
    values = ["retrait\u00e9", "retraite\u0301", "Retrait\u00e9", " retrait\u00e9", "retrait\u00e9"]
    df = spark.createDataFrame(list(enumerate(values)), "row_id int, c string")
    codes = {r["value"]: r["code"] for r in category_dictionary(df, ["c"], ["row_id"]).collect()}
    assert len(codes) == 4 and codes["retraité"] == 0


@pytest.mark.parametrize("parts", [1, 2, 7])
def test_codes_do_not_depend_on_partitioning(spark, parts):
    rows = [(i, f"v{(i * 7919) % 53}") for i in range(2000)]
    df = spark.createDataFrame(rows, "row_id int, c string").repartition(parts)
    codes = {r["value"]: r["code"] for r in category_dictionary(df, ["c"], ["row_id"]).collect()}
    expected, seen = {}, 0
    for _, v in rows:
        if v not in expected:
            expected[v] = seen
            seen += 1
    assert codes == expected


def test_flags_map_exact_text_only(spark):
    df = spark.createDataFrame([("yes",), ("no",), ("Yes",), (" no",), ("",), (None,), ("1",)], "f string")
    assert [r["f"] for r in binary_encode(df, ["f"]).collect()] == [1, 0, None, None, None, None, None]
