"""Delimited files: line numbers across file splits, exact text, replacing output, inference."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tabclf.jobs import raw

SCHEMA = "n int, word string"


def test_prepared_file_is_read_by_many_tasks(spark, sf0001, monkeypatch):
    monkeypatch.setattr(raw, "ROWS_PER_FILE", 100)
    rows = raw.ordinal_recipe_file(spark, sf0001)
    sizes = [r["count"] for r in rows.groupBy(F.input_file_name()).count().collect()]
    assert max(sizes) == 100 and sum(sizes) == raw.calls(spark, sf0001).count()
