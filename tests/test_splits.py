"""Keyed splits and folds: same draws as the SQL statement of the hash, independent of
partitioning, stable for repeated keys, and failing on a null key."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from tabclf.functions.hashing import fold_number, key_hash, split_salt
from tabclf.operators.splits import with_split_and_fold


def test_draw_matches_sql_statement(spark):
    keys = [0, 1, 42, 5600000000001854, 9_223_372_036_854_775_807, -17]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    got = {r["k"]: r["h"] for r in df.select("k", key_hash(F.col("k"), split_salt()).alias("h")).collect()}
    for k in keys:
        sql = f"SELECT ('0x' || substr(md5('split:42:' || ({k})::BIGINT::VARCHAR), 1, 8))::BIGINT"
        assert got[k] == duckdb.sql(sql).fetchall()[0][0]


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_assignment_ignores_partitioning_and_keeps_repeats_together(spark, parts):
    rows = [(k % 300,) for k in range(900)]
    df = spark.createDataFrame(rows, "k bigint").repartition(parts)
    out = with_split_and_fold(df, "k", 5).collect()
    by_key = {}
    for r in out:
        by_key.setdefault(r["k"], set()).add((r["split"], r["fold"]))
    assert all(len(v) == 1 for v in by_key.values())
    assert {f for v in by_key.values() for s, f in v if s == "train"} <= set(range(5))
    assert all(f is None for v in by_key.values() for s, f in v if s == "holdout")


def test_null_key_fails(spark):
    df = spark.createDataFrame([(1,), (None,)], "k bigint")
    with pytest.raises(Exception, match="split key is null"):
        df.select(fold_number(F.col("k"), 5)).collect()
