"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("campaign_calls", "campaign_features", "model_scores", "param_grid", "documents", "labels")


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value, digits: int):
    if value is None:
        return ("~null",)
    if isinstance(value, float):
        if math.isnan(value):
            return ("~nan",)
        return ("f", round(value, digits) + 0.0)
    if isinstance(value, (list, tuple)):
        return ("a", tuple(_norm(v, digits) for v in value))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", value.isoformat())
    if isinstance(value, bool):
        return ("i", int(value))
    if isinstance(value, int):
        return ("i", value)
    return ("s", str(value))


def normalized(rows, digits: int = 9):
    return sorted(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same(spark_df, data_dir: str, sql: str, digits: int = 9) -> None:
    names, expected = duck(data_dir, sql)
    assert [n.lower() for n in spark_df.columns] == [n.lower() for n in names]
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected)
    a, b = normalized(got, digits), normalized(expected, digits)
    mismatches = [(x, y) for x, y in zip(a, b) if x != y]
    assert not mismatches, mismatches[:5]
