"""Campaign jobs against plain pandas and Newton steps, and versions that replace each other."""

from __future__ import annotations

import unicodedata
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabclf.jobs import campaign
from tabclf.sources.schemas import FLAG_COLUMNS, MEASURE_COLUMNS, ONE_HOT_COLUMNS, TEXT_COLUMNS
from tabclf.versions import current, publish

FLAGS = [c for c in FLAG_COLUMNS if c != "y"]


@pytest.fixture(scope="module")
def first(sf0001):
    calls = pd.read_parquet(f"{sf0001}/campaign_calls.parquet")
    return calls.sort_values(["source_file", "line_no"]).drop_duplicates("call_id")


def newton(x, y, penalty=0.01):
    """The minimum of the ridge loss on standardised columns; constant ones are left out."""
    spread = x.std(axis=0, ddof=1)
    used = spread > 1e-12
    z = np.column_stack([np.ones(len(x)), x[:, used] / spread[used]])
    beta, ridge = np.zeros(z.shape[1]), np.diag([0.0] + [penalty] * used.sum())
    for _ in range(50):
        p = 1 / (1 + np.exp(-z @ beta))
        beta -= np.linalg.solve((z.T * (p * (1 - p))) @ z / len(y) + ridge, z.T @ (p - y) / len(y) + ridge @ beta)
    full = np.zeros(x.shape[1])
    full[used] = beta[1:] / spread[used]
    return beta[0], full


def design(rows, levels, measures, flags):
    columns = [rows[c].astype(float) for c in measures] + [(rows[c] == "yes").astype(float) for c in flags]
    return np.column_stack(columns + [(rows[c] == v).astype(float) for c, v in levels])


def usable(rows, measures, flags):
    return rows[rows[measures].notna().all(axis=1) & rows[flags].isin(["yes", "no"]).all(axis=1)]


def test_new_calls_are_scored_by_the_saved_model(spark, sf0001, first):
    measures = list(MEASURE_COLUMNS)
    rows = usable(first, measures, FLAGS)
    new = rows["logged_at"].dt.tz_localize(None) >= pd.Timestamp("2026-07-01")
    history = rows[~new & rows["y"].isin(["yes", "no"])]
    levels = [(c, v) for c in ONE_HOT_COLUMNS for v in sorted(history[c].dropna().unique())]
    b, beta = newton(design(history, levels, measures, FLAGS), (history["y"] == "yes").to_numpy(float))
    want = dict(zip(rows["call_id"][new], 1 / (1 + np.exp(-(design(rows[new], levels, measures, FLAGS) @ beta + b)))))
    got = {r["call_id"]: r for r in campaign.score_new_calls(spark, sf0001).collect()}
    assert set(got) == set(want) and len(got) > 100
    for call, p in want.items():
        assert got[call]["probability"] == pytest.approx(p, rel=1e-5, abs=1e-7)
        assert got[call]["prediction"] == float(got[call]["probability"] > 0.5)


def test_clients_are_ranked_by_their_latest_profile(spark, sf0001, first):
    rows = usable(first, ["age", "balance"], list(FLAG_COLUMNS))
    levels = [(c, v) for c in ("job", "marital", "education") for v in sorted(rows[c].dropna().unique())]
    x, y = design(rows, levels, ["age", "balance"], FLAGS), (rows["y"] == "yes").to_numpy(float)
    b, beta = newton(x, y)
    rows = rows.assign(p=1 / (1 + np.exp(-(x @ beta + b))))
    rows = rows[rows["client_id"].notna() & (rows["client_id"] != campaign.PLACEHOLDER_CLIENT)].sort_values(["logged_at", "call_id"])
    want = {int(k): (g["p"].iloc[-1], len(g), int((g["y"] == "yes").sum())) for k, g in rows.groupby("client_id")}
    got = {r["client_id"]: tuple(r)[1:] for r in campaign.next_campaign_list(spark, sf0001).collect()}
    assert set(got) == set(want)
    for client, (p, *counts) in want.items():
        assert got[client][0] == pytest.approx(p, rel=1e-5) and list(got[client][1:]) == counts


def folded(value):
    return "".join(c for c in unicodedata.normalize("NFKC", value).lower() if unicodedata.category(c)[0] in "LN")


def test_clean_table_has_one_spelling_for_each_level(spark, sf0001, first):
    got = campaign.clean_calls_table(spark, sf0001).toPandas().set_index("call_id").sort_index()
    rows = first.set_index("call_id").sort_index()
    assert list(got.index) == list(rows.index)
    assert (got["age"].fillna(-1) == rows["age"].fillna(-1)).all()
    for c in TEXT_COLUMNS:
        seen = Counter(v for v in rows[c] if v is not None)
        best = {}
        for v, n in sorted(seen.items(), key=lambda item: (-item[1], item[0].encode())):
            best.setdefault(folded(v), v)
        assert list(got[c]) == [best[folded(v)] if v is not None and folded(v) else None for v in rows[c]], c


def test_stopped_write_leaves_the_earlier_version(spark, scratch):
    with pytest.raises(FileNotFoundError):
        current(spark, scratch)
    first = publish(spark, scratch, spark.range(3).write.parquet)
    broken = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        publish(spark, scratch, broken.write.parquet)
    assert current(spark, scratch) == first and spark.read.parquet(first).count() == 3
    second = publish(spark, scratch, spark.range(5).write.parquet)
    assert current(spark, scratch) == second and spark.read.parquet(first).count() == 3


def test_scoring_reads_the_deliveries_once(spark, sf0001, monkeypatch):
    met, calls = spark.sparkContext.accumulator(0), campaign.calls(spark, sf0001)

    def counted(batches):
        for batch in batches:
            met.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(campaign, "calls", lambda *_: calls.mapInArrow(counted, calls.schema))
    assert campaign.score_new_calls(spark, sf0001).count() > 100
    assert met.value == calls.count()


def test_client_list_groups_only_what_is_known_before_a_call(spark, sf0001, monkeypatch):
    grouped, first_rows = [], campaign.first_rows
    monkeypatch.setattr(campaign, "first_rows", lambda df, *rest: grouped.extend(df.columns) or first_rows(df, *rest))
    assert campaign.next_campaign_list(spark, sf0001).count() > 100
    assert set(grouped) == {"source_file", "line_no", "call_id", "client_id", "logged_at", *campaign.PROFILE_COLUMNS}


def test_client_list_groups_scores_and_no_profiles(spark, sf0001, monkeypatch):
    grouped, score_saved = [], campaign.score_saved

    def scored(*args):
        rows = score_saved(*args)
        grouped.extend(rows.columns)
        return rows

    monkeypatch.setattr(campaign, "score_saved", scored)
    assert campaign.next_campaign_list(spark, sf0001).count() > 100
    assert set(grouped) == {"client_id", "logged_at", "call_id", "y", "probability", "prediction"}
