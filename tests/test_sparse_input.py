"""Jobs on input that lacks something: constant measures, empty folds, tables without rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabclf.jobs import prepared, raw, streams
from tabclf.plans.logistic import LogisticSettings
from tabclf.plans.search import Candidate, fold_auc, holdout_auc
from tabclf.plans.workflow import keyed_frames
from tabclf.sources.schemas import NUMERIC_COLUMNS


def _calls(spark, source, folder, change):
    change(spark.read.parquet(f"{source}/campaign_calls.parquet")).write.parquet(f"{folder}/campaign_calls.parquet")
    spark.read.parquet(f"{source}/param_grid.parquet").where("candidate_id < 1").write.parquet(f"{folder}/param_grid.parquet")
    return folder


def test_constant_measure_does_not_stop_training(spark, sf0001, scratch):
    folder = _calls(spark, sf0001, scratch, lambda df: df.withColumn("pdays", F.lit(-1)))
    assert raw.raw_one_hot_to_report(spark, folder, folds=2).count() == 8


def test_file_names_with_quotes_and_commas_come_back(spark, sf0001, scratch):
    # A made-up file name that holds both the quote and the delimiter of the written file.
    name = 'a "x", b.csv'
    folder = _calls(spark, sf0001, scratch, lambda df: df.limit(50).withColumn("source_file", F.lit(name)))
    rows = raw.ordinal_recipe_file(spark, folder).collect()
    assert len(rows) == 50 and {r["source_file"] for r in rows} == {name}
    assert all(r["line_no"] is not None for r in rows)


def test_stream_ranges_of_no_records_list_every_column(spark, sf0001, scratch):
    folder = _calls(spark, sf0001, scratch, lambda df: df.limit(0))
    rows = streams.stream_column_ranges(spark, folder).collect()
    assert sorted(map(tuple, rows)) == sorted((c, None, None) for c in NUMERIC_COLUMNS)


def test_streams_read_only_their_own_table(spark, sf0001, scratch):
    scores = spark.read.parquet(f"{sf0001}/model_scores.parquet")
    scores.write.parquet(scratch + "/model_scores.parquet")
    scores.write.parquet(scratch + "/model_scores_old.parquet")
    assert streams.stream_class_counts(spark, scratch).agg({"rows": "sum"}).first()[0] == scores.count()


@pytest.fixture()
def frames(spark, sf0001):
    return keyed_frames(prepared.prepared(spark, sf0001), "row_key", "y", 2)


def test_fold_without_rows_has_a_null_auc(frames):
    grid = [Candidate(0, ("age", "duration"), LogisticSettings(0.01, 0.0, 5))]
    found = {r["fold"]: (r["auc"], r["validation_rows"]) for r in fold_auc(frames[0], grid, "y", "fold", 3, one_class_folds=True).collect()}
    assert found[2] == (None, 0) and found[0][0] > 0.5 and set(found) == {0, 1, 2}
    with pytest.raises(ValueError, match="fold 2 holds classes"):
        fold_auc(frames[0], grid, "y", "fold", 3)


def test_holdout_without_rows_lists_every_candidate(frames):
    grid = [Candidate(k, ("age", "duration"), LogisticSettings(0.01, 0.0, k + 1)) for k in range(2)]
    assert sorted(map(tuple, holdout_auc(frames[0], frames[1].limit(0), grid, "y").collect())) == [(0, None), (1, None)]
    assert all(r["auc"] > 0.5 for r in holdout_auc(*frames, grid, "y").collect())
