"""Every job whose result SQL can state exactly, compared with its reference statement."""

from __future__ import annotations

import pytest

from tabclf.jobs import prepared, quality, raw, scores, streams
from tests.compare import assert_same

CASES = [
    ("roc_auc_by_run", scores.roc_auc_by_run, scores.ROC_AUC_BY_RUN_SQL),
    ("best_cutoff_by_run", scores.best_cutoff_by_run, scores.BEST_CUTOFF_BY_RUN_SQL),
    ("class_counts_by_run", scores.class_counts_by_run, scores.CLASS_COUNTS_BY_RUN_SQL),
    ("confusion_by_run", scores.confusion_by_run, scores.CONFUSION_BY_RUN_SQL),
    ("classification_metrics_by_run", scores.classification_metrics_by_run, scores.CLASSIFICATION_METRICS_BY_RUN_SQL),
    ("metrics_report_by_run", scores.metrics_report_by_run, scores.METRICS_REPORT_BY_RUN_SQL),
    ("label_projection", prepared.label_projection, prepared.LABEL_PROJECTION_SQL),
    ("rename_columns", prepared.rename_holdout_label, prepared.RENAME_HOLDOUT_LABEL_SQL),
    ("move_columns_last", raw.move_label_and_key_last, raw.MOVE_LABEL_AND_KEY_LAST_SQL),
    ("filtered_count", prepared.holdout_filtered_counts, prepared.HOLDOUT_FILTERED_COUNTS_SQL),
    ("assemble_features", prepared.assemble_features, prepared.ASSEMBLE_FEATURES_SQL),
    ("class_weights", prepared.class_weights, prepared.CLASS_WEIGHTS_SQL),
    ("train_test_split", prepared.train_test_split, prepared.TRAIN_TEST_SPLIT_SQL),
    ("kfold_assignment", prepared.kfold_assignment, prepared.KFOLD_ASSIGNMENT_SQL),
    ("split_class_balance", prepared.split_class_balance_job, prepared.SPLIT_CLASS_BALANCE_SQL),
    ("holdout_class_counts", prepared.holdout_class_counts, prepared.HOLDOUT_CLASS_COUNTS_SQL),
    ("score_fixed_model", prepared.score_fixed_model, prepared.SCORE_FIXED_MODEL_SQL),
    ("holdout_report_fixed_model", prepared.holdout_report_fixed_model, prepared.HOLDOUT_REPORT_FIXED_MODEL_SQL),
    ("write_csv_folder", prepared.write_features_csv, prepared.WRITE_CSV_FOLDER_SQL),
    ("document_quality_features", quality.document_quality_features, quality.DOCUMENT_QUALITY_FEATURES_SQL),
    ("document_quality_split", quality.document_quality_split, quality.DOCUMENT_QUALITY_SPLIT_SQL),
    ("category_dictionary", raw.category_dictionary_job, raw.CATEGORY_DICTIONARY_SQL),
    ("ordinal_encode", raw.ordinal_encode, raw.ORDINAL_ENCODE_SQL),
    ("binary_encode", raw.binary_encode_job, raw.BINARY_ENCODE_SQL),
    ("column_ranges", raw.column_ranges_job, raw.COLUMN_RANGES_SQL),
    ("minmax_scale", raw.minmax_scale_job, raw.MINMAX_SCALE_SQL),
    ("quarantine_bad_labels", raw.quarantine_bad_labels, raw.QUARANTINE_BAD_LABELS_SQL),
    ("ordinal_recipe_file", raw.ordinal_recipe_file, raw.ORDINAL_RECIPE_FILE_SQL),
    ("ordinal_recipe_fit_on_train", raw.ordinal_recipe_fit_on_train, raw.ORDINAL_RECIPE_FIT_ON_TRAIN_SQL),
    ("one_hot_layout", raw.one_hot_layout, raw.ONE_HOT_LAYOUT_SQL),
    ("stream_category_dictionary", streams.stream_category_dictionary, raw.CATEGORY_DICTIONARY_SQL),
    ("stream_column_ranges", streams.stream_column_ranges, raw.COLUMN_RANGES_SQL),
    ("stream_class_counts", streams.stream_class_counts, scores.CLASS_COUNTS_BY_RUN_SQL),
    ("stream_confusion_by_run", streams.stream_confusion_by_run, scores.CONFUSION_BY_RUN_SQL),
    ("stream_score_fixed_model", streams.stream_score_fixed_model, prepared.SCORE_FIXED_MODEL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


ODD_CASES = [c for c in CASES if not c[0].startswith("stream_")]


@pytest.mark.parametrize("name,job,sql", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name, job, sql):
    """The same comparisons over the copy of the tables with nulls, repeated rows and keys."""
    data_dir = f"{data_root}/odd"
    assert_same(job(spark, data_dir), data_dir, sql)


def test_one_hot_long_matches_reference_sql(spark, sf0001):
    assert_same(raw.one_hot_recipe_long(spark, sf0001), sf0001, raw.ONE_HOT_RECIPE_LONG_SQL)


def test_stream_ingest_keeps_every_good_row(spark, sf001):
    sql = "SELECT * FROM campaign_calls WHERE y IN ('yes', 'no')"
    assert_same(streams.stream_ingest_calls(spark, sf001), sf001, sql)
