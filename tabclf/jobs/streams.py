"""Streaming jobs over the project tables.

Each job reads its table as a file stream (declared schema), runs to the end of the
available input, and returns the final content of its sink. Output and checkpoints live
under ``spark.checkpoint.dir`` in a folder derived from the job and its input, so running a
job again resumes it: nothing already processed is read or counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclf.jobs.prepared import FIXED_MODEL
from tabclf.sources.schemas import CALLS_SCHEMA, FEATURES_SCHEMA, NUMERIC_COLUMNS, SCORES_SCHEMA, TEXT_COLUMNS
from tabclf.storage import job_dir
from tabclf.streaming.jobs import run_dictionary, run_ingest, run_scoring, run_update_aggregate, running_ranges

FILE_ORDER = ("source_file", "line_no")


def table_stream(
    spark: SparkSession, data_dir: str, name: str, schema: str, files_per_batch: int = 1000, arriving: str | None = None
) -> DataFrame:
    """The table ``<name>.parquet`` under ``data_dir``, a file or a folder of part files, as a stream.

    ``arriving`` is a pattern such as ``calls-*.parquet`` for tables whose files arrive beside each other.
    A micro batch takes at most ``files_per_batch`` new files, so a large backlog is worked
    through in several batches rather than one.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{data_dir.rstrip('/')}/{arriving or name + '[.]parquet'}")


def stream_ingest_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving call records split into the calls table and quarantine by their label."""
    root = job_dir(spark, "stream_ingest_calls", data_dir)
    stream = table_stream(spark, data_dir, "campaign_calls", CALLS_SCHEMA)
    return run_ingest(stream, root + "/calls", root + "/quarantine", root + "/checkpoint")


def stream_category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-appearance codes kept as records arrive; a code once given never changes."""
    root = job_dir(spark, "stream_category_dictionary", data_dir)
    stream = table_stream(spark, data_dir, "campaign_calls", CALLS_SCHEMA)
    return run_dictionary(stream, TEXT_COLUMNS, FILE_ORDER, root + "/dictionary", root + "/checkpoint")


def stream_column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running minimum and maximum of each numeric raw column as records arrive."""
    root = job_dir(spark, "stream_column_ranges", data_dir)
    stream = table_stream(spark, data_dir, "campaign_calls", CALLS_SCHEMA)
    ranges = run_update_aggregate(running_ranges(stream, NUMERIC_COLUMNS), ["column_name"], root + "/ranges", root + "/checkpoint")
    # Columns without any record yet are listed too.
    return spark.createDataFrame([(c,) for c in NUMERIC_COLUMNS], "column_name string").join(ranges, "column_name", "left")


def _scores_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, data_dir, "model_scores", SCORES_SCHEMA)


def stream_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run counts of scored rows by actual class, kept as rows arrive."""
    root = job_dir(spark, "stream_class_counts", data_dir)
    counts = _scores_stream(spark, data_dir).groupBy("run_id", "true_label").agg(F.count("*").alias("rows"))
    return run_update_aggregate(counts, ["run_id", "true_label"], root + "/counts", root + "/checkpoint")


def stream_confusion_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's confusion counts, kept as scored rows arrive."""
    root = job_dir(spark, "stream_confusion_by_run", data_dir)
    pred, label = F.col("prediction"), F.col("true_label")
    counts = _scores_stream(spark, data_dir).groupBy("run_id").agg(
        F.count_if((pred == 1.0) & (label == 1)).alias("tp"),
        F.count_if((pred == 1.0) & (label == 0)).alias("fp"),
        F.count_if((pred == 0.0) & (label == 0)).alias("tn"),
        F.count_if((pred == 0.0) & (label == 1)).alias("fn"),
    )
    return run_update_aggregate(counts, ["run_id"], root + "/confusion", root + "/checkpoint")


def stream_score_fixed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows scored by the fixed model as they arrive, appended exactly once."""
    root = job_dir(spark, "stream_score_fixed_model", data_dir)
    stream = table_stream(spark, data_dir, "campaign_features", FEATURES_SCHEMA)
    return run_scoring(stream, FIXED_MODEL, ["row_key"], "y", root + "/scores", root + "/checkpoint")


# Reference SQL (DuckDB): after all input, the calls table holds exactly the good-label rows.
STREAM_INGEST_CALLS_SQL = "SELECT * FROM campaign_calls WHERE y IN ('yes', 'no')"
