"""Idempotent sinks and readers for micro-batch output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={int(batch_id)}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro batch to its own folder, replacing what a failed attempt left."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """Every written batch (column ``batch``), optionally only those before ``before``.

    Only a folder that is missing or holds no finished file counts as empty; any other failure to
    read it is raised.
    """
    try:
        df = spark.read.option("basePath", root).parquet(root)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema + ", batch bigint")
    if before is not None:
        df = df.where(F.col("batch") < before)
    return df


def latest_rows(spark: SparkSession, root: str, schema: str, key_cols: Sequence[str]) -> DataFrame:
    """For an update-mode aggregate, each key's row from the last batch that updated it.

    The window is partitioned by key, so it holds at most one row per batch per key.
    """
    df = read_batches(spark, root, schema)
    newest = Window.partitionBy(*key_cols).orderBy(F.col("batch").desc())
    return df.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1).drop("_rank", "batch")
