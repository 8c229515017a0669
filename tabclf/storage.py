"""Where jobs keep their durable output.

Jobs that write tables (CSV folders, quarantine tables, streaming sinks and checkpoints) put
them under the folder named by ``spark.checkpoint.dir``, which on a cluster is a shared file
system every executor can reach. The folder for one job is derived from the job name and its
input paths, so a rerun of the same job on the same input finds its earlier state: streaming
jobs resume instead of starting over, and batch writes replace their earlier output.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder configured as ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over the given inputs and this version of the library
    (a newer version never resumes state written by an older one)."""
    from tabclf import __version__

    digest = hashlib.sha1("\n".join([__version__, *inputs]).encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/tabclf/{job}/{digest}"


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a block and release it afterwards, also on failure.

    Used for the input of iterative work (solvers make many passes), so the upstream plan,
    which may parse text or join tables, runs once. A lost executor's blocks are recomputed
    from the lineage.
    """
    kept = df.persist(level)
    try:
        yield kept
    finally:
        kept.unpersist()


def settle(small: DataFrame) -> DataFrame:
    """Compute a small result now (a report, a leaderboard: rows bounded by the number of
    metrics or candidates) and return it as a local table, so it stays valid after the
    caches it was computed from are released."""
    return small.sparkSession.createDataFrame(small.collect(), small.schema)
