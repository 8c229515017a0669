"""Giving back the disk of finished steps in jobs of many steps."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def releasing_shuffles(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``job(docs, ...)`` with every step's shuffle files deleted as soon as the step is written.

    Spark otherwise keeps them until the driver happens to collect garbage, so a job that writes
    dozens of checkpoints holds the shuffles of all of them. Other queries of the session that run at
    the same time give correct results too; at worst they shuffle something again.
    """

    @wraps(job)
    def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
        conf = docs.sparkSession.conf
        before = conf.get(CLEAN_UP, "false")
        conf.set(CLEAN_UP, "true")
        try:
            return job(docs, *args, **kwargs)
        finally:
            conf.set(CLEAN_UP, before)

    return run
