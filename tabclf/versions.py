"""Tables and models replaced without a gap.

Every write goes to a new folder beside the earlier versions. Only when it is complete is its name
added to a small table of published versions, and Spark's commit of that one row is the switch: readers
find the earlier version until then, and a job stopped while writing leaves it current. Earlier versions
are kept, so readers that have begun can finish.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def publish(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Let ``write(folder)`` fill a new version of ``root`` and make it the current one; returns its folder."""
    folder = f"{root}/versions/{uuid.uuid4().hex}"
    write(folder)
    name = folder.rpartition("/")[2]
    row = spark.createDataFrame([(time.time_ns(), name)], "published bigint, version string")
    row.coalesce(1).write.mode("append").parquet(f"{root}/published")
    return folder


def current(spark: SparkSession, root: str) -> str:
    """The folder of the version of ``root`` published last."""
    try:
        found = spark.read.schema("published bigint, version string").parquet(f"{root}/published")
        last = found.orderBy(F.desc("published"), "version").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    if last is None:
        raise FileNotFoundError(f"nothing has been published under {root}")
    return f"{root}/versions/{last['version']}"
