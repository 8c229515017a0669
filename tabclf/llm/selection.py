"""Dropping documents by id without moving the texts when few are dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ids that may be sent to every executor: a few tens of MB.
BROADCAST_IDS = 500_000


def unused_name(df: DataFrame) -> str:
    """A column name that ``df`` does not have, whatever its columns are called."""
    return "key" + "_" * max(len(c) for c in df.columns)


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not in ``ids``; a null in ``ids`` drops null ids.

    Up to :data:`BROADCAST_IDS` ids are broadcast. More are joined by a shuffle.
    """
    name = unused_name(docs)
    dropped = ids.select(F.col("doc_id").alias(name)).distinct().checkpoint()
    side = F.broadcast(dropped) if dropped.count() <= BROADCAST_IDS else dropped
    return docs.join(side, docs["doc_id"].eqNullSafe(side[name]), "left_anti")
