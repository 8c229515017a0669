"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _saved(edges: DataFrame) -> DataFrame:
    """Distinct edges, written in no more pieces than the cluster has cores."""
    return edges.distinct().coalesce(edges.sparkSession.sparkContext.defaultParallelism).checkpoint()


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one neighbour ``v``, which has none itself."""
    ends = edges.select(
        F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("up")), F.struct(F.col("v").alias("node"), F.lit(0).alias("up"))))
    ).select("col.*")
    busy = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("least"))
    return busy.where("ups > 1 OR (ups = 1 AND least = 0)").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its least node.

    Each round first points all larger neighbours of a node at its least neighbour, then all smaller
    ones, which halves the depth of long chains. Rounds are written with ``checkpoint()``, and the
    work ends when every node points at its component. Links of a node with itself and null ends are
    ignored.
    """
    edges = _saved(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")))
    while not _settled(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = _saved(smaller.unionByName(least.select("u", F.col("m").alias("v"))))
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
