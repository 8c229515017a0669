"""Running totals within groups, computed block-wise.

Many operators need, for every row, a sum over the rows of its group that sort before it:
first-appearance codes (how many distinct values appeared earlier), exact ROC AUC (how many
negatives scored lower), line numbers (how many records came earlier in the file). A window
``partitionBy(group).orderBy(...)`` would sort each group inside a single task, and one group
may hold a large share of all rows.

Instead the rows are cut into blocks that are contiguous in ``(group, order)``. Each block
computes running totals locally (its window partition is at most one block), a small table of
per-block totals gives each block its offset inside its group, and the offsets are joined
back. The offset table has at most one row per (group, block) pair.

Blocks come either from the caller (``block_cols``, for input that already arrives in
contiguous pieces, such as the splits of a file) or from range partitioning, which samples the
keys so that a hot group is spread over many blocks. Range bounds are sampled from the input,
and the two consumers of the blocks (local totals and block totals) must agree on them, so the
block assignment is written once with a reliable ``checkpoint()`` to ``spark.checkpoint.dir``
and both read it back; a lost executor then cannot change any row's block either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _block_count(df: DataFrame, num_blocks: int | None) -> int:
    if num_blocks is not None:
        return max(1, int(num_blocks))
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
    num_blocks: int | None = None,
    block_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``<c>_before``: the sum of ``c`` over earlier rows of the same group.

    ``order_cols`` must order the rows of a group without ties (rows with equal order keys
    would see each other in an arbitrary order), and ``group_cols`` must not be null.
    Nulls in ``sum_cols`` count as zero.
    """
    group_cols = list(group_cols)
    order_cols = list(order_cols)
    if block_cols is not None:
        # Caller-defined blocks: a deterministic function of each row, ordered like the rows.
        ranged = df.withColumn("_block", F.struct(*[F.col(c) for c in block_cols]))
    else:
        keys = [F.col(c) for c in group_cols + order_cols]
        blocks = _block_count(df, num_blocks)
        ranged = df.repartitionByRange(blocks, *keys).withColumn("_block", F.spark_partition_id())
        ranged = ranged.checkpoint(eager=True)

    inside = Window.partitionBy(*group_cols, "_block").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = ranged.select(
        "*",
        *[F.coalesce(F.sum(F.col(c)).over(inside), F.lit(0)).alias(f"_{c}_local") for c in sum_cols],
    )

    totals = ranged.groupBy(*group_cols, "_block").agg(
        *[F.coalesce(F.sum(F.col(c)), F.lit(0)).alias(f"_{c}_total") for c in sum_cols]
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols,
        "_block",
        *[F.coalesce(F.sum(F.col(f"_{c}_total")).over(earlier), F.lit(0)).alias(f"_{c}_offset") for c in sum_cols],
    )
    joined = local.join(offsets, on=group_cols + ["_block"], how="inner")
    out_cols = [F.col(f"`{c}`") for c in df.columns] + [
        (F.col(f"_{c}_local") + F.col(f"_{c}_offset")).alias(f"{c}_before") for c in sum_cols
    ]
    return joined.select(*out_cols)
