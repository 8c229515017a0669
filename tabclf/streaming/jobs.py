"""Streaming queries. Each ``run_*`` function starts a query on a streaming DataFrame, runs it
until the available input is processed, and returns the final table its sink holds.

Run them again with the same folders and they resume from their checkpoints: input already
processed is not read again and nothing is counted twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabclf.operators.encoding import first_positions
from tabclf.operators.quarantine import exact_label_ok
from tabclf.operators.running import running_totals
from tabclf.plans.logistic import LogisticFit, score
from tabclf.streaming.sinks import latest_rows, read_batches, write_batch


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def run_ingest(stream: DataFrame, calls_root: str, quarantine_root: str, checkpoint: str, label_col: str = "y") -> DataFrame:
    """Good-label rows go to the calls table, all others (null included) to quarantine.

    Each micro batch is read once, cached for its two writes, and written to per-batch
    folders, so a replayed batch overwrites its own earlier attempt.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            ok = exact_label_ok(F.col(label_col))
            write_batch(batch.where(ok), calls_root, batch_id)
            write_batch(batch.where(~ok), quarantine_root, batch_id)
        finally:
            batch.unpersist()

    query = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _finish(query)
    spark = stream.sparkSession
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stream.schema.fields)
    return read_batches(spark, calls_root, schema).drop("batch")


DICTIONARY_SCHEMA = "column_name string, value string, code int"


def run_dictionary(
    stream: DataFrame, columns: Sequence[str], order_cols: Sequence[str], root: str, checkpoint: str
) -> DataFrame:
    """Keep first-appearance codes as records arrive; a code once given never changes.

    Per micro batch: the batch's distinct values and their first positions are compared with
    the dictionary written by earlier batches; unseen values get the next free codes of their
    column, in order of first appearance within the batch, and are written as the batch's
    entries. Input is expected to arrive in file order.
    """
    columns = list(columns)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = read_batches(spark, root, DICTIONARY_SCHEMA, before=batch_id).select("column_name", "value", "code")
        firsts = first_positions(batch, columns, order_cols)
        fresh = firsts.join(
            known, (firsts["column_name"] == known["column_name"]) & firsts["value"].eqNullSafe(known["value"]), "left_anti"
        ).withColumn("_one", F.lit(1))
        used = {r["column_name"]: int(r["n"]) for r in known.groupBy("column_name").agg(F.count("*").alias("n")).collect()}
        start = F.element_at(
            F.create_map(*[x for c in columns for x in (F.lit(c), F.lit(used.get(c, 0)))]), F.col("column_name")
        )
        ranked = running_totals(fresh, ["column_name"], ["_first"], ["_one"])
        entries = ranked.select("column_name", "value", (start + F.col("_one_before")).cast("int").alias("code"))
        write_batch(entries, root, batch_id)

    query = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _finish(query)
    return read_batches(stream.sparkSession, root, DICTIONARY_SCHEMA).select("column_name", "value", "code")


def run_update_aggregate(aggregated: DataFrame, key_cols: Sequence[str], root: str, checkpoint: str) -> DataFrame:
    """Run a streaming aggregate in update mode; the state lives in the checkpoint, each batch
    writes the keys it changed, and the final table holds each key's latest row."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, root, batch_id)

    query = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _finish(query)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aggregated.schema.fields)
    return latest_rows(aggregated.sparkSession, root, schema, key_cols)


def running_ranges(stream: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Streaming minimum and maximum of each numeric column: ``(column_name, min_value, max_value)``."""
    long = stream.select(*[F.col(f"`{c}`").cast("double").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "v"
    )
    return long.groupBy("column_name").agg(F.min("v").alias("min_value"), F.max("v").alias("max_value"))


def run_scoring(stream: DataFrame, fit: LogisticFit, keep: Sequence[str], label_col: str, root: str, checkpoint: str) -> DataFrame:
    """Score rows as they arrive into an append-only Parquet file sink (exactly once)."""
    scored = score(stream, fit, keep, label_col)
    query = (
        scored.writeStream.format("parquet")
        .option("path", root)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _finish(query)
    return stream.sparkSession.read.parquet(root)
