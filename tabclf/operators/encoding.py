"""Category encodings: first-appearance codes, yes/no flags and one-hot indicators.

First-appearance codes depend on row order, which a Spark table does not have, so the caller
names the ordering columns (for export files, ``(source_file, line_no)``). Only the distinct
values are ranked, never the full table, and the ranking is block-wise (see ``running``), so a
column with a long tail of levels is not ranked inside one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclf.operators.running import running_totals

# Largest number of dictionary entries of one column that is shipped to every task.
BROADCAST_LEVELS = 200_000


def category_dictionary(df: DataFrame, columns: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """``(column_name, value, code)``: each column's distinct values numbered 0..n-1 by first appearance.

    Null is a value with its own code. Values are compared as text, exactly.

    The first position of each value is found in two steps. A minimum over a struct would
    make Spark sort every unpivoted row; instead the last ordering column (a number, such as
    the line) is minimised per (column, value, leading ordering columns) with a hash
    aggregate, and only that much smaller table is reduced to one position per value.
    """
    firsts = first_positions(df, columns, order_cols).withColumn("_one", F.lit(1))
    ranked = running_totals(firsts, ["column_name"], ["_first"], ["_one"])
    return ranked.select("column_name", "value", F.col("_one_before").cast("int").alias("code"))


def first_positions(df: DataFrame, columns: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """``(column_name, value, _first)``: each value's earliest position, a struct of ``order_cols``."""
    order_cols = list(order_cols)
    lead, last = order_cols[:-1], order_cols[-1]
    wide = df.select(*[F.col(f"`{c}`") for c in order_cols], *[F.col(f"`{c}`").cast("string").alias(f"_v_{c}") for c in columns])
    long = wide.unpivot(order_cols, [f"_v_{c}" for c in columns], "column_name", "value").withColumn(
        "column_name", F.substring("column_name", 4, 1 << 20)
    )
    earliest = long.groupBy("column_name", "value", *lead).agg(F.min(F.col(f"`{last}`")).alias("_last"))
    position = F.struct(*[F.col(f"`{c}`").alias(c) for c in lead], F.col("_last").alias(last))
    return earliest.groupBy("column_name", "value").agg(F.min(position).alias("_first"))


def _level_counts(dictionary: DataFrame) -> dict[str, int]:
    return {r["column_name"]: r["n"] for r in dictionary.groupBy("column_name").agg(F.count("*").alias("n")).collect()}


def apply_codes(
    df: DataFrame,
    dictionary: DataFrame,
    columns: Sequence[str],
    broadcast_levels: int = BROADCAST_LEVELS,
) -> DataFrame:
    """Replace each column by its code; a value missing from the dictionary gives null.

    Each column's lookup is joined null-safely on the value text. A lookup of at most
    ``broadcast_levels`` entries (counted first) is broadcast; a larger one is joined by shuffle.
    """
    # Ranking the levels is costly, and the lookup of every column reads them.
    dictionary = dictionary.checkpoint()
    counts = _level_counts(dictionary)
    out = df
    for c in columns:
        lookup = dictionary.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_code_{c}")
        )
        if counts.get(c, 0) <= broadcast_levels:
            lookup = F.broadcast(lookup)
        out = out.join(lookup, out[f"`{c}`"].cast("string").eqNullSafe(lookup[f"_v_{c}"]), "left")
    replaced = []
    for name in df.columns:
        if name in columns:
            replaced.append(F.col(f"_code_{name}").alias(name))
        else:
            replaced.append(F.col(f"`{name}`"))
    return out.select(*replaced)


def binary_encode(df: DataFrame, columns: Sequence[str], mapping: Mapping[str, int] | None = None) -> DataFrame:
    """Map exact text values to integers (default ``no`` -> 0, ``yes`` -> 1); anything else is null."""
    mapping = mapping or {"no": 0, "yes": 1}
    exprs = {}
    for c in columns:
        expr = None
        for text, code in mapping.items():
            cond = F.col(f"`{c}`") == F.lit(text)
            expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
        exprs[c] = expr.cast("int")
    return df.withColumns(exprs)


def one_hot_levels(df: DataFrame, columns: Sequence[str], first_position: int = 0) -> DataFrame:
    """The indicator columns of a one-hot encoding, in output order.

    One row per distinct non-null value of each column: ``position`` (counting from
    ``first_position``), ``name``, ``source_column``, ``level`` (the value as text), ``group``
    (the column's index in ``columns``) and ``index`` (the level's rank inside its column).
    Columns come in the order given; levels within a column sort ascending in the column's own
    type, so numbers sort numerically and text by code point.
    """
    dtypes = dict(df.dtypes)
    entries = []
    for i, c in enumerate(columns):
        col = F.col(f"`{c}`")
        numeric = dtypes[c] not in ("string",)
        entries.append(
            F.when(
                col.isNotNull(),
                F.struct(
                    F.lit(i).alias("group"),
                    (col.cast("double") if numeric else F.lit(None).cast("double")).alias("num"),
                    (F.lit(None).cast("string") if numeric else col.cast("string")).alias("txt"),
                    col.cast("string").alias("level"),
                ),
            )
        )
    values = df.select(F.explode(F.array(*entries)).alias("e")).where(F.col("e").isNotNull()).select("e.*")
    distinct = values.distinct().withColumn("_one", F.lit(1)).withColumn("_all", F.lit(0))
    ordered = running_totals(distinct, ["_all"], ["group", "num", "txt"], ["_one"])
    # A level's index inside its column is its overall rank minus the rank of the column's
    # first level (one row per column).
    starts = ordered.groupBy("group").agg(F.min("_one_before").alias("_start"))
    names = F.element_at(F.array(*[F.lit(c) for c in columns]), F.col("group") + 1)
    return ordered.join(F.broadcast(starts), "group").select(
        (F.col("_one_before") + F.lit(first_position)).cast("int").alias("position"),
        F.concat(names, F.lit("_"), F.translate(F.col("level"), ".", "")).alias("name"),
        names.alias("source_column"),
        "level",
        "group",
        (F.col("_one_before") - F.col("_start")).cast("int").alias("index"),
    )


def check_unique_names(names: DataFrame, name_col: str = "name") -> None:
    """Fail when two generated columns share a name (for example levels 'a.' and 'a')."""
    clashes = names.groupBy(name_col).count().where(F.col("count") > 1).limit(5).collect()
    if clashes:
        listed = ", ".join(repr(r[name_col]) for r in clashes)
        raise ValueError(f"one-hot column names collide: {listed}")
