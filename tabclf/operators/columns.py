"""Projections: label extraction, renames, column moves and filtered counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def checked_binary_label(value: Column) -> Column:
    """``value`` as an int label, failing the job on anything but exactly 0 or 1.

    The value is read through double, so '1.0' and 1.0 pass while 0.9, 2, 'yes' and null fail.
    """
    as_double = value.cast("double")
    return F.when(
        as_double.isNull() | ~as_double.isin(0.0, 1.0),
        F.raise_error(F.concat(F.lit("label must be 0 or 1, found "), F.coalesce(value.cast("string"), F.lit("null")))),
    ).otherwise(as_double.cast("int"))


def with_label(df: DataFrame, label_col: str | None = None, out_col: str = "label") -> DataFrame:
    """Keep every column but the label in order, then append the checked integer label.

    Without ``label_col`` the last column is the label, as in a prepared training file.
    """
    label_col = label_col or df.columns[-1]
    others = [F.col(f"`{c}`") for c in df.columns if c != label_col]
    return df.select(*others, checked_binary_label(F.col(f"`{label_col}`")).alias(out_col))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the columns that exist; names not in the table are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def move_columns_last(df: DataFrame, tail: Sequence[str]) -> DataFrame:
    """Move ``tail`` columns to the end in the given order; absent names are skipped."""
    tail = [c for c in tail if c in df.columns]
    rest = [c for c in df.columns if c not in tail]
    return df.select(*[F.col(f"`{c}`") for c in rest + tail])


def count_where(df: DataFrame, predicates: Mapping[str, str | Column]) -> DataFrame:
    """Count rows matching each predicate (SQL text or Column) in one pass; one row out."""
    exprs = []
    for name, predicate in predicates.items():
        cond = F.expr(predicate) if isinstance(predicate, str) else predicate
        exprs.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(name))
    return df.agg(*exprs)


def with_class_weight(
    df: DataFrame, label_col: str, negative_weight: float = 0.883015, positive_weight: float = 1.1, out_col: str = "weight"
) -> DataFrame:
    """Per-row class weight: ``negative_weight`` for class 0, ``positive_weight`` otherwise."""
    label = F.col(f"`{label_col}`")
    return df.withColumn(out_col, F.when(label == 0, F.lit(negative_weight)).otherwise(F.lit(positive_weight)))
