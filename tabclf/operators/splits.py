"""Keyed train/holdout splits and cross-validation folds.

Both are projections with no sort and no shuffle: every row's assignment is a hash of its key
(see ``tabclf.functions.hashing``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclf.functions.hashing import fold_number, is_training, split_label


def with_split(df: DataFrame, key_col: str, train_fraction: float = 0.7, seed: int = 42, out_col: str = "split") -> DataFrame:
    return df.withColumn(out_col, split_label(F.col(key_col), train_fraction, seed))


def with_split_and_fold(
    df: DataFrame,
    key_col: str,
    num_folds: int,
    train_fraction: float = 0.7,
    seed: int = 42,
) -> DataFrame:
    """Add ``split`` ('train'/'holdout') and ``fold`` (null for holdout rows)."""
    key = F.col(key_col)
    return df.withColumns(
        {
            "split": split_label(key, train_fraction, seed),
            "fold": F.when(is_training(key, train_fraction, seed), fold_number(key, num_folds, seed)),
        }
    )


def training_rows(df: DataFrame, key_col: str, train_fraction: float = 0.7, seed: int = 42) -> DataFrame:
    return df.where(is_training(F.col(key_col), train_fraction, seed))


def holdout_rows(df: DataFrame, key_col: str, train_fraction: float = 0.7, seed: int = 42) -> DataFrame:
    return df.where(~is_training(F.col(key_col), train_fraction, seed))


def split_class_balance(df: DataFrame, label_col: str) -> DataFrame:
    """Rows per (split, fold, label) of a table carrying ``split`` and ``fold``."""
    return df.groupBy("split", "fold", F.col(label_col).alias("label")).agg(F.count("*").alias("rows"))
