"""Keyed, seeded hashing for reproducible splits and folds.

A row's draw is ``h = first 8 hex digits of md5(salt || key as decimal text)``, read as an
unsigned 32-bit integer. The draw depends only on the key, so the assignment does not change
with partitioning, row order or engine, and rows that share a key stay together. Splits and
folds use different salts (``split:<seed>:`` and ``fold:<seed>:``); with a single salt the
training rows would only hold draws below the training fraction and the upper folds would be
empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296


def split_salt(seed: int = 42) -> str:
    return f"split:{seed}:"


def fold_salt(seed: int = 42) -> str:
    return f"fold:{seed}:"


def key_hash(key: Column, salt: str) -> Column:
    """The 32-bit draw of ``key`` under ``salt`` as a bigint in [0, 2^32).

    A null key fails the job: a row without a key cannot be assigned reproducibly.
    """
    text = key.cast("string")
    digest = F.md5(F.concat(F.lit(salt), text))
    draw = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return F.when(key.isNull(), F.raise_error(F.lit("split key is null"))).otherwise(draw)


def unit_draw(key: Column, salt: str) -> Column:
    """The draw scaled to [0, 1)."""
    return key_hash(key, salt) / F.lit(float(TWO_POW_32))


def split_label(key: Column, train_fraction: float = 0.7, seed: int = 42) -> Column:
    """'train' when the split draw is below ``train_fraction``, else 'holdout'."""
    return F.when(unit_draw(key, split_salt(seed)) < F.lit(float(train_fraction)), F.lit("train")).otherwise(
        F.lit("holdout")
    )


def is_training(key: Column, train_fraction: float = 0.7, seed: int = 42) -> Column:
    return unit_draw(key, split_salt(seed)) < F.lit(float(train_fraction))


def fold_number(key: Column, num_folds: int, seed: int = 42) -> Column:
    """``floor(h * k / 2^32)`` with the fold salt: an int in [0, k)."""
    if num_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    h = key_hash(key, fold_salt(seed))
    return F.floor((h * F.lit(num_folds)) / F.lit(float(TWO_POW_32))).cast("int")
