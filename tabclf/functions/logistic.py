"""Scoring expressions for a logistic model whose coefficients are known.

The margin is summed in feature order and the intercept added last, the same order Spark ML
uses, so a model scored here and by ``LogisticRegressionModel.transform`` agrees to the bit
in practice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_column(value: Column | float) -> Column:
    return value if isinstance(value, Column) else F.lit(float(value))


def margin(intercept: Column | float, coefficients: Sequence[Column | float], features: Sequence[Column]) -> Column:
    """``sum_j beta_j * x_j + b``; literal zero coefficients are skipped."""
    if len(coefficients) != len(features):
        raise ValueError("one coefficient per feature is needed")
    total: Column = F.lit(0.0)
    for beta, x in zip(coefficients, features):
        if not isinstance(beta, Column) and float(beta) == 0.0:
            continue
        total = total + _as_column(beta) * x.cast("double")
    return total + _as_column(intercept)


def sigmoid(z: Column) -> Column:
    """P(class 1) = 1 / (1 + e^-z)."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def probability_pair(p: Column) -> Column:
    """``[P(class 0), P(class 1)]`` as array<double>."""
    return F.array(F.lit(1.0) - p, p)


def hard_prediction(p: Column, threshold: float = 0.5) -> Column:
    """1.0 when p exceeds the threshold, else 0.0; exactly the threshold predicts 0."""
    return F.when(p > F.lit(float(threshold)), F.lit(1.0)).otherwise(F.lit(0.0))
