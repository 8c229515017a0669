"""Binary logistic regression on Spark ML.

Fitting uses ``pyspark.ml.classification.LogisticRegression`` (distributed L-BFGS, or OWL-QN
with an L1 share), which minimises

    mean log-loss + lambda * (alpha * sum |s_j b_j| + (1 - alpha) / 2 * sum (s_j b_j)^2)

with s_j the feature's standard deviation and the intercept unpenalised. A fitted model is
small (one number per feature), so it is kept as a ``LogisticFit`` on the driver and applied
as a column expression: scoring many models is then one projection rather than one job each.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclf.functions.logistic import hard_prediction, margin, probability_pair, sigmoid
from tabclf.storage import cached


@dataclass(frozen=True)
class LogisticSettings:
    """Penalty strength, L1 share, iteration cap and convergence tolerance of one fit.

    With ``max_gap``, the fit must also come that near to the minimum, as ``optimality_gap`` measures it.
    """

    reg_param: float = 0.0
    elastic_net_param: float = 0.0
    max_iter: int = 100
    tol: float = 1e-6
    max_gap: float | None = None


def converged(reg_param: float, elastic_net_param: float = 0.0) -> LogisticSettings:
    """Settings that run the solver to convergence (for fits whose answer is unique)."""
    return LogisticSettings(reg_param, elastic_net_param, max_iter=1000, tol=1e-12)


@dataclass(frozen=True)
class LogisticFit:
    """A fitted model: intercept and one coefficient per named feature, and the solver's iterations if known."""

    features: tuple[str, ...]
    intercept: float
    coefficients: tuple[float, ...]
    iterations: int | None = field(default=None, compare=False)

    def margin(self) -> Column:
        return margin(self.intercept, self.coefficients, [F.col(f"`{f}`") for f in self.features])

    def probability(self) -> Column:
        return sigmoid(self.margin())

    def terms(self, spark: SparkSession) -> DataFrame:
        """``(term, coefficient)``: 'intercept', then each feature in order."""
        rows = [("intercept", float(self.intercept))] + [(f, float(c)) for f, c in zip(self.features, self.coefficients)]
        return spark.createDataFrame(rows, "term string, coefficient double")


def assemble(df: DataFrame, features: Sequence[str], out_col: str = "features") -> DataFrame:
    """Pack ``features`` into one vector column, in order; a null or NaN feature fails the job."""
    return VectorAssembler(inputCols=list(features), outputCol=out_col, handleInvalid="error").transform(df)


def estimator(
    settings: LogisticSettings, label_col: str = "label", features_col: str = "features", weight_col: str | None = None
) -> LogisticRegression:
    lr = LogisticRegression(
        featuresCol=features_col,
        labelCol=label_col,
        regParam=float(settings.reg_param),
        elasticNetParam=float(settings.elastic_net_param),
        maxIter=int(settings.max_iter),
        tol=float(settings.tol),
        fitIntercept=True,
        standardization=True,
        family="binomial",
    )
    if weight_col is not None:
        lr.setWeightCol(weight_col)
    return lr


def optimality_gap(
    model: LogisticRegressionModel, assembled: DataFrame, settings: LogisticSettings, label_col: str, features_col: str = "features"
) -> float:
    """How far a fit is from the minimum of the penalized loss: 0 there, and only there.

    This is the largest slope left in any direction, per standard deviation of a feature. A coefficient
    of 0 may keep a slope up to its L1 penalty. Takes two aggregates over the rows.
    """
    p = F.get(vector_to_array("probability"), F.lit(1))
    rows = model.transform(assembled).select(F.col(features_col).alias("x"), F.col(label_col).alias("y"), F.abs(p - F.col(label_col)).alias("miss"))
    # Misses are too high for class 0 and too low for class 1, so each class has weights of one sign.
    sums = rows.where("miss > 0").groupBy("y").agg(Summarizer.sum(F.col("x"), F.col("miss")).alias("x"), F.sum("miss").alias("miss")).collect()
    whole = rows.agg(Summarizer.std(F.col("x")).alias("std"), F.count(F.lit(1)).alias("n")).first()
    sign = lambda r: -1 if r["y"] == 1 else 1
    slope = sum((sign(r) * r["x"].toArray() for r in sums), np.zeros(model.numFeatures)) / whole["n"]
    std = whole["std"].toArray()
    varies = std > 0
    scaled = (model.coefficients.toArray() * std)[varies]
    slope = slope[varies] / std[varies] + settings.reg_param * (1 - settings.elastic_net_param) * scaled
    l1 = settings.reg_param * settings.elastic_net_param
    left = np.where(scaled != 0, np.abs(slope + l1 * np.sign(scaled)), np.maximum(np.abs(slope) - l1, 0))
    return float(max([abs(sum(sign(r) * r["miss"] for r in sums)) / whole["n"], *left]))


def fit_assembled(
    assembled: DataFrame,
    features: Sequence[str],
    settings: LogisticSettings,
    label_col: str = "label",
    weight_col: str | None = None,
    features_col: str = "features",
) -> LogisticFit:
    """Fit on a table that already holds the assembled vector column.

    A fit that misses the settings' ``max_gap`` is made again with smaller tolerances, and fails if none
    is enough.
    """
    model = estimator(settings, label_col, features_col, weight_col).fit(assembled)
    if settings.max_gap is not None:
        if weight_col is not None:
            raise ValueError("max_gap is measured for rows of equal weight only")
        tol = settings.tol
        while (gap := optimality_gap(model, assembled, settings, label_col, features_col)) > settings.max_gap:
            tol /= 1000
            if tol < 1e-18:
                raise ValueError(f"{settings} stays {gap} away from its minimum")
            model = estimator(replace(settings, tol=tol), label_col, features_col).fit(assembled)
    coefficients = tuple(float(x) for x in model.coefficients.toArray())
    return LogisticFit(tuple(features), float(model.intercept), coefficients, model.summary.totalIterations)


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    settings: LogisticSettings,
    weight_col: str | None = None,
) -> LogisticFit:
    """Fit one model; the assembled input is cached for the solver's passes and then released."""
    cols = [F.col(f"`{c}`") for c in [*features, label_col] + ([weight_col] if weight_col else [])]
    with cached(assemble(df.select(*cols), features)) as table:
        return fit_assembled(table, features, settings, label_col, weight_col)


def score(df: DataFrame, fit: LogisticFit, keep: Sequence[str], label_col: str, threshold: float = 0.5) -> DataFrame:
    """``keep`` columns, ``probability`` [P(0), P(1)], ``prediction`` and ``true_label``."""
    p = fit.probability()
    return df.select(
        *[F.col(f"`{c}`") for c in keep],
        probability_pair(p).alias("probability"),
        hard_prediction(p, threshold).alias("prediction"),
        F.col(f"`{label_col}`").cast("int").alias("true_label"),
    )
