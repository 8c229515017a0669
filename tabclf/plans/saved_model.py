"""A one-hot preparation and its logistic model, saved together and scored from tables.

The saved model has a row for every plain column (its kind, range and coefficient) and one for every
level of the expanded columns. A row's margin adds up only the coefficients of its own levels, looked up
by their value, so neither the plan nor a row grows with the number of levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclf.functions.logistic import hard_prediction, sigmoid
from tabclf.operators.encoding import apply_codes
from tabclf.operators.scaling import scaled
from tabclf.plans.logistic import LogisticSettings, fit_assembled, assemble
from tabclf.plans.recipes import OneHotPreparation, with_indicator_vectors, with_level_index
from tabclf.storage import cached
from tabclf.versions import current, publish

PLAIN = "name string, kind string, low double, high double, coefficient double"


def fit_one_hot_model(rows: DataFrame, prep: OneHotPreparation, settings: LogisticSettings) -> tuple[float, list[float]]:
    """Intercept and coefficients, in the order of the preparation's columns, of a model of its label.

    The label is 'yes' or 'no' in every row. The job fails if one of them is missing.
    """
    vectors, inputs = with_indicator_vectors(with_level_index(rows, prep, fill_constant=0.0), prep)
    with cached(assemble(vectors, inputs).select("features", F.col(f"`{prep.label}`").alias("label"))) as table:
        classes = {r["label"] for r in table.select("label").distinct().collect()}
        if classes != {0, 1}:
            raise ValueError(f"the rows to learn from hold classes {sorted(classes)}; both 0 and 1 are needed")
        fit = fit_assembled(table, range(prep.width), settings)
    return fit.intercept, list(fit.coefficients)


def save_model(root: str, prep: OneHotPreparation, intercept: float, coefficients: list[float]) -> str:
    """Publish the preparation and model as the current version of ``root``; returns its folder."""
    spark = prep.layout.sparkSession
    plain = [("", "intercept", None, None, float(intercept))]
    for name, coefficient in zip(prep.plain, coefficients):
        low, high = prep.ranges.get(name, (None, None))
        plain.append((name, "flag" if name in prep.flags else "measure", low, high, float(coefficient)))
    own = list(enumerate(map(float, coefficients)))[len(prep.plain) :]
    levels = prep.layout.join(spark.createDataFrame(own, "position int, code double"), "position")

    def write(folder: str) -> None:
        spark.createDataFrame(plain, PLAIN).coalesce(1).write.parquet(f"{folder}/plain")
        levels.select(F.col("source_column").alias("column_name"), F.col("level").alias("value"), "code").write.parquet(f"{folder}/levels")
        spark.createDataFrame([(c,) for c in prep.expanded], "name string").coalesce(1).write.parquet(f"{folder}/expanded")

    return publish(spark, root, write)


def score_saved(spark: SparkSession, root: str, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep``, ``probability`` of class 1 and ``prediction`` of every row by the current model of ``root``.

    A null or unseen level adds nothing, nor does a measure that was constant when the model was learned.
    Measures outside the learned range are not clipped.
    """
    folder = current(spark, root)
    plain = spark.read.schema(PLAIN).parquet(f"{folder}/plain").collect()
    expanded = [r["name"] for r in spark.read.parquet(f"{folder}/expanded").collect()]
    levels = spark.read.parquet(f"{folder}/levels")
    margin = F.lit(0.0)
    for r in sorted(plain, key=lambda r: r["name"]):
        value = F.col(f"`{r['name']}`") if r["name"] else None
        if r["kind"] == "intercept":
            value = F.lit(1.0)
        elif r["kind"] == "flag":
            value = F.when(value == "yes", F.lit(1.0)).when(value == "no", F.lit(0.0))
        else:
            value = scaled(value, r["low"], r["high"], fill_constant=0.0)
        margin = margin + value * F.lit(r["coefficient"])
    names = [f"_own_{k}" for k in range(len(expanded))]
    own = rows.select(*[F.col(f"`{c}`") for c in keep], margin.alias("_margin"), *[F.col(f"`{c}`").cast("string").alias(n) for c, n in zip(expanded, names)])
    renamed = F.element_at(F.create_map(*[F.lit(x) for pair in zip(expanded, names) for x in pair]), F.col("column_name")) if expanded else F.lit("")
    found = apply_codes(own, levels.select(renamed.alias("column_name"), "value", "code"), names)
    p = sigmoid(sum((F.coalesce(F.col(n), F.lit(0.0)) for n in names), F.col("_margin")))
    return found.select(*[F.col(f"`{c}`") for c in keep], p.alias("probability"), hard_prediction(p).alias("prediction"))
