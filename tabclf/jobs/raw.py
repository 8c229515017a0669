"""Jobs over raw call records (``campaign_calls``).

Raw records are read with a declared schema. File order is ``(source_file, line_no)``; it
decides first-appearance codes. Text values are compared exactly: case, spaces and Unicode
form all matter, so no job trims or folds them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclf.operators.encoding import apply_codes, binary_encode, category_dictionary
from tabclf.operators.quarantine import exact_label_ok, partition_rows, present
from tabclf.operators.scaling import column_ranges, minmax_scale
from tabclf.operators.sketches import level_cardinality
from tabclf.functions.hashing import split_label
from tabclf.plans.logistic import LogisticSettings, converged
from tabclf.plans.recipe_stages import OneHotRecipe, OrdinalRecipe, compare_recipes
from tabclf.plans.recipes import (
    OneHotPreparation,
    apply_ordinal,
    fit_one_hot,
    fit_ordinal,
    flags_and_measures_ok,
    full_layout,
    one_hot_long,
    with_indicator_vectors,
    with_level_index,
    write_one_hot_file,
)
from tabclf.plans.search import Candidate, grid_from_table, spread
from tabclf.plans.workflow import keyed_frames, tune_and_report
from tabclf.sources.delimited import read_ordered_csv, write_csv_folder
from tabclf.sources.schemas import (
    CALLS_SCHEMA,
    EXPORT_SCHEMA,
    FEATURE_COLUMNS,
    FLAG_COLUMNS,
    MEASURE_COLUMNS,
    NUMERIC_COLUMNS,
    ONE_HOT_COLUMNS,
    RAW_COLUMNS,
    TEXT_COLUMNS,
)
from tabclf.sources.tables import read_table
from tabclf.storage import cached, job_dir

FILE_ORDER = ("source_file", "line_no")
ROW_ID = ["source_file", "line_no"]

#: Rows in one file of a prepared CSV folder, about 65 MB: a file whose text may hold line breaks is read by one task.
ROWS_PER_FILE = 250_000


def calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "campaign_calls", CALLS_SCHEMA)


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


# --- encodings and ranges --------------------------------------------------------------


def category_dictionary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-appearance codes of the ten text columns: ``(column_name, value, code)``."""
    return category_dictionary(calls(spark, data_dir), TEXT_COLUMNS, FILE_ORDER)


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten text columns replaced by their first-appearance codes, unscaled."""
    df = calls(spark, data_dir)
    dictionary = category_dictionary(df, TEXT_COLUMNS, FILE_ORDER)
    coded = apply_codes(df.select(*ROW_ID, *[_c(c) for c in TEXT_COLUMNS]), dictionary, TEXT_COLUMNS)
    return coded.select(*ROW_ID, *[_c(c).cast("int").alias(c) for c in TEXT_COLUMNS])


def binary_encode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``default``, ``housing``, ``loan`` and ``y`` as 1 for exactly 'yes', 0 for exactly 'no', else null."""
    df = calls(spark, data_dir).select(*ROW_ID, *[_c(c) for c in FLAG_COLUMNS])
    return binary_encode(df, FLAG_COLUMNS)


def column_ranges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of each numeric raw column, nulls skipped."""
    return column_ranges(calls(spark, data_dir), NUMERIC_COLUMNS)


def minmax_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six measures scaled to [0, 1] by their global ranges."""
    df = calls(spark, data_dir).select(*ROW_ID, *[_c(c) for c in MEASURE_COLUMNS])
    return minmax_scale(df, MEASURE_COLUMNS)


def approx_level_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct levels of each text column, in one pass."""
    return level_cardinality(calls(spark, data_dir), TEXT_COLUMNS)


# --- quarantine ------------------------------------------------------------------------


def quarantine_bad_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rows whose ``y`` is not exactly 'yes' or 'no' to a quarantine table and return them."""
    good, bad = partition_rows(calls(spark, data_dir), exact_label_ok(_c("y")))
    target = job_dir(spark, "quarantine_bad_labels", data_dir) + "/quarantine"
    bad.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(*ROW_ID, "call_id", "y")


# --- one-hot recipe --------------------------------------------------------------------


def _one_hot(spark: SparkSession, data_dir: str) -> tuple[DataFrame, OneHotPreparation]:
    df = calls(spark, data_dir)
    return df, fit_one_hot(df)


def one_hot_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-hot file's columns in order, with the raw column and level of each."""
    _, prep = _one_hot(spark, data_dir)
    return full_layout(prep)


def one_hot_recipe_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-hot recipe as ``(source_file, line_no, name, value)`` rows."""
    df, prep = _one_hot(spark, data_dir)
    return one_hot_long(df, prep, ROW_ID)


def one_hot_recipe_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide one-hot file of the call records and profile it; see ``profiled_one_hot_file``."""
    # A gzip file is read by one task, so a small table is written as one file per core.
    return profiled_one_hot_file(spread(calls(spark, data_dir)), job_dir(spark, "one_hot_recipe_file", data_dir) + "/csv")


def exports_to_one_hot_file(spark: SparkSession, root: str) -> DataFrame:
    """The same from the semicolon-separated export files under ``root``, quoted text included."""
    return profiled_one_hot_file(read_ordered_csv(spark, root, EXPORT_SCHEMA), job_dir(spark, "exports_to_one_hot_file", root) + "/csv")


def profiled_one_hot_file(df: DataFrame, target: str) -> DataFrame:
    """Write the wide one-hot file, a headed comma folder of gzip files, to ``target`` and profile what was written.

    ``(position, name, filled, total)``: per column of the file its exact name, the number of rows
    with a value, and the sum of the values; an indicator's sum is the number of rows of its level.
    """
    spark, prep = df.sparkSession, fit_one_hot(df)
    write_one_hot_file(df, prep, target, compression="gzip")
    # Rows hold numbers only; header lines hold names.
    rows = spark.read.text(target).where(F.col("value").rlike("^[-0-9.E,]*$")).select(F.split("value", ",").alias("cells"))
    cells = rows.where(F.size("cells") == prep.width + 1).select(F.posexplode("cells").alias("position", "cell"))
    value = F.expr("try_cast(cell AS double)")
    profile = cells.groupBy("position").agg(F.count(value).alias("filled"), F.sum(value).alias("total"))
    return full_layout(prep).select("position", "name").join(profile, "position", "left")


# --- ordinal recipe --------------------------------------------------------------------


def ordinal_recipe_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes by first appearance, every column scaled, written as a headed comma folder.

    The category dictionary is written next to the file. The returned table is the folder
    read back with its declared schema.
    """
    df = calls(spark, data_dir)
    prep = fit_ordinal(df, FILE_ORDER)
    target = job_dir(spark, "ordinal_recipe_file", data_dir)
    prep.dictionary.write.mode("overwrite").parquet(target + "/dictionary")
    write_csv_folder(apply_ordinal(df, prep, keep=ROW_ID), target + "/csv", rows_per_file=ROWS_PER_FILE)
    schema = "source_file string, line_no bigint, " + ", ".join(f"`{c}` double" for c in RAW_COLUMNS)
    reader = spark.read.schema(schema).option("header", True).option("escape", '"').option("multiLine", True)
    return reader.csv(target + "/csv")


def ordinal_recipe_fit_on_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes and ranges learned from the training split (keyed on call_id), applied to every row."""
    df = calls(spark, data_dir).withColumn("split", split_label(F.col("call_id")))
    prep = fit_ordinal(df.where(F.col("split") == "train"), FILE_ORDER)
    return apply_ordinal(df, prep, keep=[*ROW_ID, "split"])


# --- end to end ------------------------------------------------------------------------


def _grid(spark: SparkSession, data_dir: str, features) -> list[Candidate]:
    grid = grid_from_table(read_table(spark, data_dir, "param_grid"), FEATURE_COLUMNS, 0, 26)
    return [Candidate(c.candidate_id, tuple(features), c.settings) for c in grid]


def raw_to_report(spark: SparkSession, data_dir: str, folds: int = 5, parallelism: int | None = None) -> DataFrame:
    """Quarantine, ordinal preparation, keyed split on call_id, 27-point search, refit, report."""
    df = calls(spark, data_dir)
    good, bad = partition_rows(df, exact_label_ok(_c("y")) & present(FEATURE_COLUMNS))
    target = job_dir(spark, "raw_to_report", data_dir)
    bad.write.mode("overwrite").parquet(target + "/quarantine")
    prep = fit_ordinal(good, FILE_ORDER, columns=FEATURE_COLUMNS, text_columns=[c for c in TEXT_COLUMNS if c != "y"])
    labelled = good.withColumn("y", F.when(_c("y") == "yes", F.lit(1)).otherwise(F.lit(0)))
    scaled_rows = apply_ordinal(labelled, prep, keep=["call_id", *ROW_ID, "y"], fill_constant=0.0)
    prepared = scaled_rows.select("call_id", *ROW_ID, *[_c(c) for c in FEATURE_COLUMNS], "y")
    prepared.write.mode("overwrite").parquet(target + "/prepared")
    table = spark.read.parquet(target + "/prepared")
    result = tune_and_report(table, "call_id", "y", _grid(spark, data_dir, FEATURE_COLUMNS), folds, parallelism)
    return result.report


def raw_one_hot_to_report(spark: SparkSession, data_dir: str, folds: int = 5, parallelism: int | None = None) -> DataFrame:
    """Quarantine, one-hot preparation as sparse indicators, keyed split on call_id, search, refit, report."""
    return _one_hot_report(spark, data_dir, "raw_one_hot_to_report", lambda s: s, folds, parallelism)


def tune_report_one_hot_sparse(spark: SparkSession, data_dir: str, folds: int = 5, parallelism: int | None = None) -> DataFrame:
    """The same report from models that all reach the minimum of their penalized loss.

    Iteration caps of the grid don't apply, so the report depends on the rows and penalties alone.
    """
    minimum = lambda s: replace(converged(s.reg_param, s.elastic_net_param), max_gap=1e-5)
    return _one_hot_report(spark, data_dir, "tune_report_one_hot_sparse", minimum, folds, parallelism)


def _one_hot_report(
    spark: SparkSession, data_dir: str, job: str, settings: Callable[[LogisticSettings], LogisticSettings], folds: int, parallelism: int | None
) -> DataFrame:
    df = calls(spark, data_dir)
    ok = exact_label_ok(_c("y")) & flags_and_measures_ok(["default", "housing", "loan"], MEASURE_COLUMNS)
    good, bad = partition_rows(df, ok)
    target = job_dir(spark, job, data_dir)
    bad.write.mode("overwrite").parquet(target + "/quarantine")
    prep = fit_one_hot(good)
    with_level_index(good, prep, keep=["call_id"], fill_constant=0.0).write.mode("overwrite").parquet(target + "/prepared")
    indexed = spark.read.parquet(target + "/prepared")
    vectors, inputs = with_indicator_vectors(indexed, prep)
    # Coefficient slots are named by position: the level texts stay in the layout table.
    slot_names = tuple(prep.plain) + tuple(f"slot_{i}" for i in range(len(prep.plain), prep.width))
    margin_fn, input_cols = one_hot_margin(prep)
    grid = [replace(c, settings=settings(c.settings)) for c in _grid(spark, data_dir, inputs)]
    result = tune_and_report(
        vectors, "call_id", "y", grid, folds, parallelism,
        names=lambda _: slot_names, margin_fn=margin_fn, input_cols=input_cols,
    )
    return result.report


def compare_recipes_report(spark: SparkSession, data_dir: str, folds: int = 5, parallelism: int = 8) -> DataFrame:
    """Which preparation predicts better, ordinal codes or one-hot indicators.

    Preparation is learned inside each fold; both recipes see the same rows, split and folds. Records
    with a bad label or flag or without a number are set aside in a quarantine table.
    """
    ok = exact_label_ok(_c("y")) & flags_and_measures_ok(["default", "housing", "loan"], NUMERIC_COLUMNS)
    good, bad = partition_rows(calls(spark, data_dir), ok)
    bad.write.mode("overwrite").parquet(job_dir(spark, "compare_recipes_report", data_dir) + "/quarantine")
    with cached(good.withColumn("label", (_c("y") == "yes").cast("int"))) as rows:
        train, holdout = keyed_frames(rows, "call_id", "label", folds)
        recipes = {"ordinal": OrdinalRecipe(["label"], FILE_ORDER), "one_hot": OneHotRecipe(["label"])}
        return compare_recipes(train, holdout, recipes, _grid(spark, data_dir, FEATURE_COLUMNS), "label", "fold", folds, parallelism)


def one_hot_margin(prep: OneHotPreparation):
    """Margin of a model over plain columns followed by indicator groups, read from each row's
    level indices: one array lookup per group instead of one product per level."""
    plain = list(prep.plain)
    idx_cols = [f"_idx_{c}" for c in prep.expanded]

    def margin_fn(b: Column, w: Column) -> Column:
        z: Column = F.lit(0.0)
        for j, c in enumerate(plain):
            z = z + F.element_at(w, j + 1) * _c(c).cast("double")
        offset = len(plain)
        for c in prep.expanded:
            n = prep.group_sizes[c]
            idx = F.col(f"_idx_{c}")
            z = z + F.when(idx < n, F.element_at(w, idx + offset + 1)).otherwise(F.lit(0.0))
            offset += n
        return z + b

    return margin_fn, plain + idx_cols


# Reference SQL (DuckDB) over ``campaign_calls``, stating exactly what the encoding, scaling,
# quarantine and recipe jobs return; the tests compare each job with its statement.


def _q(c: str) -> str:
    return f'"{c}"'


def _dictionary_sql(where: str = "TRUE") -> str:
    longs = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {_q(c)}::VARCHAR AS value, pos FROM ordered" for c in TEXT_COLUMNS
    )
    return f"""
    ordered AS (SELECT *, dense_rank() OVER (ORDER BY source_file, line_no) AS pos FROM campaign_calls WHERE {where}),
    long AS ({longs}),
    firsts AS (SELECT column_name, value, min(pos) AS first_pos FROM long GROUP BY column_name, value),
    dictionary AS (
      SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY first_pos) - 1)::INTEGER AS code
      FROM firsts
    )"""


def _coded_select(source: str, keep: str) -> str:
    joins = " ".join(
        f"LEFT JOIN dictionary d_{c} ON d_{c}.column_name = '{c}' AND d_{c}.value IS NOT DISTINCT FROM {source}.{_q(c)}::VARCHAR"
        for c in TEXT_COLUMNS
    )
    codes = ", ".join(f"d_{c}.code AS {_q(c)}" for c in TEXT_COLUMNS)
    return f"SELECT {keep}, {codes} FROM {source} {joins}"


CATEGORY_DICTIONARY_SQL = f"WITH {_dictionary_sql()} SELECT column_name, value, code FROM dictionary"

ORDINAL_ENCODE_SQL = f"WITH {_dictionary_sql()} " + _coded_select("campaign_calls", "campaign_calls.source_file, campaign_calls.line_no")

BINARY_ENCODE_SQL = "SELECT source_file, line_no, " + ", ".join(
    f"CASE WHEN {_q(c)} = 'yes' THEN 1 WHEN {_q(c)} = 'no' THEN 0 END::INTEGER AS {_q(c)}" for c in FLAG_COLUMNS
) + " FROM campaign_calls"

COLUMN_RANGES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, min({_q(c)})::DOUBLE AS min_value, max({_q(c)})::DOUBLE AS max_value FROM campaign_calls"
    for c in NUMERIC_COLUMNS
)


def _scaled(c: str, source: str = "") -> str:
    col = f"{source}{_q(c)}"
    return f"(({col}::DOUBLE - r.min_{c}) / nullif(r.max_{c} - r.min_{c}, 0))"


def _ranges(columns, source: str, where: str = "TRUE") -> str:
    parts = ", ".join(f"min({_q(c)})::DOUBLE AS min_{c}, max({_q(c)})::DOUBLE AS max_{c}" for c in columns)
    return f"SELECT {parts} FROM {source} WHERE {where}"


MINMAX_SCALE_SQL = (
    f"WITH r AS ({_ranges(MEASURE_COLUMNS, 'campaign_calls')}) SELECT source_file, line_no, "
    + ", ".join(f"{_scaled(c)} AS {_q(c)}" for c in MEASURE_COLUMNS)
    + " FROM campaign_calls, r"
)

QUARANTINE_BAD_LABELS_SQL = """
SELECT source_file, line_no, call_id, y FROM campaign_calls WHERE y IS NULL OR y NOT IN ('yes', 'no')
"""

ORDINAL_RECIPE_FILE_SQL = (
    f"WITH {_dictionary_sql()}, coded AS ("
    + _coded_select("campaign_calls", "campaign_calls.source_file, campaign_calls.line_no, "
                    + ", ".join(f"campaign_calls.{_q(c)}" for c in RAW_COLUMNS if c not in TEXT_COLUMNS))
    + f"), r AS ({_ranges(RAW_COLUMNS, 'coded')}) SELECT source_file, line_no, "
    + ", ".join(f"{_scaled(c)} AS {_q(c)}" for c in RAW_COLUMNS)
    + " FROM coded, r"
)

_SPLIT_CALL = "CASE WHEN ('0x' || substr(md5('split:42:' || call_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < 0.7 THEN 'train' ELSE 'holdout' END"

ORDINAL_RECIPE_FIT_ON_TRAIN_SQL = (
    f"WITH calls AS (SELECT *, {_SPLIT_CALL} AS split FROM campaign_calls), "
    + _dictionary_sql("split = 'train'").replace("FROM campaign_calls WHERE", "FROM calls WHERE")
    + ", coded AS ("
    + _coded_select("calls", "calls.source_file, calls.line_no, calls.split, "
                    + ", ".join(f"calls.{_q(c)}" for c in RAW_COLUMNS if c not in TEXT_COLUMNS))
    + f"), r AS ({_ranges(RAW_COLUMNS, 'coded', 'split = ' + chr(39) + 'train' + chr(39))}) SELECT source_file, line_no, split, "
    + ", ".join(f"{_scaled(c)} AS {_q(c)}" for c in RAW_COLUMNS)
    + " FROM coded, r"
)

_PLAIN = [c for c in RAW_COLUMNS if c not in ONE_HOT_COLUMNS and c != "y"]

_LEVELS_SQL = "levels AS (" + " UNION ALL ".join(
    f"SELECT DISTINCT {i} AS grp, '{c}' AS source_column, {_q(c)}::VARCHAR AS level, "
    + (f"{_q(c)}::DOUBLE AS num, NULL::VARCHAR AS txt" if c == "day" else f"NULL::DOUBLE AS num, {_q(c)} AS txt")
    + f" FROM campaign_calls WHERE {_q(c)} IS NOT NULL"
    for i, c in enumerate(ONE_HOT_COLUMNS)
) + "), positioned AS (SELECT *, (row_number() OVER (ORDER BY grp, num, txt COLLATE \"C\") - 1 + " + str(len(_PLAIN)) + ")::INTEGER AS position, source_column || '_' || replace(level, '.', '') AS name FROM levels)"

ONE_HOT_LAYOUT_SQL = (
    f"WITH {_LEVELS_SQL} SELECT position, name, source_column, level FROM positioned UNION ALL "
    + " UNION ALL ".join(f"SELECT {i}, '{c}', '{c}', NULL" for i, c in enumerate(_PLAIN))
    + f" UNION ALL SELECT (SELECT count(*) FROM levels)::INTEGER + {len(_PLAIN)}, 'y', 'y', NULL"
)

ONE_HOT_RECIPE_LONG_SQL = (
    f"WITH {_LEVELS_SQL}, r AS ({_ranges(MEASURE_COLUMNS, 'campaign_calls')}), plain AS ("
    + " UNION ALL ".join(
        f"SELECT source_file, line_no, '{c}' AS name, "
        + (f"{_scaled(c)}" if c in MEASURE_COLUMNS else f"(CASE WHEN {_q(c)} = 'yes' THEN 1 WHEN {_q(c)} = 'no' THEN 0 END)::DOUBLE")
        + " AS value FROM campaign_calls, r"
        for c in [*_PLAIN, "y"]
    )
    + "), indicators AS (SELECT c.source_file, c.line_no, l.name, "
    + "(CASE " + " ".join(f"WHEN l.source_column = '{c}' THEN coalesce(c.{_q(c)}::VARCHAR = l.level, FALSE)" for c in ONE_HOT_COLUMNS)
    + " END)::INTEGER::DOUBLE AS value FROM campaign_calls c, positioned l) "
    + "SELECT * FROM plain UNION ALL SELECT * FROM indicators"
)


def move_label_and_key_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw call records with the label and then the call key moved to the end, every other
    column keeping its order; names that are not columns are skipped."""
    from tabclf.operators.columns import move_columns_last

    return move_columns_last(calls(spark, data_dir), ["y", "call_id", "not_a_column"])


MOVE_LABEL_AND_KEY_LAST_SQL = (
    "SELECT client_id, source_file, line_no, logged_at, "
    + ", ".join(_q(c) for c in RAW_COLUMNS if c != "y")
    + ', y, call_id FROM campaign_calls'
)
