"""Jobs over the prepared training file (``campaign_features``) and the parameter grid.

The prepared file holds ``row_key``, sixteen numeric features and the label ``y`` last.
Splits and folds are keyed on ``row_key``; repeated rows share a key and so stay together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclf.functions.hashing import is_training, unit_draw
from tabclf.operators.columns import checked_binary_label, count_where, rename_columns, with_class_weight, with_label
from tabclf.operators.metrics import class_counts, metrics_report, roc_auc
from tabclf.operators.splits import holdout_rows, split_class_balance, training_rows, with_split, with_split_and_fold
from tabclf.plans.logistic import LogisticFit, converged, fit_logistic, score
from tabclf.plans.search import (
    Candidate,
    best_candidate,
    fit_candidates,
    fold_auc,
    grid_from_table,
    holdout_auc,
    leaderboard,
    predictions,
    score_candidates,
    standard_grid,
)
from tabclf.plans.workflow import keyed_frames, tune_and_report
from tabclf.storage import cached, job_dir, settle
from tabclf.sources.delimited import read_inferred_csv, write_csv_folder
from tabclf.sources.schemas import FEATURE_COLUMNS, FEATURES_SCHEMA
from tabclf.sources.tables import read_table

KEY = "row_key"
LABEL = "y"

# A fixed logistic model used to score the prepared file without fitting:
# z = -3 + 40 * duration + 2 * poutcome - 1.5 * contact - 0.5 * housing.
FIXED_MODEL = LogisticFit(("duration", "poutcome", "contact", "housing"), -3.0, (40.0, 2.0, -1.5, -0.5))


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "campaign_features")


def load_prepared(spark: SparkSession, path: str) -> DataFrame:
    """The prepared file from a Parquet table or a headed comma-separated folder (types inferred)."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return read_inferred_csv(spark, path)


def _grid(spark: SparkSession, data_dir: str, first: int, last: int) -> list[Candidate]:
    return grid_from_table(read_table(spark, data_dir, "param_grid"), FEATURE_COLUMNS, first, last)


def _labelled(df: DataFrame) -> DataFrame:
    return df.withColumn(LABEL, checked_binary_label(F.col(LABEL)))


# --- projections -----------------------------------------------------------------------


def label_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column but the last unchanged, then the last as a checked integer label."""
    return with_label(prepared(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(row_key, features array<double>, label)``; a null feature fails the job."""
    df = prepared(spark, data_dir)
    feats = [F.col(f"`{c}`").cast("double") for c in FEATURE_COLUMNS]
    any_null = F.lit(False)
    for f in feats:
        any_null = any_null | f.isNull()
    packed = F.when(any_null, F.raise_error(F.lit("a feature is null"))).otherwise(F.array(*feats))
    return df.select(KEY, packed.alias("features"), checked_binary_label(F.col(LABEL)).alias("label"))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(row_key, label, weight)``: 0.883015 for class 0, 1.1 otherwise."""
    df = prepared(spark, data_dir).select(KEY, checked_binary_label(F.col(LABEL)).alias("label"))
    return with_class_weight(df, "label")


# --- splits ----------------------------------------------------------------------------


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the prepared file with its keyed split, 'train' (about 70%) or 'holdout'."""
    return with_split(prepared(spark, data_dir).select(KEY), KEY)


def kfold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows and their fold out of five."""
    train = training_rows(prepared(spark, data_dir).select(KEY), KEY)
    return with_split_and_fold(train, KEY, 5).select(KEY, "fold")


def split_class_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (split, fold, label): holdout rows have a null fold."""
    df = with_split_and_fold(_labelled(prepared(spark, data_dir)).select(KEY, LABEL), KEY, 5)
    return split_class_balance(df, LABEL)


def holdout_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout rows per actual class (class totals, not true positives or negatives)."""
    holdout = holdout_rows(_labelled(prepared(spark, data_dir)).select(KEY, LABEL), KEY)
    return class_counts(holdout, [], LABEL, "true_label")


# --- fixed model -----------------------------------------------------------------------


def score_fixed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the prepared file scored by the fixed model: probabilities, prediction, true label."""
    return score(prepared(spark, data_dir), FIXED_MODEL, [KEY], LABEL)


def holdout_report_fixed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight-row metric report of the fixed model on the holdout rows."""
    holdout = holdout_rows(_labelled(prepared(spark, data_dir)), KEY)
    return metrics_report(predictions(holdout, FIXED_MODEL, LABEL), [], "prediction", "label")


# --- fitting ---------------------------------------------------------------------------


def logistic_fit_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge (penalty 0.01) fitted to convergence on the training split: intercept and coefficients."""
    train = training_rows(_labelled(prepared(spark, data_dir)), KEY)
    return fit_logistic(train, FEATURE_COLUMNS, LABEL, converged(0.01)).terms(spark)


def weighted_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted ridge (penalty 0.01) fitted to convergence on the training split."""
    train = with_class_weight(training_rows(_labelled(prepared(spark, data_dir)), KEY), LABEL)
    return fit_logistic(train, FEATURE_COLUMNS, LABEL, converged(0.01), weight_col="weight").terms(spark)


def logistic_fit_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each of the 27 grid candidates fitted on the training split with its iteration cap:
    ``(candidate_id, reg_param, max_iter, elastic_net_param, term, coefficient)``."""
    grid = _grid(spark, data_dir, 0, 26)
    train = training_rows(_labelled(prepared(spark, data_dir)), KEY)
    fits = fit_candidates(train, grid, LABEL)
    rows = []
    for cand in grid:
        fit = fits[cand.candidate_id]
        s = cand.settings
        for term, value in [("intercept", fit.intercept), *zip(fit.features, fit.coefficients)]:
            rows.append((cand.candidate_id, s.reg_param, s.max_iter, s.elastic_net_param, term, float(value)))
    return spark.createDataFrame(
        rows, "candidate_id int, reg_param double, max_iter int, elastic_net_param double, term string, coefficient double"
    )


def grid_evaluate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each of the 27 candidates fitted on the training split and scored by holdout AUC."""
    with cached(_labelled(prepared(spark, data_dir))) as df:
        train = training_rows(df, KEY)
        holdout = holdout_rows(df, KEY)
        return settle(holdout_auc(train, holdout, _grid(spark, data_dir, 0, 26), LABEL))


def _holdout_quality(holdout: DataFrame, fits: dict[int, LogisticFit], asked: Sequence[int]) -> DataFrame:
    """``(candidate_id, auc, correctly_classified, log_loss)`` of each asked model; null where none was fitted."""
    ids = holdout.sparkSession.createDataFrame([(k,) for k in asked], "candidate_id int")
    if not fits:
        return ids.selectExpr("candidate_id", *[f"CAST(NULL AS double) AS {c}" for c in ("auc", "correctly_classified", "log_loss")])
    scored = score_candidates(holdout, {(None, k): fit for k, fit in fits.items()}, LABEL)
    p, actual = F.col("p"), F.col("label") == 1
    rates = scored.groupBy("candidate_id").agg(
        F.avg(((p > 0.5) == actual).cast("double")).alias("correctly_classified"),
        F.avg(-F.log(F.when(actual, p).otherwise(1 - p))).alias("log_loss"),
    )
    auc = roc_auc(scored, ["candidate_id"], "p", "label")
    return ids.join(auc, "candidate_id", "left").join(rates, "candidate_id", "left")


def data_size_curve(spark: SparkSession, data_dir: str, shares: Sequence[float] = (0.01, 0.1, 1.0)) -> DataFrame:
    """``(share, train_rows, auc, correctly_classified)``: how well a model of a share of the training rows does.

    Every training row is tagged once with the smallest sample that holds it, so samples contain the smaller
    ones and all are read from one cached table. Both scores are null if a sample lacks a class.
    """
    draw, sample = unit_draw(F.col(KEY), "size:42:"), F.lit(None).cast("int")
    for k, share in reversed(list(enumerate(shares))):
        sample = F.when(draw < share, F.lit(k)).otherwise(sample)
    with cached(_labelled(prepared(spark, data_dir)).withColumns({"training": is_training(F.col(KEY)), "sample": sample})) as rows:
        train = rows.where("training")
        counts = {(r["sample"], r[LABEL]): r["n"] for r in train.where("sample IS NOT NULL").groupBy("sample", LABEL).agg(F.count("*").alias("n")).collect()}
        held = [[sum(n for (s, y), n in counts.items() if s <= k and y == label) for label in (0, 1)] for k in range(len(shares))]
        fits = {k: fit_logistic(train.where(F.col("sample") <= k), FEATURE_COLUMNS, LABEL, converged(0.01)) for k, n in enumerate(held) if all(n)}
        quality = settle(_holdout_quality(rows.where("NOT training"), fits, range(len(shares))))
    sizes = spark.createDataFrame([(k, float(s), sum(n)) for k, (s, n) in enumerate(zip(shares, held))], "candidate_id int, share double, train_rows bigint")
    return sizes.join(quality, "candidate_id").select("share", "train_rows", "auc", "correctly_classified")


def column_worth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(left_out, auc, log_loss)`` on the holdout of models fitted with all features and without each one."""
    names = ["none", *FEATURE_COLUMNS]
    grid = [Candidate(k, tuple(c for c in FEATURE_COLUMNS if c != name), converged(0.01)) for k, name in enumerate(names)]
    with cached(_labelled(prepared(spark, data_dir))) as rows:
        train = training_rows(rows, KEY)
        classes = {r[LABEL] for r in train.select(LABEL).distinct().collect()}
        if classes != {0, 1}:
            raise ValueError(f"the training rows hold classes {sorted(classes)}; both 0 and 1 are needed")
        quality = settle(_holdout_quality(holdout_rows(rows, KEY), fit_candidates(train, grid, LABEL), range(len(names))))
    left_out = spark.createDataFrame(list(enumerate(names)), "candidate_id int, left_out string")
    return left_out.join(quality, "candidate_id").select("left_out", "auc", "log_loss")


# --- cross-validation ------------------------------------------------------------------


def _cv_per_fold(spark: SparkSession, data_dir: str, candidates: list[Candidate], folds: int = 5, one_class_folds: bool = False) -> DataFrame:
    with cached(prepared(spark, data_dir)) as rows:
        train, _ = keyed_frames(rows, KEY, LABEL, folds)
        return settle(fold_auc(train, candidates, LABEL, "fold", folds, one_class_folds=one_class_folds))


def fold_candidate_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of each of the 27 candidates on each of five validation folds; null if a fold lacks a class."""
    return _cv_per_fold(spark, data_dir, _grid(spark, data_dir, 0, 26), one_class_folds=True)


def cross_validate_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean five-fold AUC of each of the 27 candidates."""
    return leaderboard(_cv_per_fold(spark, data_dir, _grid(spark, data_dir, 0, 26)))


def cross_validate_converged_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean five-fold AUC of converged ridge fits at penalties 0.01, 0.5 and 2.0."""
    penalties = (0.01, 0.5, 2.0)
    grid = [Candidate(i, FEATURE_COLUMNS, converged(p)) for i, p in enumerate(penalties)]
    board = leaderboard(_cv_per_fold(spark, data_dir, grid))
    lookup = F.element_at(F.array(*[F.lit(p) for p in penalties]), F.col("candidate_id") + 1)
    return board.select(lookup.alias("reg_param"), "mean_auc")


def _with_settings(spark: SparkSession, data_dir: str, best: DataFrame) -> DataFrame:
    params = read_table(spark, data_dir, "param_grid").select("candidate_id", "reg_param", "max_iter", "elastic_net_param")
    return best.join(params, "candidate_id").select(
        F.col("candidate_id").cast("int"), "mean_auc", "reg_param", F.col("max_iter").cast("int"), "elastic_net_param"
    )


def select_best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candidate with the highest rounded mean AUC; the lowest id wins ties."""
    board = cross_validate_leaderboard(spark, data_dir)
    return _with_settings(spark, data_dir, settle(best_candidate(board)))


def _tuned(spark: SparkSession, data_dir: str, folds: int = 5, first: int = 0, last: int = 26, parallelism: int | None = None):
    return tune_and_report(prepared(spark, data_dir), KEY, LABEL, _grid(spark, data_dir, first, last), folds, parallelism)


def refit_best_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning candidate refitted on all training rows: intercept and coefficients."""
    return _tuned(spark, data_dir).model.terms(spark)


def score_holdout_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout rows scored by the tuned and refitted model."""
    result = _tuned(spark, data_dir)
    holdout = holdout_rows(_labelled(prepared(spark, data_dir)), KEY)
    return score(holdout, result.model, [KEY], LABEL)


def tune_report(spark: SparkSession, path: str, folds: int = 5, parallelism: int | None = None) -> DataFrame:
    """The tuning job on a prepared file at ``path`` (Parquet table or CSV folder, local or
    object store): the 27-point grid over all features, k-fold search, refit, eight-row
    holdout report."""
    df = load_prepared(spark, path)
    features = [c for c in df.columns if c not in (KEY, LABEL)]
    return tune_and_report(df, KEY, LABEL, standard_grid(features), folds, parallelism).report


def tune_report_five_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """27-point grid by five-fold cross-validation, refit of the winner, eight-row holdout report."""
    return _tuned(spark, data_dir, folds=5).report


def tune_report_two_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same search with two folds, refit of the winner, eight-row holdout report."""
    return _tuned(spark, data_dir, folds=2).report


def shared_prefix_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold mean AUC of every parameter-grid row, each feature list assembled and cached
    once per fold and shared by all candidates that use it."""
    return leaderboard(_cv_per_fold(spark, data_dir, _grid(spark, data_dir, 0, 10**9)))


def shared_prefix_tune_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuning over grid rows 0-80 (three feature lists x 27 settings), then refit and report."""
    return _tuned(spark, data_dir, folds=5, first=0, last=80).report


# --- files -----------------------------------------------------------------------------


def write_features_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prepared file as a headed comma folder (replacing earlier output) and read it back."""
    out = job_dir(spark, "write_csv_folder", data_dir) + "/csv"
    write_csv_folder(prepared(spark, data_dir), out)
    return spark.read.schema(FEATURES_SCHEMA).option("header", True).csv(out)


# Reference SQL (DuckDB) over ``campaign_features``, stating exactly what the projection,
# split and fixed-model jobs return; the tests compare each job with its statement.

_FEATURES_LIST = ", ".join(f'"{c}"' for c in FEATURE_COLUMNS)
_SPLIT_DRAW = "('0x' || substr(md5('split:42:' || row_key::VARCHAR), 1, 8))::BIGINT"
_FOLD_DRAW = "('0x' || substr(md5('fold:42:' || row_key::VARCHAR), 1, 8))::BIGINT"
_FIXED_MARGIN = '(((40.0 * duration + 2.0 * poutcome) + -1.5 * contact) + -0.5 * housing) + -3.0'

LABEL_PROJECTION_SQL = f"SELECT row_key, {_FEATURES_LIST}, y::INTEGER AS label FROM campaign_features"

ASSEMBLE_FEATURES_SQL = f"SELECT row_key, [{_FEATURES_LIST}]::DOUBLE[] AS features, y::INTEGER AS label FROM campaign_features"

CLASS_WEIGHTS_SQL = """
SELECT row_key, y::INTEGER AS label, CASE WHEN y = 0 THEN 0.883015 ELSE 1.1 END::DOUBLE AS weight
FROM campaign_features
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT row_key, CASE WHEN {_SPLIT_DRAW} / 4294967296.0 < 0.7 THEN 'train' ELSE 'holdout' END AS split
FROM campaign_features
"""

KFOLD_ASSIGNMENT_SQL = f"""
SELECT row_key, ({_FOLD_DRAW} * 5 // 4294967296)::INTEGER AS fold
FROM campaign_features WHERE {_SPLIT_DRAW} / 4294967296.0 < 0.7
"""

SPLIT_CLASS_BALANCE_SQL = f"""
WITH s AS (
  SELECT CASE WHEN {_SPLIT_DRAW} / 4294967296.0 < 0.7 THEN 'train' ELSE 'holdout' END AS split,
         CASE WHEN {_SPLIT_DRAW} / 4294967296.0 < 0.7 THEN ({_FOLD_DRAW} * 5 // 4294967296)::INTEGER END AS fold,
         y::INTEGER AS label
  FROM campaign_features
)
SELECT split, fold, label, count(*)::BIGINT AS rows FROM s GROUP BY split, fold, label
"""

HOLDOUT_CLASS_COUNTS_SQL = f"""
SELECT y::INTEGER AS true_label, count(*)::BIGINT AS rows
FROM campaign_features WHERE {_SPLIT_DRAW} / 4294967296.0 >= 0.7 GROUP BY y::INTEGER
"""

SCORE_FIXED_MODEL_SQL = f"""
WITH s AS (SELECT row_key, y, 1.0 / (1.0 + exp(-({_FIXED_MARGIN}))) AS p FROM campaign_features)
SELECT row_key, [1.0 - p, p]::DOUBLE[] AS probability, CASE WHEN p > 0.5 THEN 1.0 ELSE 0.0 END::DOUBLE AS prediction,
       y::INTEGER AS true_label
FROM s
"""

HOLDOUT_REPORT_FIXED_MODEL_SQL = f"""
WITH s AS (
  SELECT y::INTEGER AS label, CASE WHEN 1.0 / (1.0 + exp(-({_FIXED_MARGIN}))) > 0.5 THEN 1.0 ELSE 0.0 END AS pred
  FROM campaign_features WHERE {_SPLIT_DRAW} / 4294967296.0 >= 0.7
), c AS (
  SELECT count_if(pred = 1 AND label = 1)::DOUBLE AS tp, count_if(pred = 1 AND label = 0)::DOUBLE AS fp,
         count_if(pred = 0 AND label = 0)::DOUBLE AS tn, count_if(pred = 0 AND label = 1)::DOUBLE AS fn,
         count(*)::DOUBLE AS n
  FROM s
), r AS (
  SELECT *, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall, (tp + tn) / nullif(n, 0) AS accuracy
  FROM c
)
SELECT 'TP' AS metric, tp AS value FROM r UNION ALL SELECT 'FP', fp FROM r UNION ALL SELECT 'TN', tn FROM r
UNION ALL SELECT 'FN', fn FROM r UNION ALL SELECT 'Precision', precision FROM r
UNION ALL SELECT 'Recall', recall FROM r UNION ALL SELECT 'Correctly Classified', accuracy FROM r
UNION ALL SELECT 'F1', CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END FROM r
"""

WRITE_CSV_FOLDER_SQL = "SELECT * FROM campaign_features"


def shared_prefix_pipeline_leaderboard(spark: SparkSession, data_dir: str, folds: int = 2) -> DataFrame:
    """Cross-validate a Spark ML pipeline (feature list -> min-max scaler fitted per fold ->
    logistic regression) over parameter-grid rows 0-80, fitting each distinct upstream
    setting (feature list and its scaler) once per fold: ``(candidate_id, mean_auc)``."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import MinMaxScaler, VectorAssembler

    from tabclf.functions.hashing import fold_number
    from tabclf.plans.pipeline_search import SharedPrefixCrossValidator

    grid = _grid(spark, data_dir, 0, 80)
    assembler = VectorAssembler(outputCol="raw")
    scaler = MinMaxScaler(inputCol="raw", outputCol="features")
    lr = LogisticRegression(labelCol="label")
    pipeline = Pipeline(stages=[assembler, scaler, lr])
    maps = [
        {
            assembler.inputCols: list(c.features),
            lr.regParam: c.settings.reg_param,
            lr.elasticNetParam: c.settings.elastic_net_param,
            lr.maxIter: c.settings.max_iter,
        }
        for c in grid
    ]
    with cached(training_rows(_labelled(prepared(spark, data_dir)), KEY)) as train:
        rows = train.withColumn("label", F.col(LABEL).cast("double")).withColumn("fold", fold_number(F.col(KEY), folds))
        result = SharedPrefixCrossValidator(pipeline, maps, BinaryClassificationEvaluator(), "fold", folds, parallelism=8).fit(rows)
    return spark.createDataFrame(
        [(c.candidate_id, float(m)) for c, m in zip(grid, result.avg_metrics)], "candidate_id int, mean_auc double"
    )


# --- small projections and counts ------------------------------------------------------


def rename_holdout_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout rows with the checked label renamed to ``trueLabel``, as scored tables name it;
    renames of absent columns (such as a dotted one-hot name) are ignored."""
    holdout = holdout_rows(with_label(prepared(spark, data_dir)), KEY)
    return rename_columns(holdout, {"label": "trueLabel", "job_admin.": "job_admin"})


def holdout_filtered_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven counts printed for a scored holdout (class totals, the four confusion cells and
    the row count), taken by the fixed model in one pass over the rows."""
    holdout = holdout_rows(_labelled(prepared(spark, data_dir)), KEY)
    scored = rename_columns(predictions(holdout, FIXED_MODEL, LABEL), {"label": "trueLabel"})
    return count_where(
        scored,
        {
            "positives": "trueLabel == 1",
            "negatives": "trueLabel == 0",
            "tp": "prediction == 1.0 AND trueLabel == 1",
            "fp": "prediction == 1.0 AND trueLabel == 0",
            "tn": "prediction == 0.0 AND trueLabel == 0",
            "fn": "prediction == 0.0 AND trueLabel == 1",
            "rows": F.lit(True),
        },
    )


def pipeline_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Spark ML pipeline (vector assembly, then ridge logistic regression with penalty 0.01
    run to convergence) fitted on the training split: its intercept and coefficients."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    train = training_rows(_labelled(prepared(spark, data_dir)), KEY)
    stages = [
        VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features"),
        LogisticRegression(labelCol=LABEL, regParam=0.01, elasticNetParam=0.0, maxIter=1000, tol=1e-12),
    ]
    with cached(train.select(*[F.col(f"`{c}`") for c in (*FEATURE_COLUMNS, LABEL)])) as rows:
        model = Pipeline(stages=stages).fit(rows).stages[-1]
    fit = LogisticFit(FEATURE_COLUMNS, float(model.intercept), tuple(float(x) for x in model.coefficients.toArray()))
    return fit.terms(spark)


RENAME_HOLDOUT_LABEL_SQL = f"""
SELECT row_key, {_FEATURES_LIST}, y::INTEGER AS "trueLabel"
FROM campaign_features WHERE {_SPLIT_DRAW} / 4294967296.0 >= 0.7
"""

HOLDOUT_FILTERED_COUNTS_SQL = f"""
WITH s AS (
  SELECT y::INTEGER AS t, CASE WHEN 1.0 / (1.0 + exp(-({_FIXED_MARGIN}))) > 0.5 THEN 1.0 ELSE 0.0 END AS pred
  FROM campaign_features WHERE {_SPLIT_DRAW} / 4294967296.0 >= 0.7
)
SELECT count_if(t = 1)::BIGINT AS positives, count_if(t = 0)::BIGINT AS negatives,
       count_if(pred = 1 AND t = 1)::BIGINT AS tp, count_if(pred = 1 AND t = 0)::BIGINT AS fp,
       count_if(pred = 0 AND t = 0)::BIGINT AS tn, count_if(pred = 0 AND t = 1)::BIGINT AS fn,
       count(*)::BIGINT AS rows
FROM s
"""
