"""Model selection: grid evaluation, k-fold cross-validation and refitting the winner.

How the work is laid out on Spark:

* Folds are a hashed column, not separate tables. For each fold, the training rows of every
  distinct feature list are assembled and persisted once, every candidate using that feature
  list is fitted on that one cached table (concurrently, from a thread pool), and the cache
  is released in a ``finally`` block. Identical candidates are fitted once.
* Fitted models are a few numbers each, so all (fold, candidate) models travel as a literal in
  the plan. Every validation row is scored by all candidates of its fold in one projection,
  and all AUCs come from one grouped, exact AUC job instead of one evaluator job per fit.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from functools import partial
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclf.functions.logistic import hard_prediction, margin, sigmoid
from tabclf.operators.metrics import roc_auc
from tabclf.plans.logistic import LogisticFit, LogisticSettings, assemble, fit_assembled

# Largest model table (coefficients of all models together) that is shipped to every task.
BROADCAST_MODEL_CELLS = 10_000_000

# Feature values that concurrent fits may hold in memory for each core: 0.2 GB of doubles.
FIT_VALUES_PER_CORE = 25_000_000

# The standard 27-point grid: penalty strengths, then iteration caps, then L1 shares (varying fastest).
GRID_REG_PARAMS = (0.01, 0.5, 2.0)
GRID_MAX_ITERS = (1, 5, 10)
GRID_ELASTIC_NET_PARAMS = (0.0, 0.5, 1.0)


@dataclass(frozen=True)
class Candidate:
    """One point of a search: its position, feature list and solver settings."""

    candidate_id: int
    features: tuple[str, ...]
    settings: LogisticSettings


def spread(df: DataFrame) -> DataFrame:
    """Give a table with fewer partitions than the cluster has cores one partition per core.

    Used before work is fanned out from a table (every candidate's scores of every row): a
    small input file is a single partition, and the expanded rows would otherwise be produced
    by one task. Tables that already have enough partitions are left as they are. Tables that
    solvers read many times are not spread: their jobs are short, and more tasks per job only
    add scheduling time.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def default_parallelism(df: DataFrame) -> int:
    """Concurrent fits by default: three per core, at most 32.

    A fit of a small table is a chain of short jobs, so several fits per core keep the cores
    busy. ``affordable_fits`` bounds them on large data.
    """
    return max(1, min(32, 3 * df.sparkSession.sparkContext.defaultParallelism))


def affordable_fits(df: DataFrame, inputs: int) -> int:
    """How many fits on ``df`` with so many filled features a row can run at once within memory.

    Each fit keeps its own standardized copy of its rows. At least two run, so that one fills the cores
    while the other waits for its last tasks. Counts the rows, which fills the cache of a persisted table.
    """
    held = FIT_VALUES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    return max(2, held // max(1, df.count() * inputs))


def standard_grid(
    features: Sequence[str],
    reg_params: Sequence[float] = GRID_REG_PARAMS,
    max_iters: Sequence[int] = GRID_MAX_ITERS,
    elastic_net_params: Sequence[float] = GRID_ELASTIC_NET_PARAMS,
    first_id: int = 0,
) -> list[Candidate]:
    """The Cartesian grid in order: the last axis varies fastest."""
    points = itertools.product(reg_params, max_iters, elastic_net_params)
    return [
        Candidate(first_id + i, tuple(features), LogisticSettings(float(r), float(e), int(m)))
        for i, (r, m, e) in enumerate(points)
    ]


def grid_from_table(
    param_grid: DataFrame, default_features: Sequence[str], first_id: int | None = None, last_id: int | None = None
) -> list[Candidate]:
    """Candidates from a parameter table (candidate_id, input_cols, reg_param, max_iter,
    elastic_net_param), in candidate_id order. A null ``input_cols`` means ``default_features``.
    The table is configuration of fixed size, read to the driver once."""
    grid = param_grid
    if first_id is not None:
        grid = grid.where(F.col("candidate_id") >= first_id)
    if last_id is not None:
        grid = grid.where(F.col("candidate_id") <= last_id)
    rows = grid.select("candidate_id", "input_cols", "reg_param", "max_iter", "elastic_net_param").orderBy("candidate_id").collect()
    return [
        Candidate(
            int(r["candidate_id"]),
            tuple(r["input_cols"]) if r["input_cols"] is not None else tuple(default_features),
            LogisticSettings(float(r["reg_param"]), float(r["elastic_net_param"]), int(r["max_iter"])),
        )
        for r in rows
    ]


def _concurrently(spark: SparkSession, work: Callable, tasks: Sequence, workers: int) -> dict:
    """The result of ``work`` for each task, run by at most ``workers`` threads."""
    if min(workers, len(tasks)) <= 1:
        return {t: work(t) for t in tasks}
    # One wrapper per task: each carries its own copy of this thread's local
    # properties, so concurrent fits never share (and race on) one copy.
    calls = [inheritable_thread_target(spark)(partial(work, t)) for t in tasks]
    with ThreadPool(min(workers, len(tasks))) as pool:
        return dict(zip(tasks, pool.map(lambda call: call(), calls, chunksize=1)))


def fit_candidates(
    train: DataFrame,
    candidates: Sequence[Candidate],
    label_col: str,
    parallelism: int | None = None,
    weight_col: str | None = None,
    names: Callable[[tuple[str, ...]], tuple[str, ...]] | None = None,
) -> dict[int, LogisticFit]:
    """Fit every candidate on ``train``; see ``fit_fold_candidates``."""
    fits = fit_fold_candidates(train, candidates, label_col, None, [None], parallelism, weight_col, names)
    return {cid: fit for (_, cid), fit in fits.items()}


def fit_fold_candidates(
    train: DataFrame,
    candidates: Sequence[Candidate],
    label_col: str,
    fold_col: str | None,
    folds: Sequence[int | None],
    parallelism: int | None = None,
    weight_col: str | None = None,
    names: Callable[[tuple[str, ...]], tuple[str, ...]] | None = None,
) -> dict[tuple[int | None, int], LogisticFit]:
    """Fit every candidate once per fold on the training rows outside that fold.

    ``Candidate.features`` are the assembler inputs (numeric or vector columns); ``names``
    maps them to the names of the assembled vector's slots when those differ. For each
    distinct feature list, the rows are assembled and cached once, with their fold, and every
    (fold, candidate) fit of that list reads its rows through a fold filter on that one
    cache, so the upstream work is shared by all folds and candidates. The fits run
    concurrently from a thread pool of at most ``parallelism`` workers, fewer if their copies of
    the rows would not fit in memory. The cache is released in a ``finally`` block, also when a
    fit fails. A fold of None means all rows.

    Candidates with identical settings are fitted once. Of settings that differ in their iteration
    cap only, the highest cap is fitted first: every cap that it did not reach gives the same model.
    """
    parallelism = parallelism or default_parallelism(train)
    by_features: dict[tuple[str, ...], list[Candidate]] = defaultdict(list)
    for cand in candidates:
        by_features[cand.features].append(cand)
    fits: dict[tuple[int | None, int], LogisticFit] = {}
    for features, group in by_features.items():
        extra = [weight_col] if weight_col else []
        keep = [fold_col] if fold_col else []
        cols = [F.col(f"`{c}`") for c in [*features, label_col, *extra, *keep]]
        slot_names = names(features) if names else features
        table = assemble(train.select(*cols), features).select("features", label_col, *extra, *keep)
        table = table.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            distinct = sorted({c.settings for c in group}, key=lambda s: (s.reg_param, s.max_iter, s.elastic_net_param, s.tol))
            longest = {replace(s, max_iter=0): s for s in sorted(distinct, key=lambda s: s.max_iter)}
            workers = min(parallelism, affordable_fits(table, len(features))) if parallelism > 1 else 1

            def fit_one(task: tuple[int | None, LogisticSettings]) -> LogisticFit:
                fold, settings = task
                rows = table if fold is None else table.where(F.col(fold_col) != fold)
                return fit_assembled(rows, slot_names, settings, label_col, weight_col)

            by_task = _concurrently(train.sparkSession, fit_one, [(fold, s) for fold in folds for s in longest.values()], workers)
            capped = []
            for fold, settings in itertools.product(folds, distinct):
                full = by_task[(fold, longest[replace(settings, max_iter=0)])]
                if full.iterations is not None and full.iterations <= settings.max_iter:
                    by_task[(fold, settings)] = full
                elif (fold, settings) not in by_task:
                    capped.append((fold, settings))
            by_task |= _concurrently(train.sparkSession, fit_one, capped, workers)
        finally:
            table.unpersist()
        for fold in folds:
            for cand in group:
                fits[(fold, cand.candidate_id)] = by_task[(fold, cand.settings)]
    return fits


MarginFn = Callable[[F.Column, F.Column], F.Column]


def score_candidates(
    df: DataFrame,
    fits: dict[tuple[int | None, int], LogisticFit],
    label_col: str,
    key_col: str | None = None,
    margin_fn: MarginFn | None = None,
    input_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Score each row with every model of its key (fold), or with every model when ``key_col`` is None.

    Returns ``[key_col,] candidate_id, p, label``. Models are literals in the plan (their size
    is set by the number of candidates, folds and features, not by the data), and each row is
    expanded once per model of its key, then scored in one projection.

    By default the features are named columns and each model's coefficients are aligned to
    the union of all models' features. ``margin_fn(b, w)`` replaces the margin for other layouts
    (for example sparse indicators); it receives the intercept and the coefficient array in the
    models' own order, and ``input_cols`` lists the columns it reads.
    """
    if margin_fn is None:
        columns = sorted({f for fit in fits.values() for f in fit.features})

        def weights(fit: LogisticFit) -> list[float]:
            by_name = dict(zip(fit.features, fit.coefficients))
            return [float(by_name.get(c, 0.0)) for c in columns]

        def default_margin(b: F.Column, w: F.Column) -> F.Column:
            return margin(b, [F.element_at(w, j + 1) for j in range(len(columns))], [F.col(f"`{c}`") for c in columns])

        margin_fn, input_cols = default_margin, columns
    else:

        def weights(fit: LogisticFit) -> list[float]:
            return [float(x) for x in fit.coefficients]

    keep = [key_col] if key_col else []
    rows = spread(df.select(*[F.col(k) for k in keep], F.col(f"`{label_col}`").alias("label"), *[F.col(f"`{c}`") for c in input_cols or []]))
    if key_col is None:
        structs = [
            F.struct(F.lit(cid).alias("candidate_id"), F.lit(float(fit.intercept)).alias("b"), F.array(*[F.lit(x) for x in weights(fit)]).alias("w"))
            for (_, cid), fit in sorted(fits.items(), key=lambda kv: kv[0][1])
        ]
        expanded = rows.select("*", F.explode(F.array(*structs)).alias("_m")).select("*", "_m.*").drop("_m")
    else:
        # One row per (key, candidate), each row meeting exactly the models of its own fold.
        # The table's size is the number of models times their width; it is broadcast when
        # that is within BROADCAST_MODEL_CELLS (wide one-hot models may exceed it).
        spark = df.sparkSession
        model_rows = [(key, cid, float(fit.intercept), [float(x) for x in weights(fit)]) for (key, cid), fit in fits.items()]
        models = spark.createDataFrame(model_rows, f"{key_col} int, candidate_id int, b double, w array<double>")
        models = models.select(key_col, "candidate_id", "b", "w")
        cells = sum(len(r[3]) + 1 for r in model_rows)
        expanded = rows.join(F.broadcast(models) if cells <= BROADCAST_MODEL_CELLS else models, key_col)
    z = margin_fn(F.col("b"), F.col("w"))
    return expanded.select(*keep, F.col("candidate_id").cast("int").alias("candidate_id"), sigmoid(z).alias("p"), "label")


def check_fold_classes(
    df: DataFrame, label_col: str, fold_col: str, num_folds: int, one_class_folds: bool = False
) -> dict[int, int]:
    """Fail clearly when a validation fold or its training complement lacks a class.

    With ``one_class_folds`` a validation fold may lack one class or both; its AUC is then null.
    Returns the row count of each fold (a tiny aggregate: folds x classes rows).
    """
    counts = df.groupBy(fold_col, label_col).count().collect()
    per_fold: dict[int, dict[int, int]] = defaultdict(dict)
    for r in counts:
        per_fold[int(r[fold_col])][int(r[label_col])] = int(r["count"])
    for fold in range(num_folds):
        classes = {k for k, v in per_fold.get(fold, {}).items() if v > 0}
        if classes != {0, 1} and not one_class_folds:
            raise ValueError(f"fold {fold} holds classes {sorted(classes)}; every fold needs both classes 0 and 1")
        rest = {k for f, d in per_fold.items() if f != fold for k, v in d.items() if v > 0}
        if classes and rest != {0, 1}:
            raise ValueError(f"the training rows outside fold {fold} hold classes {sorted(rest)}; both are needed")
    return {f: sum(d.values()) for f, d in per_fold.items()}


def fold_auc(
    train: DataFrame,
    candidates: Sequence[Candidate],
    label_col: str,
    fold_col: str,
    num_folds: int,
    parallelism: int | None = None,
    names: Callable[[tuple[str, ...]], tuple[str, ...]] | None = None,
    margin_fn: MarginFn | None = None,
    input_cols: Sequence[str] | None = None,
    one_class_folds: bool = False,
) -> DataFrame:
    """``(candidate_id, fold, auc, validation_rows)``: each candidate fitted on the other folds
    and scored by exact ROC AUC of P(class 1) on its fold.

    A fold that lacks a class fails the search, or has a null AUC with ``one_class_folds``.

    Each distinct feature list is assembled and cached once and shared by all folds and
    candidates that use it; then every (fold, candidate) model scores its validation rows in
    one pass, and all AUCs come from one grouped job.
    """
    sizes = check_fold_classes(train, label_col, fold_col, num_folds, one_class_folds)
    fits = fit_fold_candidates(train, candidates, label_col, fold_col, [f for f in range(num_folds) if sizes.get(f)], parallelism, names=names)
    scored = score_candidates(train, fits, label_col, key_col=fold_col, margin_fn=margin_fn, input_cols=input_cols)
    aucs = roc_auc(scored, ["candidate_id", fold_col], "p", "label")
    # A fold without rows has no scores, and is listed all the same.
    asked = train.sparkSession.createDataFrame(
        [(c.candidate_id, f, sizes.get(f, 0)) for c in candidates for f in range(num_folds)], "candidate_id int, fold int, validation_rows bigint"
    )
    found = aucs.select("candidate_id", F.col(fold_col).cast("int").alias("fold"), "auc")
    return asked.join(found, ["candidate_id", "fold"], "left").select("candidate_id", "fold", "auc", "validation_rows")


def leaderboard(per_fold: DataFrame) -> DataFrame:
    """``(candidate_id, mean_auc)``: the plain mean of the fold values."""
    return per_fold.groupBy("candidate_id").agg(F.avg("auc").alias("mean_auc"))


def best_candidate(board: DataFrame, digits: int = 12) -> DataFrame:
    """The highest mean after rounding to ``digits`` decimals; the lowest id wins ties."""
    return board.orderBy(F.round("mean_auc", digits).desc_nulls_last(), F.col("candidate_id").asc()).limit(1)


def holdout_auc(
    train: DataFrame, holdout: DataFrame, candidates: Sequence[Candidate], label_col: str, parallelism: int | None = None
) -> DataFrame:
    """``(candidate_id, auc)``: each candidate fitted on ``train`` and scored on ``holdout``; null if
    the holdout lacks a class or has no rows."""
    fitted = fit_candidates(train, candidates, label_col, parallelism)
    scored = score_candidates(holdout, {(None, cid): fit for cid, fit in fitted.items()}, label_col)
    asked = train.sparkSession.createDataFrame([(c.candidate_id,) for c in candidates], "candidate_id int")
    return asked.join(roc_auc(scored, ["candidate_id"], "p", "label"), "candidate_id", "left").select("candidate_id", "auc")


def candidate_by_id(candidates: Iterable[Candidate], candidate_id: int) -> Candidate:
    for cand in candidates:
        if cand.candidate_id == candidate_id:
            return cand
    raise KeyError(candidate_id)


def predictions(
    df: DataFrame, fit: LogisticFit, label_col: str, keep: Sequence[str] = (), margin_fn: MarginFn | None = None
) -> DataFrame:
    """Hard predictions of one model: ``keep``, ``p``, ``prediction``, ``label``."""
    if margin_fn is None:
        p = fit.probability()
    else:
        p = sigmoid(margin_fn(F.lit(float(fit.intercept)), F.array(*[F.lit(float(x)) for x in fit.coefficients])))
    return df.select(*[F.col(c) for c in keep], p.alias("p"), hard_prediction(p).alias("prediction"), F.col(f"`{label_col}`").alias("label"))
