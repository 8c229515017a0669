"""Jobs for running a campaign: a clean table of calls, and who is likely to subscribe.

A call that was delivered more than once counts by its first delivery in file order.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclf.jobs.raw import FILE_ORDER, calls
from tabclf.operators.encoding import apply_codes
from tabclf.operators.quarantine import exact_label_ok, partition_rows
from tabclf.plans.logistic import converged
from tabclf.plans.recipes import fit_one_hot, flags_and_measures_ok
from tabclf.plans.saved_model import fit_one_hot_model, save_model, score_saved
from tabclf.sources.schemas import MEASURE_COLUMNS, TEXT_COLUMNS
from tabclf.storage import job_dir
from tabclf.versions import current, publish

#: Calls logged from this time on have no known outcome yet.
NEW_SINCE = datetime(2026, 7, 1, tzinfo=timezone.utc)
#: The client id of calls whose client was not recorded.
PLACEHOLDER_CLIENT = 4187000000000001
#: What is known of a client before a call.
PROFILE_COLUMNS = ("age", "job", "marital", "education", "default", "balance", "housing", "loan", "y")


def first_rows(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """The first row of every ``key`` by ``order_cols``; copies of it are equal, so any will do."""
    rest = [c for c in df.columns if c != key and c not in order_cols]
    first = df.groupBy(key).agg(F.min(F.struct(*[F.col(f"`{c}`") for c in [*order_cols, *rest]])).alias("_first"))
    return first.select(*[F.col(key) if c == key else F.col(f"_first.`{c}`") for c in df.columns])


def score_new_calls(spark: SparkSession, data_dir: str, since: datetime = NEW_SINCE) -> DataFrame:
    """``(call_id, probability, prediction)`` of the calls logged from ``since`` on.

    Preparation and model are learned from the earlier calls, saved together as one version and loaded
    again to score. Calls that cannot be used are set aside in a quarantine table; the outcome of new
    calls is never read.
    """
    root = job_dir(spark, "score_new_calls", data_dir)
    new = F.col("logged_at") >= F.timestamp_seconds(F.lit(int(since.timestamp())))
    usable = flags_and_measures_ok(["default", "housing", "loan"], MEASURE_COLUMNS)
    first = first_rows(calls(spark, data_dir), "call_id", FILE_ORDER).withColumn("new", new)
    # Saved once: the calls set aside, the earlier and the new ones would each group all deliveries again.
    first = spark.read.parquet(publish(spark, f"{root}/first", first.write.parquet))
    rows, bad = partition_rows(first, usable & (F.col("new") | exact_label_ok(F.col("y"))))
    publish(spark, f"{root}/quarantine", bad.drop("new").write.parquet)
    history = rows.where("NOT new")
    prep = fit_one_hot(history)
    save_model(f"{root}/model", prep, *fit_one_hot_model(history, prep, converged(0.01)))
    scores = score_saved(spark, f"{root}/model", rows.where("new"), ["call_id"])
    return spark.read.parquet(publish(spark, f"{root}/scores", scores.write.parquet))


def next_campaign_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(client_id, probability, calls, subscriptions)``: how likely each client is to subscribe, by what
    is known before a call. Calls without a recorded client only help to learn the model."""
    root = job_dir(spark, "next_campaign_list", data_dir)
    usable = flags_and_measures_ok(["default", "housing", "loan", "y"], ["age", "balance"])
    # Only what is needed of a call takes part in finding its first delivery.
    known = calls(spark, data_dir).select(*FILE_ORDER, "call_id", "client_id", "logged_at", *[F.col(f"`{c}`") for c in PROFILE_COLUMNS])
    good, _ = partition_rows(first_rows(known, "call_id", FILE_ORDER).drop(*FILE_ORDER), usable)
    rows = spark.read.parquet(publish(spark, f"{root}/usable", good.write.parquet))
    prep = fit_one_hot(rows, columns=PROFILE_COLUMNS, expanded=("job", "marital", "education"), measures=("age", "balance"))
    save_model(f"{root}/model", prep, *fit_one_hot_model(rows, prep, converged(0.01)))
    # Each call is scored before the calls of a client meet, so that no profile has to travel with them.
    scored = score_saved(spark, f"{root}/model", rows.where(F.col("client_id") != PLACEHOLDER_CLIENT), ["client_id", "logged_at", "call_id", "y"])
    latest = F.max(F.struct("logged_at", "call_id", "probability"))["probability"]
    return scored.groupBy("client_id").agg(
        latest.alias("probability"), F.count("*").alias("calls"), F.count_if(F.col("y") == "yes").alias("subscriptions")
    )


def _level_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What all spellings of a level share: letters and numbers, lower-cased, in one Unicode form."""
    for batch in batches:
        folded = (unicodedata.normalize("NFKC", v).lower() for v in batch["value"])
        yield batch.assign(level=["".join(c for c in v if unicodedata.category(c)[0] in "LN") for v in folded])


def level_spellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, code, rows)``: for every text, the commonest spelling of its level.

    The lowest spelling by code point wins ties; texts without letters or numbers have none. Only
    distinct texts are compared.
    """
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in columns])).alias("t"))
    texts = long.select("t.*").where("value IS NOT NULL").groupBy("column_name", "value").agg(F.count("*").alias("rows"))
    keyed = texts.mapInPandas(_level_keys, "column_name string, value string, rows bigint, level string").checkpoint()
    commonest = keyed.groupBy("column_name", "level").agg(F.min(F.struct(-F.col("rows"), "value"))["value"].alias("spelling"))
    spelling = F.when(F.col("level") != "", F.col("spelling"))
    return keyed.join(commonest, ["column_name", "level"]).select("column_name", "value", spelling.alias("code"), "rows")


def clean_calls_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every call once, with one spelling for each level of the text columns.

    The table replaces the earlier one when it is complete. The spellings that were merged are written
    beside it as ``merged``: ``(column_name, value, code, rows)``.
    """
    root = job_dir(spark, "clean_calls_table", data_dir)
    rows = first_rows(calls(spark, data_dir), "call_id", FILE_ORDER).drop(*FILE_ORDER)
    rows = spark.read.parquet(publish(spark, f"{root}/first", rows.write.parquet))
    spellings = level_spellings(rows, TEXT_COLUMNS).checkpoint()

    def write(folder: str) -> None:
        spellings.where("NOT value <=> code").write.parquet(f"{folder}/merged")
        apply_codes(rows, spellings.drop("rows"), TEXT_COLUMNS).write.parquet(f"{folder}/calls")

    publish(spark, f"{root}/clean", write)
    return spark.read.parquet(current(spark, f"{root}/clean") + "/calls")
