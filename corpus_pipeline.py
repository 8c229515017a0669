"""From raw documents to token files for training a language model.

The corpus passes five stages: documents of poor quality go, one document of each group of similar
ones stays, documents that hold benchmark passages go, sources are mixed to their weights, and the
result is written as token ids. Every stage's output is written as Parquet and read by the next, so
a failed run can go on from the last finished stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tabclf.llm.decontaminate import without_leaks
from tabclf.llm.jobs import written_tokens
from tabclf.llm.mixing import mixed_documents
from tabclf.llm.signaturetrees import one_of_each
from tabclf.llm.subwords import keep_quality
from tabclf.sources.tables import read_table
from tabclf.storage import shared_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop what the quality classifier rejects."""
    return keep_quality(docs, read_table(spark, data_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of documents that share four fifths of their five-word sequences."""
    return one_of_each(docs, words=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mix_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and leave out documents so that every source reaches its share of words."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files and describe each document in them."""
    return written_tokens(spark, docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_by_weight),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the last stage's rows."""
    folder = f"{shared_dir(spark)}/tabclf/corpus/{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
