"""Ready-to-run corpus jobs: ``job(spark, data_dir)`` over a folder of Parquet tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tabclf.llm import chat, crosstokens, decontaminate, mixing, pii, repeats, rules, search, signaturetrees, subwords, tokencounts, tokenfiles, toxicity
from tabclf.sources.tables import read_table
from tabclf.storage import shared_dir


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and byte-level tokens of every document, and whether it exceeds 512 tokens."""
    return tokencounts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document, learned from the labelled ones."""
    return toxicity.score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document under the current rule policy."""
    return rules.apply_policy(rules.rule_ledger(read_table(spark, data_dir, "documents")))


def surrogate_texts(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Every document with personal data replaced by keyed surrogates.

    The key comes from the caller or from SURROGATE_KEY; a fresh random one is drawn otherwise.
    """
    key = key or os.environ.get("SURROGATE_KEY") or uuid.uuid4().hex
    return pii.replace_entities(read_table(spark, data_dir, "documents"), key)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the passage and its place."""
    return decontaminate.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.9 or more over word trigrams."""
    return signaturetrees.similar_documents(read_table(spark, data_dir, "documents"), words=3, percent=90)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation rendered once with each of its speakers as the assistant."""
    return chat.rotate_perspectives(read_table(spark, data_dir, "conversations"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document, learned from the labelled ones."""
    return subwords.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of every document in order of its id, and describe them as read back."""
    return written_tokens(spark, read_table(spark, data_dir, "documents"))


def written_tokens(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write the token ids of ``docs`` to a new folder of the shared file system and read them back."""
    path = f"{shared_dir(spark)}/tabclf/token-files/{uuid.uuid4().hex}"
    tokenfiles.write_token_files(docs, tokenizer_file("word_bpe_49k.json"), path)
    return tokenfiles.read_token_files(spark, path)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from every document."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    return repeats.without_repeats(read_table(spark, data_dir, "documents")).drop("kept")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search.ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer and a piece model correspond in every document."""
    return crosstokens.link_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    )
