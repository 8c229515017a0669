"""Token counts of whole texts by a two-tier lookup, without moving any word between machines.

The first tier is a table of the corpus's most frequent words and their token counts. It comes
from one pass with a mergeable heavy-hitter sketch over all texts, has a fixed number of rows, and
is broadcast. The second tier is each worker's own cache of the words that the table lacks. Both
hold what the tokenizers library returned for the word, so the sums equal its count of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclf.llm.wordcache import MIXED_SPACE, SPACED_WORDS, WordCache, batches, ids_of_words, load_tokenizer, special_strings


def frequent_words(docs: DataFrame, rows: int = 20_000) -> list[bytes]:
    """About the ``rows`` most frequent space-separated words of all texts, each with its leading space.

    The sketch tracks four times as many words; a missing or surplus word only costs speed. Sketches
    are merged in 64 groups first, so no task reads those of all input splits.
    """
    words = docs.select(F.explode(F.split("text", " ")).alias("word")).where(F.length("word").between(1, 40))
    parts = words.groupBy((F.spark_partition_id() % 64).alias("part"))
    parts = parts.agg(F.expr(f"approx_top_k_accumulate(word, {4 * rows})").alias("sketch"))
    # Sketches of no input cannot be combined; a grouped aggregate then has no row instead.
    found = parts.groupBy(F.lit(1)).agg(
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {4 * rows}), {rows})").alias("top")
    ).first()
    return [b" " + r["item"].encode() for r in found["top"]] if found else []


def _lengths(tokenizer, words: list[bytes]) -> list[int]:
    return np.diff(ids_of_words(tokenizer, words)[1]).tolist() if words else []


@cache
def _worker_cache(path: str) -> tuple:
    """This worker process's tokenizer and the words it has met."""
    tokenizer = load_tokenizer(path)
    return tokenizer, WordCache(partial(_lengths, tokenizer)), special_strings(tokenizer)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512, frequent: int = 20_000) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)``, one row per input row, in any order.

    ``tokenizer_path`` is a byte-level tokenizer file of the tokenizers library that every
    executor can open. Special strings inside a text become their token, as is the library's
    default; none is added. Null texts count as empty; columns other than the id and the text
    are ignored.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    words = [w for w in frequent_words(docs, frequent) if not any(s in w for s in special_strings(tokenizer))]
    table = docs.sparkSession.sparkContext.broadcast(dict(zip(words, _lengths(tokenizer, words))))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, cached, special = _worker_cache(tokenizer_path)
        cached.learn(table.value)
        for part in parts:
            counts = []
            for texts in batches(t.as_py() for t in part.column("text")):
                whole = {k for k, t in enumerate(texts) if any(s in t for s in special) or not t.isascii() and MIXED_SPACE.search(t)}
                cut = [[] if k in whole else SPACED_WORDS.findall(t) for k, t in enumerate(texts)]
                length = cached.results(cut)
                counts += [len(own.encode(texts[k].decode(), add_special_tokens=False)) if k in whole else sum(map(length, c)) for k, c in enumerate(cut)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("n_bytes"), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    rows = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.col("text").cast("binary").alias("text"),
    )
    return rows.mapInArrow(count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint").withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
