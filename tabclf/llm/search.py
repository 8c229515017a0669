"""Ranked lexical search of a whole corpus for every item of a query set.

Most documents differ only in words that no item uses. Each document is therefore reduced to its bag:
how often it holds each word of the items, and a factor for its length. Documents with equal bags form a
class; classes are found by hash and told apart by the bags themselves. Every class is scored once, and
only the classes that reach an item's result are expanded to their documents, in order of their ids.

Scores are whole numbers below 2^53, so products of double matrices add them up exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabclf.llm.shuffles import releasing_shuffles
from tabclf.llm.wordcache import batches

#: Letters, digits and everything beyond ASCII belong to words; only A-Z are lower-cased.
_PLAIN = bytes(k if k >= 128 or chr(k).isalnum() else 32 for k in range(256)).lower()
#: Bytes of item texts searched for in one pass over the corpus, and items scored at once.
BLOCK_BYTES, ITEMS = 1 << 22, 256
#: Classes scored at once, and hits of a task held before the lower ones are dropped.
CLASSES, HITS = 500, 200_000


def words(text: bytes) -> list[bytes]:
    return text.translate(_PLAIN).split()


def word_bags(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``(doc_id, n, bag)``: all words of each document, and pairs of a vocabulary number and its count."""
    shared, other = docs.sparkSession.sparkContext.broadcast(vocabulary), len(vocabulary)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for part in parts:
            begin = 0
            for texts in batches(t.as_py() for t in part.column("text")):
                found = [words(t) for t in texts]
                n = np.fromiter(map(len, found), np.int64, len(found))
                ids = np.fromiter((known.get(w, other) for w in chain.from_iterable(found)), np.int64, n.sum())
                pairs, times = np.unique((np.repeat(np.arange(len(n)), n) * (other + 1) + ids)[ids < other], return_counts=True)
                bags = np.stack([pairs % (other + 1), times], axis=1).astype("<u4")
                ends = np.searchsorted(pairs // (other + 1), np.arange(len(n) + 1)) * 8
                packed = pa.Array.from_buffers(pa.large_binary(), len(n), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(bags.tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").slice(begin, len(n)), pa.array(n), packed.cast(pa.binary())], ["doc_id", "n", "bag"]
                )
                begin += len(n)

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(count, f"doc_id {kind}, n bigint, bag binary")


def document_counts(bags: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each word of a vocabulary of ``size`` words; each task adds up its own."""

    def add(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for part in parts:
            flat = np.frombuffer(b"".join(part.column("bag").to_pylist()), "<u4")[::2]
            held += np.bincount(flat, minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(held)), pa.array(held[held > 0])], ["word", "held"])

    total = np.zeros(size, np.int64)
    for r in bags.select("bag").mapInArrow(add, "word bigint, held bigint").groupBy("word").agg(F.sum("held").alias("held")).collect():
        total[r["word"]] = r["held"]
    return total


def _best(hits: pa.Table, top: int) -> pa.Table:
    """Each item's ``top`` hits by falling score, then rising document."""
    keys = [("item", "ascending"), ("score", "descending"), ("first", "ascending")]
    hits = hits.take(pc.sort_indices(hits, sort_keys=keys, null_placement="at_start")).combine_chunks()
    item = hits.column("item").to_numpy()
    return hits.filter(pa.array(np.arange(len(item)) - np.searchsorted(item, item) < top))


def _scored(classes: DataFrame, items: list[np.ndarray], weights: np.ndarray, top: int) -> DataFrame:
    """``(item, score, first, h)``: every task's best classes of each item."""
    shared = classes.sparkSession.sparkContext.broadcast((items, weights))
    kind = classes.schema["first"].dataType.simpleString()

    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value
        blocks = []
        for begin in range(0, len(items), ITEMS):
            some = items[begin : begin + ITEMS]
            used = np.unique(np.concatenate(some))
            holds = np.zeros((len(used), len(some)))
            for k, terms in enumerate(some):
                holds[np.searchsorted(used, terms), k] = 1
            column = np.full(len(weights), -1)
            column[used] = np.arange(len(used))
            blocks.append((begin, column, holds))
        least, held, waiting = np.ones(len(items)), [], 0
        for part in chain.from_iterable((p.slice(k, CLASSES) for k in range(0, len(p), CLASSES)) for p in parts):
            bags = part.column("bag").to_pylist()
            word, times = np.frombuffer(b"".join(bags), "<u4").reshape(-1, 2).astype(np.int64).T
            owner = np.repeat(np.arange(len(bags)), [len(b) // 8 for b in bags])
            value = weights[word] * (1_000_000_000 * times // (1000 * times + 20 * part.column("m").to_numpy()[owner]))
            for begin, column, holds in blocks:
                at, own = column[word], np.zeros((len(bags), len(holds)))
                own[owner[at >= 0], at[at >= 0]] = value[at >= 0]
                scores = own @ holds
                which, item = np.nonzero(scores >= least[begin : begin + ITEMS])
                row = pa.array(which)
                held.append(pa.table({
                    "item": pa.array(item + begin), "score": pa.array(scores[which, item].astype(np.int64)),
                    "first": part.column("first").take(row), "h": part.column("h").take(row),
                }))
                waiting += len(which)
            if waiting > HITS:
                kept = _best(pa.concat_tables(held), top)
                number, places = np.unique(kept.column("item").to_numpy(), return_index=True)
                full = np.diff(np.append(places, len(kept))) == top
                least[number[full]] = kept.column("score").to_numpy()[places[full] + top - 1]
                held, waiting = [kept], 0
        if held:
            yield from _best(pa.concat_tables(held), top).to_batches()

    return classes.select("m", "bag", "first", "h").mapInArrow(score, f"item bigint, score bigint, first {kind}, h bigint")


def _top(rows: DataFrame, by: list[str], order: list, top: int) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= top)


@releasing_shuffles
def ranked_documents(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` best documents of each row of ``items``.

    A word found in ``held`` of N documents weighs ``floor(1000 ln((2 N + 2) / (2 held + 1)))``, and each
    word of an item adds its weight times ``10^9 tf div (1000 tf + 20 m)``, where ``m`` is 50 plus 50 times
    the document's length over the mean length. Equal scores are ranked by rising id, null ids first;
    documents without any word of the item are left out. Null and empty texts match nothing and do not
    count. Repeated rows are ranked one by one. Other columns are ignored.
    """
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    found = [
        _ranked(docs, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block), top) for block in range(blocks)
    ]
    return reduce(DataFrame.unionByName, found)


def _ranked(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    some = [(r["item_id"], sorted(set(words(r["text"])))) for r in items.select("item_id", F.col("text").cast("binary").alias("text")).where("text IS NOT NULL").collect()]
    some = [(item, terms) for item, terms in some if terms]
    vocabulary = {w: k for k, w in enumerate(sorted(set(chain.from_iterable(terms for _, terms in some))))}
    bags = word_bags(docs, vocabulary).where("n > 0").checkpoint()
    total, length = bags.agg(F.count("*"), F.sum("n")).first()
    held = document_counts(bags, len(vocabulary)).tolist()
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * k + 1))) for k in held], np.int64)

    bags = bags.where(F.length("bag") > 0).withColumn("m", F.expr(f"50 + (50 * n * {total}L) div {length or 1}L")).withColumn("h", F.xxhash64("m", "bag"))
    classes = bags.groupBy("h", "m", "bag").agg(F.min(F.struct("doc_id"))["doc_id"].alias("first"))
    scored = _scored(classes, [np.array([vocabulary[w] for w in terms]) for _, terms in some], weights, top)
    winners = _top(scored, ["item"], [F.desc("score"), "first"], top).drop("rank").checkpoint()

    # At most ``top`` hashes for each item of the block are broadcast.
    members = bags.join(F.broadcast(winners.select("h").distinct()), "h", "left_semi")
    own = Window.partitionBy("h", "m", "bag").orderBy("doc_id")
    members = members.select("h", "doc_id", F.first("doc_id").over(own).alias("least"), F.row_number().over(own).alias("place")).where(F.col("place") <= top)
    hits = winners.withColumnRenamed("h", "hash").join(members, (F.col("hash") == F.col("h")) & F.col("first").eqNullSafe(F.col("least")))
    names = docs.sparkSession.createDataFrame([(k, item) for k, (item, _) in enumerate(some)], f"item bigint, item_id {items.schema['item_id'].dataType.simpleString()}")
    ranked = _top(hits.select("item", "doc_id", "score"), ["item"], [F.desc("score"), "doc_id"], top)
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
