"""Benchmark passages in documents, found by spaced seeds and confirmed word by word.

A spaced seed is a fixed mask over neighbouring words: only the selected places are hashed, so a
changed word at an ignored place still gives the same hash. Seeds of all benchmark passages are
joined with the seeds at every word of every document. Around each hit the passage and the document
are laid side by side, and the pair counts when enough words agree, whatever was substituted.

Documents are never shuffled. The benchmark is the small side: it is broadcast in blocks of bounded
size, and documents are read once for each block. Long texts are cut into overlapping pieces first, and
a hit holds only the words around it, so a long text with many hits needs no more memory than a short one.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclf.llm.selection import without_ids

#: Selected places within a span: masks by the least number of words of the passages they serve.
#: Passages of fewer than eight words are looked up whole. For longer ones, every way to substitute
#: as many words as AGREE allows leaves the selected places of some mask unchanged somewhere.
MASKS = {n: (tuple(range(n)),) for n in range(1, 8)} | {
    8: ((0, 1, 2, 3), (0, 1, 2, 4)),
    16: ((0, 1, 3, 4, 5, 6), (0, 1, 3, 9, 10, 11), (0, 1, 2, 4, 8, 11)),
}
#: Neighbouring words compared, and the share of them that must agree.
COMPARED, AGREE = 20, 0.8
#: Passages are cut into overlapping pieces of this many words, so that no row is large.
PIECE = 100
#: Places of a document whose hits are looked up together.
PLACES = 200
#: Benchmark words broadcast at once.
BLOCK_WORDS = 500_000


def plain_words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _seeds(words: Column, place: Column, masks: Iterable[tuple[int, ...]]) -> Column:
    """One hash per mask of the span that begins at ``place``, null where it does not fit."""
    return F.array(
        *(
            F.when(F.get(words, place + mask[-1]).isNotNull(), F.xxhash64(F.lit(sum(1 << k for k in mask)), *(F.get(words, place + k) for k in mask)))
            for mask in masks
        )
    )


def _with_seeds(rows: DataFrame, masks: Iterable[tuple[int, ...]], places: Column | None = None) -> DataFrame:
    """A row for every seed at every place of ``words``, or at the given ones."""
    places = F.sequence(F.lit(0), F.size("words") - 1) if places is None else places
    placed = rows.where(F.size("words") > 0).withColumn("place", F.explode(places))
    return placed.withColumn("seed", F.explode(_seeds(F.col("words"), F.col("place"), masks))).where("seed IS NOT NULL")


def _text_seeds(docs: DataFrame, masks: Iterable[tuple[int, ...]]) -> DataFrame:
    """``(doc_id, total, place, seed, near, at)``: every seed of every document.

    ``total`` counts the document's words; ``near`` holds the words that may be compared around the
    seed, which begins at its index ``at``.
    """
    texts = docs.select("doc_id", plain_words(F.col("text")).alias("all"))
    starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("all") - 1), F.lit(PLACES))
    piece = lambda s: F.struct(s.alias("start"), F.slice("all", F.greatest(F.lit(1), s - COMPARED + 2), F.lit(PLACES + 2 * COMPARED)).alias("words"))
    # The outer form, since the inner one would split the text again to leave out empty ones.
    pieces = texts.select("doc_id", F.size("all").alias("total"), F.explode_outer(F.transform(starts, piece)).alias("p")).select("doc_id", "total", "p.*")
    before = F.least(F.col("start"), F.lit(COMPARED - 1))
    places = F.sequence(before, F.least(before + PLACES, F.size("words")) - 1)
    at = F.least(F.col("place"), F.lit(COMPARED - 1))
    return _with_seeds(pieces, masks, places).select(
        "doc_id", "total", (F.col("start") - before + F.col("place")).alias("place"), "seed",
        F.slice("words", F.col("place") - at + 1, at + COMPARED).alias("near"), at.alias("at"),
    )


def benchmark_pieces(benchmark: DataFrame) -> DataFrame:
    """``(item_id, piece, piece_words)``: the passages' words in overlapping pieces."""
    step = PIECE - COMPARED
    items = benchmark.select("item_id", plain_words(F.col("text")).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("all") - COMPARED - 1), F.lit(step))
    return items.select("item_id", "all", F.explode(starts).alias("piece")).select(
        "item_id", "piece", F.slice("all", F.col("piece") + 1, PIECE).alias("piece_words")
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, matched, first_word, last_word)`` for every leaked passage.

    ``matched`` is the largest number of agreeing words among :data:`COMPARED` neighbouring ones (or
    the whole passage, if shorter); the places are those of the first and last compared word in the
    document. Passages of fewer than eight words match only where all their words agree. Passages
    and texts without words, nulls among them, match nothing. Rows that share an id, or have none,
    give one result together. Other columns are ignored.
    """
    pieces = benchmark_pieces(benchmark)
    served = F.greatest(F.lit(0), *(F.when(F.size("piece_words") >= least, least) for least in MASKS))
    total, present = pieces.agg(F.sum(F.size("piece_words")), F.collect_set(served)).first()
    blocks = (total or 0) // BLOCK_WORDS + 1
    present = sorted(present) or [1]
    masks = list(dict.fromkeys(mask for least in present for mask in MASKS[least]))
    texts = _text_seeds(docs, masks)
    found = []
    for block in range(blocks):
        some = pieces.where(F.pmod(F.xxhash64("item_id", "piece"), F.lit(blocks)) == block)
        seeds = reduce(
            DataFrame.unionByName,
            (_with_seeds(some.where(served == least).withColumnRenamed("piece_words", "words"), MASKS[least]) for least in present),
        ).select("seed", "item_id", "piece", F.col("place").alias("piece_place"))
        hits = texts.join(F.broadcast(seeds), "seed").join(F.broadcast(some), ["item_id", "piece"])
        found.append(_confirmed(hits))
    leaks = reduce(DataFrame.unionByName, found)
    return leaks.groupBy("doc_id", "item_id").agg(
        F.max("matched").alias("matched"), F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word")
    )


def _confirmed(hits: DataFrame) -> DataFrame:
    """The hits around which enough words agree, in any stretch of compared words that holds the hit."""
    length, shift = F.size("piece_words"), F.col("place") - F.col("piece_place")
    width = F.least(length, F.lit(COMPARED))
    starts = F.sequence(F.greatest(F.lit(0), F.col("piece_place") - COMPARED + 1), F.least(F.col("piece_place"), length - width))
    agree = lambda k: F.get("piece_words", k) == F.get("near", k - F.col("piece_place") + F.col("at"))
    compared = F.transform(
        starts, lambda k: F.struct(F.size(F.filter(F.sequence(k, k + width - 1), agree)).alias("matched"), k.alias("from"))
    )
    least = F.when(length < 8, length).otherwise(AGREE * width)
    return (
        hits.withColumn("good", F.filter(compared, lambda c: c["matched"] >= least))
        .where(F.size("good") > 0)
        .select(
            "doc_id", "item_id", F.array_max("good.matched").alias("matched"),
            F.greatest(F.lit(0), F.array_min("good.from") + shift).alias("first_word"),
            (F.least(F.col("total"), F.array_max("good.from") + width + shift) - 1).alias("last_word"),
        )
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no passage of the benchmark. Rows without an id go together."""
    return without_ids(docs, find_leaks(docs, benchmark))
