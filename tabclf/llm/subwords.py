"""Document quality from supervised subword embeddings.

Every word, every pair of neighbouring words and every character n-gram of a text is hashed to
a bucket with a learned vector. The vectors are averaged per document and a softmax layer turns
the average into class probabilities; stochastic gradient descent in numpy fits both. A pair's
hash is the exclusive-or of its words' hashes, so a word that follows itself falls into one
bucket whatever the word is, and repetition can be learned.

Averaging and the output layer are linear up to the softmax. For scoring, each bucket's vector
is therefore multiplied into the output layer once, and a document needs one number per feature.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclf.llm.training import calibrated, labelled_sample, remainder, sigmoid
from tabclf.llm.wordhash import Hashed, groups, joined

CHARACTER_NGRAMS = (2, 4)


@dataclass(frozen=True)
class SubwordModel:
    """``weights[bucket]`` is the learned margin of a feature; the document margin is their mean."""

    weights: np.ndarray
    scale: float
    shift: float

    def scores(self, texts: Iterable[bytes | None]) -> np.ndarray:
        means = []
        for group in groups(texts):
            total, count = np.zeros(len(group)), np.zeros(len(group))
            for buffer, offsets in joined(group):
                for buckets, begins, ends in _features(buffer, offsets, len(self.weights)):
                    running = np.zeros(len(buckets) + 1)
                    np.cumsum(self.weights[buckets], dtype=np.float64, out=running[1:])
                    total += running[ends] - running[begins]
                    count += ends - begins
            means.append(total / np.maximum(count, 1))
        margins = np.concatenate(means) if means else np.zeros(0)
        return sigmoid(self.scale * margins + self.shift)


def _features(h: Hashed, offsets: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Feature buckets of a buffer, with each text's first and last place among them.

    ``size`` is a power of two. The kinds of feature get different buckets for the same hash.
    """
    mask = np.uint64(size - 1)
    stops = np.append(offsets[1:] - 1, len(h.data))
    words = h.words()
    begins, ends = np.searchsorted(h.begins, offsets), np.searchsorted(h.begins, stops)
    yield ((words & mask).astype(np.int64), begins, ends)
    if len(words) > 1:
        pairs = ((words[1:] ^ words[:-1]) >> np.uint64(20)) & mask
        yield pairs.astype(np.int64), np.minimum(begins, len(pairs)), np.maximum(begins, ends - 1).clip(max=len(pairs))
    starts = np.flatnonzero((h.data & 0xC0) != 0x80)
    first, last = np.searchsorted(starts, offsets), np.searchsorted(starts, stops)
    starts = np.append(starts, len(h.data))
    for n in CHARACTER_NGRAMS:
        if len(starts) > n:
            grams = (h.ranges(starts[:-n], starts[n:]) >> np.uint64(8 * n)) & mask
            yield grams.astype(np.int64), np.minimum(first, len(grams)), np.maximum(first, last - n + 1).clip(max=len(grams))


def _counted(texts: list[bytes], size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct buckets of each text and their shares among the text's features."""
    found = []
    for text in texts:
        parts = [b[i[0] : j[0]] for h, at in joined([text]) for b, i, j in _features(h, at, size)]
        buckets, counts = np.unique(np.concatenate(parts), return_counts=True)
        found.append((buckets, (counts / max(1, counts.sum())).astype(np.float32)))
    return found


def fit_subwords(
    texts: list[bytes],
    y: np.ndarray,
    buckets: int = 1 << 17,
    dimensions: int = 8,
    epochs: int = 12,
    rate: float = 2.0,
    seed: int = 7,
) -> SubwordModel:
    """Fit on all texts but every fourth, which calibrate the score.

    Both classes weigh the same. Without two classes every document gets the one class's score.
    """
    if len(set(y.tolist())) < 2:
        return SubwordModel(np.zeros(buckets, dtype=np.float32), 1.0, 3.0 if len(y) and y[0] == 1 else -3.0)
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.01, (buckets, dimensions)).astype(np.float32)
    output = rng.normal(0, 1.0, (dimensions, 2)).astype(np.float32)
    rows = _counted(texts, buckets)
    order = rng.permutation(len(rows))
    held = order[np.arange(len(order)) % 4 == 0]
    train = order[np.arange(len(order)) % 4 != 0]
    weight = len(train) / (2.0 * np.maximum(1, np.bincount(y[train], minlength=2)))
    steps = epochs * len(train)
    done = 0
    for _ in range(epochs):
        for k in rng.permutation(train):
            found, share = rows[k]
            if not len(found):
                continue
            step = rate * weight[y[k]] * (1 - done / steps)
            done += 1
            mean = share @ vectors[found]
            z = mean @ output
            p = np.exp(z - z.max())
            p /= p.sum()
            p[y[k]] -= 1
            back = output @ p
            output -= 0.05 * step * np.outer(mean, p)
            # Shares are small; dividing by their norm makes a step as large for a long text as for a short one.
            vectors[found] -= step * np.outer(share / (share @ share) ** 0.5, back)
    weights = vectors @ (output[:, 1] - output[:, 0])
    margins = np.array([share @ weights[found] for found, share in rows])
    return SubwordModel(weights.astype(np.float32), *calibrated(margins[held], y[held]))


def score_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", threshold: float = 0.7, per_class: int = 1500
) -> DataFrame:
    """Score every text: ``(doc_id, held_out, score, predicted)``, one row per input row.

    The model is fitted on a bounded sample (``per_class`` documents of each class) of the
    labelled rows whose ``crc32(doc_id) mod 4`` is not 2; the others are marked ``held_out``.
    Null and empty texts get the score of a text without features; other columns are ignored.
    """
    model = _fitted(docs, labels, label, per_class)
    return with_scores(docs, model).select(
        "doc_id",
        F.coalesce(remainder(F.col("doc_id"), 4) == 2, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def _fitted(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> SubwordModel:
    seen = labels.where(remainder(F.col("doc_id"), 4) != 2)
    return fit_subwords(*labelled_sample(docs, seen, label, per_class))


def keep_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", threshold: float = 0.7, per_class: int = 1500
) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, fitted as in :func:`score_quality`.

    Rows are filtered where they are read: no text is shuffled and every column stays as it is.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_fitted(docs, labels, label, per_class))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_py() for t in batch.column("text").cast(pa.binary()))
            yield batch.filter(pa.array(shared.value.scores(texts) >= threshold))

    return docs.mapInArrow(keep, docs.schema)


def with_scores(docs: DataFrame, model) -> DataFrame:
    """``(doc_id, score)`` of every row by a model with a ``scores(texts)`` method.

    The model travels to the executors once as a broadcast; its size does not depend on the data.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema["doc_id"].dataType

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_py() for t in batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(shared.value.scores(texts), pa.float64())], ["doc_id", "score"]
            )

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(score, f"doc_id {kind.simpleString()}, score double")
