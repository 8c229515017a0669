"""Bounded samples of labelled documents for fitting classifiers, and score calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: Column, divisor: int) -> Column:
    """``crc32`` of the decimal document id modulo ``divisor``: a fixed held-out key."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_chars: int = 100_000
) -> tuple[list[bytes], np.ndarray]:
    """Texts and 0/1 labels of at most ``per_class`` documents of each class.

    Documents are taken in the order of a hash of their id, so reruns agree. Rows without an
    id or label are skipped, and so are texts of more than ``max_chars`` characters, which
    bounds what reaches the driver. The ids are at most ``2 * per_class`` rows, so they are
    broadcast and the texts are read in one scan without a shuffle.
    """
    known = labels.select(F.col("doc_id"), F.col(label).cast("int").alias("y")).where(
        F.col("doc_id").isNotNull() & F.col("y").isin(0, 1)
    )
    chosen = None
    for y in (0, 1):
        some = known.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = some if chosen is None else chosen.unionByName(some)
    rows = (
        docs.select("doc_id", F.col("text").cast("binary").alias("text"))
        .where(F.length("text") <= max_chars)
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "text", "y")
        .collect()
    )
    rows.sort(key=lambda r: (r["doc_id"], bytes(r["text"]), r["y"]))
    return [bytes(r["text"]) for r in rows], np.array([r["y"] for r in rows], dtype=np.int64)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -60, 60)))


def calibrated(margins: np.ndarray, y: np.ndarray, at: float = 0.7, caution: float = 1.0) -> tuple[float, float]:
    """Scale and shift that turn margins into logits whose score ``at`` is the best cut.

    The cut maximises the sum of both classes' recall on the given documents, in which class 0
    counts ``caution`` times; between equally
    good cuts the widest gap is taken, at a third of its width above the lower class: unseen
    documents of the higher class tend to fall short of those that were fitted.
    """
    goal = np.log(at / (1 - at))
    if len(set(y.tolist())) < 2:
        return 1.0, 0.0
    order = np.argsort(margins, kind="stable")
    m, t = margins[order], y[order]
    below = caution * np.concatenate([[0], np.cumsum(t == 0)]) / max(1, (t == 0).sum())
    above = 1 - np.concatenate([[0], np.cumsum(t == 1)]) / max(1, (t == 1).sum())
    edges = np.concatenate([[m[0] - 1e-3], m, [m[-1] + 1e-3]])
    gaps = np.diff(edges)
    good = below + above
    best = np.flatnonzero((good >= good.max() - 1e-12) & (gaps >= 0))
    k = best[np.argmax(gaps[best])]
    cut = edges[k] + (edges[k + 1] - edges[k]) / 3
    spread = max(1e-6, m[t == 1].mean() - m[t == 0].mean())
    scale = 6.0 / spread
    return float(scale), float(goal - scale * cut)
