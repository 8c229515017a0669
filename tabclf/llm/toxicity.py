"""Toxicity of whole texts by a bidirectional gated recurrent network over words and characters.

A text is cut into overlapping windows of words, each starting half a window after the last. A
word enters the network as its own learned vector joined with the mean of the vectors of its
beginnings and character runs, so unknown inflections and spellings still carry information. Two gated recurrent layers read
each window forwards and backwards, attention weighs their states, and a linear layer gives the
window's margin. The text's margin is that of its worst window, so a single passage is enough.

The network is trained in numpy. Only documents are labelled, so each step trains on the windows
that decide a document's score. For scoring, the input part of every gate is computed once per
distinct word of a buffer; the recurrence then only gathers and adds.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclf.llm.subwords import with_scores
from tabclf.llm.training import calibrated, labelled_sample, remainder, sigmoid
from tabclf.llm.wordhash import NOT_ALPHANUMERIC, Hashed, groups, joined

WINDOW, STRIDE = 20, 10
WORDS, RUNS = 1 << 15, 1 << 16
#: Bytes of a word's beginnings that count among its character runs.
BEGINNINGS = np.arange(3, 8)
WORD_SIZE, RUN_SIZE, STATE = 8, 8, 8
#: A word or run seen in fewer training documents has no vector of its own.
LEAST_DOCUMENTS = 3
BUFFER = 1 << 18


def _words(h: Hashed) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of a buffer: their buckets, character-run buckets, where each word's runs
    begin, and for each word of the text its place among the distinct ones."""
    _, first, place = np.unique(words := h.words(), return_index=True, return_inverse=True)
    begins, ends = h.begins[first], h.ends[first]
    extra = len(BEGINNINGS)
    sizes = ends - begins + extra
    at = np.cumsum(sizes) - sizes
    start = np.arange(sizes.sum()) - np.repeat(at - begins + extra, sizes)
    runs = np.zeros(len(start), dtype=np.uint64)
    inner = start >= np.repeat(begins, sizes)
    runs[inner] = h.ranges(start[inner], np.minimum(start[inner] + 3, np.repeat(ends, ends - begins)))
    heads = h.ranges(np.repeat(begins, extra), np.minimum(begins[:, None] + BEGINNINGS, ends[:, None]).ravel())
    runs[~inner] = heads >> np.uint64(20)
    return (words[first] % WORDS).astype(np.int64), (runs % RUNS).astype(np.int64), at, place


def _windows(firsts: np.ndarray, counts: np.ndarray, pad: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions of every window (``pad`` where a short text ends) and each window's text."""
    each = np.maximum(1, -(-(counts - WINDOW) // STRIDE) + 1) * (counts > 0)
    text = np.repeat(np.arange(len(counts)), each)
    k = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
    start = np.minimum(k * STRIDE, np.maximum(0, counts[text] - WINDOW))
    inside = start[:, None] + np.arange(WINDOW)
    return np.where(inside < counts[text][:, None], firsts[text][:, None] + inside, pad), text


class GatedNetwork:
    """The parameters and both directions of computation."""

    def __init__(self, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        size = WORD_SIZE + RUN_SIZE
        draw = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
        self.p = {"words": draw(0.05, WORDS, WORD_SIZE), "runs": draw(0.05, RUNS, RUN_SIZE)}
        for way in "fb":
            self.p |= {f"in_{way}": draw(0.3, size, 3 * STATE), f"bias_{way}": np.zeros(3 * STATE, np.float32)}
            self.p[f"state_{way}"] = draw(0.3, STATE, 3 * STATE)
        self.p |= {"attention": draw(0.3, 2 * STATE), "output": draw(0.3, 2 * STATE), "level": np.zeros(1, np.float32)}
        self.scale, self.shift = 1.0, 0.0

    def inputs(self, words: np.ndarray, runs: np.ndarray, at: np.ndarray) -> np.ndarray:
        """One input row per distinct word."""
        sizes = np.diff(np.append(at, len(runs)))
        spelling = np.add.reduceat(self.p["runs"][runs], at, axis=0) / sizes[:, None] if len(at) else np.zeros((0, RUN_SIZE))
        return np.concatenate([self.p["words"][words], spelling], axis=1).astype(np.float32)

    def forward(self, x: np.ndarray, index: np.ndarray, keep: bool = False):
        """Margins of the windows in ``index``, whose entries are rows of ``x`` or ``len(x)`` for none."""
        n, steps = index.shape
        states = np.zeros((2, steps, n, STATE), np.float32)
        saved = []
        for d, way in enumerate("fb"):
            gates = np.zeros((len(x) + 1, 3 * STATE), np.float32)
            gates[:-1] = x @ self.p[f"in_{way}"] + self.p[f"bias_{way}"]
            gates[-1, :STATE] = 40.0  # an absent word leaves the state as it is
            h, matrix = np.zeros((n, STATE), np.float32), self.p[f"state_{way}"]
            for t in range(steps) if way == "f" else reversed(range(steps)):
                g, u = gates[index[:, t]], h @ matrix
                zr = g[:, : 2 * STATE] + u[:, : 2 * STATE]
                np.negative(zr, out=zr)
                np.exp(np.minimum(zr, 60, out=zr), out=zr)
                zr += 1
                np.reciprocal(zr, out=zr)
                z, r, un = zr[:, :STATE], zr[:, STATE:], u[:, 2 * STATE :]
                c = np.tanh(g[:, 2 * STATE :] + r * un)
                if keep:
                    saved.append((d, t, h, z, r, un, c))
                h = c + z * (h - c)
                states[d, t] = h
        both = np.concatenate([states[0], states[1]], axis=2)
        e = np.where(index.T < len(x), both @ self.p["attention"], -1e9)
        a = np.exp(e - e.max(axis=0))
        a /= a.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", a, both)
        margin = pooled @ self.p["output"] + self.p["level"][0]
        return (margin, (both, a, pooled, saved)) if keep else margin

    def gradients(self, x: np.ndarray, index: np.ndarray, wrong: np.ndarray, kept) -> tuple[dict, np.ndarray]:
        """Gradients of the parameters above the inputs, and of the input rows."""
        both, a, pooled, saved = kept
        g = {"output": pooled.T @ wrong, "level": wrong.sum(keepdims=True)}
        back = wrong[:, None] * self.p["output"]
        to_a = np.einsum("nh,tnh->tn", back, both)
        to_e = a * (to_a - (a * to_a).sum(axis=0))
        g["attention"] = np.einsum("tn,tnh->h", to_e, both)
        to_both = a[:, :, None] * back + to_e[:, :, None] * self.p["attention"]
        to_x = np.zeros_like(x)
        carried = {0: 0.0, 1: 0.0}
        rows = {d: np.zeros((len(x) + 1, 3 * STATE), np.float32) for d in (0, 1)}
        g |= {f"state_{way}": np.zeros_like(self.p[f"state_{way}"]) for way in "fb"}
        for d, t, h, z, r, un, c in reversed(saved):
            way = "fb"[d]
            to_h = to_both[t][:, d * STATE : (d + 1) * STATE] + carried[d]
            to_c = to_h * (1 - z) * (1 - c * c)
            to_z = to_h * (h - c) * z * (1 - z)
            to_r = to_c * un * r * (1 - r)
            to_u = np.concatenate([to_z, to_r, to_c * r], axis=1)
            np.add.at(rows[d], index[:, t], np.concatenate([to_z, to_r, to_c], axis=1))
            g[f"state_{way}"] += h.T @ to_u
            carried[d] = to_h * z + to_u @ self.p[f"state_{way}"].T
        for d, way in enumerate("fb"):
            own = rows[d][:-1]
            g |= {f"in_{way}": x.T @ own, f"bias_{way}": own.sum(axis=0)}
            to_x += own @ self.p[f"in_{way}"].T
        return g, to_x

    def scores(self, texts: Iterable[bytes | None]) -> np.ndarray:
        """One score per text; a text without words scores 0."""
        found = []
        for group in groups(texts, BUFFER):
            worst = np.full(len(group), -np.inf)
            lowered = [t.lower() for t in group]
            for h, offsets in joined(lowered, NOT_ALPHANUMERIC, WINDOW):
                if not len(h.begins):
                    continue
                words, runs, at, place = _words(h)
                firsts = np.searchsorted(h.begins, offsets)
                counts = np.diff(np.append(firsts, len(h.begins)))
                index, text = _windows(firsts, counts, len(place))
                margin = self.forward(self.inputs(words, runs, at), np.append(place, len(words))[index])
                np.maximum.at(worst, text, margin)
            found.append(np.where(np.isfinite(worst), sigmoid(self.scale * worst + self.shift), 0.0))
        return np.concatenate(found) if found else np.zeros(0)


def _evidence(documents: list[np.ndarray], y: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each bucket, how far its share of toxic documents exceeds chance, in standard
    deviations; and whether enough documents hold it."""
    counts = np.zeros((2, size))
    for found, label in zip(documents, y):
        counts[label, np.unique(found)] += 1
    total, toxic = counts.sum(axis=0), max(1, (y == 1).sum())
    share = (total + 0.5) / (len(y) + 1)
    return (counts[1] - toxic * share) / np.sqrt(toxic * share * (1 - share)), total >= LEAST_DOCUMENTS


def fit_network(texts: list[bytes], y: np.ndarray, steps: int = 250, batch: int = 32, rate: float = 0.01, seed: int = 3) -> GatedNetwork:
    """Fit by Adam on all texts but every fifth, which calibrate the score.

    One component of each word's and run's vector starts at its evidence in the training documents.
    Without two classes every text with words gets the one class's score.
    """
    net = GatedNetwork(seed)
    if len(set(y.tolist())) < 2:
        net.scale, net.shift = 0.0, 3.0 if len(y) and y[0] == 1 else -3.0
        return net
    rng = np.random.default_rng(seed)
    prepared = []
    for text in texts:
        buffers = [h for h, _ in joined([text.lower()], NOT_ALPHANUMERIC)]
        h = max(buffers, key=lambda b: len(b.begins))
        prepared.append(_words(h) if len(h.begins) else None)
    order = np.array([i for i in rng.permutation(len(texts)) if prepared[i] is not None])
    held, train = order[::5], np.delete(order, np.s_[::5])
    own = {}
    for part, (name, size) in enumerate((("words", WORDS), ("runs", RUNS))):
        evidence, own[name] = _evidence([prepared[i][part] for i in train], y[train], size)
        net.p[name][:, 0] = np.clip(evidence / 3, -1, 3)
        net.p[name][~own[name]] = 0
    weight = len(train) / (2.0 * np.maximum(1, np.bincount(y[train], minlength=2)))
    first = {k: np.zeros_like(v) for k, v in net.p.items()}
    second = {k: np.zeros_like(v) for k, v in net.p.items()}
    step = 0
    while step < steps:
        shuffled = rng.permutation(train)
        for some in np.array_split(shuffled, max(1, len(shuffled) // batch)):
            words, runs, at, index, text = _batch([prepared[i] for i in some])
            x = net.inputs(words, runs, at)
            margin = net.forward(x, index)
            # The windows that decide each text, and as many others of clean texts.
            best = np.lexsort((-margin, text))
            chosen = best[np.flatnonzero(np.diff(text[best], prepend=-1))]
            others = rng.integers(0, len(text), len(chosen))
            chosen = np.concatenate([chosen, others[y[some][text[others]] == 0]])
            label = y[some][text[chosen]]
            margin, kept = net.forward(x, index[chosen], keep=True)
            wrong = ((sigmoid(margin) - label) * weight[label] / len(chosen)).astype(np.float32)
            g, to_x = net.gradients(x, index[chosen], wrong, kept)
            g["words"] = np.zeros_like(net.p["words"])
            np.add.at(g["words"], words, to_x[:, :WORD_SIZE])
            g["runs"] = np.zeros_like(net.p["runs"])
            sizes = np.diff(np.append(at, len(runs)))
            np.add.at(g["runs"], runs, np.repeat(to_x[:, WORD_SIZE:] / sizes[:, None], sizes, axis=0))
            for name, known in own.items():
                g[name][~known] = 0
            step += 1
            for k, v in net.p.items():
                first[k] = 0.9 * first[k] + 0.1 * g[k]
                second[k] = 0.99 * second[k] + 0.01 * g[k] ** 2
                v -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
    raw = net.scores(texts[i] for i in held)
    net.scale, net.shift = calibrated(np.log(raw + 1e-12) - np.log1p(1e-12 - raw), y[held], caution=4.0)
    return net


def _batch(rows: list[tuple]) -> tuple[np.ndarray, ...]:
    """Several prepared texts as one: their distinct words side by side, and all their windows."""
    words = np.concatenate([r[0] for r in rows])
    runs = np.concatenate([r[1] for r in rows])
    ahead = lambda k: np.concatenate([[0], np.cumsum([len(r[k]) for r in rows])[:-1]])
    at = np.concatenate([r[2] + n for r, n in zip(rows, ahead(1))])
    place = np.concatenate([r[3] + n for r, n in zip(rows, ahead(0))])
    counts = np.array([len(r[3]) for r in rows])
    index, text = _windows(np.cumsum(counts) - counts, counts, len(place))
    return words, runs, at, np.append(place, len(words))[index], text


def score_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", threshold: float = 0.7, per_class: int = 1500
) -> DataFrame:
    """Score every whole text: ``(doc_id, held_out, score, predicted)``, one row per input row.

    The network is fitted on a bounded sample (``per_class`` documents of each class) of the
    labelled rows whose ``crc32(doc_id) mod 3`` is not 1; the others are marked ``held_out``.
    Null texts and texts without words score 0; columns other than the id and text are ignored.
    """
    seen = labels.where(remainder(F.col("doc_id"), 3) != 1)
    model = fit_network(*labelled_sample(docs, seen, label, per_class))
    return with_scores(docs, model).select(
        "doc_id",
        F.coalesce(remainder(F.col("doc_id"), 3) == 1, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
