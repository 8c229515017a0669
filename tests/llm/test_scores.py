"""Held-out accuracy of the classifiers on labelled documents."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from tabclf.llm import subwords, toxicity, wordhash
from tabclf.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = f"{data_root}/sf0.1"
    return read_table(spark, folder, "documents"), read_table(spark, folder, "labels")


def held_out(scored, labels, label, divisor, rest, least):
    rows = scored.join(labels, "doc_id").collect()
    held = [r for r in rows if zlib.crc32(str(r["doc_id"]).encode()) % divisor == rest]
    assert held and all(r["held_out"] for r in held) and sum(r["held_out"] for r in rows) == len(held)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.7) for r in rows)
    assert np.mean([r["predicted"] == r[label] for r in held]) >= least


def test_quality(tables):
    docs, labels = tables
    held_out(subwords.score_quality(docs, labels), labels, "quality", 4, 2, 0.97)


def test_toxicity(tables):
    docs, labels = tables
    held_out(toxicity.score_toxicity(docs, labels), labels, "toxic", 3, 1, 0.94)


@pytest.mark.parametrize("score", [subwords.score_quality, toxicity.score_toxicity])
def test_odd_rows(spark, score):
    docs = spark.createDataFrame([(1, None, 0.5), (None, "", 0.5), (2, "a " * 700_000, 0.5), (2, "a", 0.5)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1, 0), (None, 1, 1), (2, None, None)], "doc_id long, quality int, toxic int")
    assert sorted(str(r["doc_id"]) for r in score(docs, labels).collect()) == ["1", "2", "2", "None"]
    assert score(docs.limit(0), labels.limit(0)).collect() == []


def test_windows_cross_the_cuts_of_a_long_text(monkeypatch):
    """With the number of distinct words as a window's margin, a passage at a cut counts as a whole."""
    net = toxicity.GatedNetwork()
    monkeypatch.setattr(net, "forward", lambda x, index: np.array([len(set(row)) for row in index.tolist()]))
    filler, passage = b"a" * 63 + b" ", b"b c d e f g h i "
    text = filler * (wordhash.BUFFER_BYTES // len(filler) - 1) + b"a" * 55 + b" " + passage + filler * 100
    assert net.scores([text])[0] == pytest.approx(toxicity.sigmoid(np.array([10.0]))[0], abs=1e-9)


def test_gradients_of_the_recurrent_network():
    """Backward pass against finite differences."""
    rng = np.random.default_rng(0)
    net = toxicity.GatedNetwork()
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    x = rng.normal(size=(5, toxicity.WORD_SIZE + toxicity.RUN_SIZE)).astype(np.float32)
    index = np.array([[0, 1, 2, 5], [3, 4, 0, 1]])
    weigh = np.array([1.0, -0.5])
    _, kept = net.forward(x, index, keep=True)
    found, to_x = net.gradients(x, index, weigh, kept)
    for name, place in (("state_f", (1, 2)), ("in_b", (3, 9)), ("attention", (2,)), ("output", (5,)), ("bias_f", (20,))):
        sums = []
        for step in (1e-2, -2e-2):
            net.p[name][place] += step
            sums.append(weigh @ net.forward(x, index))
        net.p[name][place] += 1e-2
        assert found[name][place] == pytest.approx((sums[0] - sums[1]) / 2e-2, abs=2e-3)
    assert to_x.shape == x.shape
