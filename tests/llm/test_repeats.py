"""Repeated strings against a count of every window."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tabclf.llm import repeats


def plainly(texts, length):
    """What is left of each text, by counting every window."""
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[k : k + length] for t in texts for k in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t) + 2, bool)
        for k in range(len(t) - length + 1):
            if seen[t[k : k + length]] > 1:
                gone[k + 1 : k + 1 + length] = True
        kept = bytes(b for b, g in zip(t, gone[1:]) if not g)
        out.append((len(t), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(kept).hexdigest()))
    return out


def odd_texts():
    """Made-up texts that share passages of many lengths, repeat themselves, or are copies."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdé ", k=draw.randint(2, 9))) for _ in range(400)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    common = [prose(60) for _ in range(4)]
    texts = [None, "", "x", "y" * 199, "z" * 200, "w" * 201, "ab" * 300, common[0], common[0]]
    for k in range(120):
        passage = draw.choice(common)
        low = draw.randint(0, 150)
        texts.append(prose(draw.randint(0, 60)) + passage[low : low + draw.choice([150, 199, 200, 201, 230, 400])] + prose(draw.randint(0, 60)))
    texts += [texts[20], texts[30][:250] + "!" + texts[30][250:], texts[40][3:], prose(3000) + common[1] + prose(10)]
    return texts


@pytest.mark.parametrize("length,group", [(200, repeats.GROUP), (64, repeats.GROUP), (200, 2)])
def test_removed_bytes_equal_a_count_of_all_windows(spark, length, group):
    texts = odd_texts()
    # The extra column is named like a result column.
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, n_spans string").repartition(3)
    got = {r["doc_id"]: r for r in repeats.without_repeats(docs, length, group).collect()}
    for k, want in enumerate(plainly(texts, length)):
        assert tuple(got[k])[2:] == want, k
        assert hashlib.sha256(got[k]["kept"]).hexdigest() == want[3]


def test_rows_without_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a" * 150 + "b" * 150), (None, "a" * 150 + "b" * 150), (None, None)], "doc_id long, text string")
    assert sorted(r["n_removed"] for r in repeats.without_repeats(docs).collect()) == [0, 300, 300]
    assert repeats.without_repeats(docs.limit(0)).collect() == []


def test_long_texts_are_cut_without_losing_windows(monkeypatch):
    monkeypatch.setattr(repeats, "PART", 1000)
    text = bytes(random.Random(1).choices(b"abc", k=5000))
    covered = []
    for _, shifts, parts in repeats._parts([text, b"", b"short"], 200):
        owner, start, windows, *_ = repeats.pieces_of(parts, 200)
        covered += [s + k for s, n in zip(start + np.array(shifts)[owner], windows) for k in range(n)]
    assert covered == list(range(4801))


def test_suffix_order_finds_every_repeated_window(monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET", 500)
    draw = np.random.default_rng(3)
    part = draw.integers(97, 99, 700, dtype=np.uint8)
    text = np.concatenate([part, draw.integers(97, 100, 3000, dtype=np.uint8), part[100:], np.full(300, 97, np.uint8)])
    starts = draw.permutation(len(text) - 199)
    seen = Counter(text[k : k + 200].tobytes() for k in starts)
    assert repeats.repeated(text, starts, 200).tolist() == [seen[text[k : k + 200].tobytes()] > 1 for k in starts]
