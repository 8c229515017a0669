"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tabclf.llm import search


def plainly(texts, items, top):
    terms = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    bags = {k: Counter(terms(t)) for k, t in texts.items()}
    bags = {k: b for k, b in bags.items() if b}
    number, length = len(bags), sum(sum(b.values()) for b in bags.values())
    held = Counter(w for b in bags.values() for w in b)
    out = []
    for item, text in items.items():
        scored = []
        for k, b in bags.items():
            m = 100 - 50 + 50 * sum(b.values()) * number // length
            score = sum(
                math.floor(1000 * math.log((2 * number + 2) / (2 * held[w] + 1))) * (10**9 * b[w] // (1000 * b[w] + 20 * m))
                for w in set(terms(text)) if b[w]
            )
            if score > 0:
                scored.append((-score, k))
        out += [(item, rank, k, -s) for rank, (s, k) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.fixture()
def texts():
    draw = random.Random(2)
    vocabulary = [f"w{k}" for k in range(60)] + ["Ünder", "ünder", "THE", "the", "naïve", "x9"]
    made = {k: draw.choice([" ", "-", "\n", "_"]).join(draw.choices(vocabulary, k=draw.randint(1, 40))) for k in range(400)}
    copies = {1000 - k: made[k % 3] for k in range(90)}
    return made | copies | {2000: None, 2001: "", 2002: "...", 2003: "w1 " * 5000}


@pytest.mark.parametrize("top,hits", [(50, search.HITS), (7, 20)])
def test_ranks_equal_scoring_every_document(spark, texts, monkeypatch, top, hits):
    monkeypatch.setattr(search, "HITS", hits)
    monkeypatch.setattr(search, "ITEMS", 2)
    items = {"a": "w1 w2, w3", "b": "THE Ünder!", "c": texts[0], "d": "unseen", "e": "", "f": None, "g": "w5"}
    docs = spark.createDataFrame([(k, t, 0) for k, t in texts.items()], "doc_id long, text string, score int").repartition(4)
    asked = spark.createDataFrame([(k, t, 0) for k, t in items.items()], "item_id string, text string, doc_id int")
    assert sorted(map(tuple, search.ranked_documents(docs, asked, top).collect())) == plainly(texts, items, top)


def test_empty_tables_give_no_ranks(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.ranked_documents(docs.limit(0), asked).collect() == []
    assert search.ranked_documents(docs, asked.limit(0)).collect() == []
    twice = docs.unionByName(docs).unionByName(spark.createDataFrame([(None, "a c")], docs.schema))
    assert [(r["rank"], r["doc_id"]) for r in search.ranked_documents(twice, asked).orderBy("rank").collect()] == [(1, None), (2, 1), (3, 1)]
