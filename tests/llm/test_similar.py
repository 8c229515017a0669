"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from tabclf.llm import signaturetrees
from tabclf.llm.components import connected_components


def all_pairs(rows, n, percent):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
    group = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    return {k: (len(sets[k]), group[k]) for k in sets}


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    vocabulary = [f"w{k}" for k in range(400)]
    passage = " ".join(draw.choices(vocabulary, k=25))
    rows = [(0, None), (1, ""), (2, "One"), (3, "one "), (4, "ONE two"), (5, "É one two"), (6, "é one two")]
    for _ in range(25):
        words = draw.choices(vocabulary, k=draw.choice([12, 40, 150, 600]))
        for changes in (0, 0, 1, 2, 4, 9):
            copy = list(words)
            for place in draw.sample(range(len(copy)), changes):
                copy[place] = draw.choice(vocabulary)
            rows.append((len(rows), " ".join(copy) + (" " + passage if draw.random() < 0.5 else "")))
    return rows


@pytest.mark.parametrize("block", [signaturetrees.BLOCK_MEMBERS, 5_000])
@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_equals_all_pairs(spark, rows, n, percent, block, monkeypatch):
    monkeypatch.setattr(signaturetrees, "BLOCK_MEMBERS", block)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, component_id int").repartition(4)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in signaturetrees.similar_documents(docs, n, percent).collect()}
    assert got == all_pairs(rows, n, percent)


def test_large_groups_of_texts_met_by_two_tasks(spark, monkeypatch):
    monkeypatch.setattr(signaturetrees, "BLOCK_MEMBERS", 100)
    rows = []
    for k in range(6):
        words = [f"w{k}_{i}" for i in range(120)]
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join([*words[:-1], "other"]))]
    halves = spark.sparkContext.parallelize([(i + ahead, t) for ahead in (0, 100) for i, t in rows], 2)
    docs = spark.createDataFrame(halves, "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in signaturetrees.similar_documents(docs).collect()}
    assert got == {i + ahead: i - i % 2 for i, _ in rows for ahead in (0, 100)}


def test_one_of_each(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (3, "x y z"), (None, text), (4, None)], "doc_id long, text string")
    assert sorted(str(r["doc_id"]) for r in signaturetrees.one_of_each(docs).collect()) == ["1", "3", "4", "None"]
    assert signaturetrees.one_of_each(docs.limit(0)).collect() == []


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 99), (7, 7), (None, 5)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {k: 0 for k in range(61)} | {99: 99, 100: 99}
