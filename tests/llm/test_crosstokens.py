"""Token links against both libraries' tokens of whole texts, aligned one by one."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tabclf.llm import crosstokens

ODD = [
    None, "", " ", "a", "  a  b ", "a\n\n b;\r\n  c \r", "x<|endoftext|> y", "a ▁ b", "tail▁", "a   b", "　 x", "it's we'll 's", "\tdef f():\n\t\treturn 1",
    "naïve Größe 東京 \U0001F600!", "<0x41> </s>", "\x00 \x1c a", "word " * 2000, " . " * 50, "a" * 5000,
]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plainly(texts):
    first, second = Tokenizer.from_file(path("byte_bpe_50k.json")), SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    first.encode_special_tokens = True
    letters = crosstokens._byte_letters()
    found = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text or "")
        spell = [bytes(letters[c] for c in first.id_to_token(k)) for k in a]
        other = [bytes([int(p[3:5], 16)]) if second.is_byte(k) else p.replace("▁", " ").encode() for k, p in ((k, second.id_to_piece(k)) for k in b)]
        if not text or b"".join(spell) != (" " + text).encode() or b"".join(other) != (" " + text).encode():
            found.append(None)
            continue
        ends = [set(), set()]
        for tokens, own in ((spell, ends[0]), (other, ends[1])):
            reached = 0
            for t in tokens:
                reached += len(t)
                own.add(reached)
        cuts, groups = ends[0] & ends[1], [([], [])]
        for which, ids, tokens in ((0, a, spell), (1, b, other)):
            reached, at = 0, 0
            for k, t in zip(ids, tokens):
                while at >= len(groups):
                    groups.append(([], []))
                groups[at][which].append(k)
                reached += len(t)
                at += reached in cuts
        found.append((len(a), len(b), groups))
    held = Counter(pair for f in found if f for pair in {(x, y) for g in f[2] for x in g[0] for y in g[1]})
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    for f in found:
        if f is None:
            yield (0, 0, 0, 0, 0, 0, "")
            continue
        links = [(x, y) for g in f[2] for x in g[0] for y in g[1]]
        text = ";".join(",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for g in f[2])
        yield (f[0], f[1], len(f[2]), len(links), sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links), hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("table,remembered", [(crosstokens.TABLE, crosstokens.REMEMBERED), (40, 2000), (0, 0)])
def test_links_equal_those_of_whole_texts(spark, monkeypatch, table, remembered):
    draw = random.Random(4)
    signs = ["a", "B", "é", "the", " ", " ", "  ", "\n", "\r", "'s", "12", " ", " ", "{", ");", "ing", "中"]
    texts = ODD + ["".join(draw.choices(signs, k=draw.randint(1, 60))) for _ in range(300)]
    # The extra column is named like a result column.
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, n_a string").repartition(3)
    if remembered != crosstokens.REMEMBERED:
        monkeypatch.setattr(crosstokens, "REMEMBERED", remembered)
        known = crosstokens._Remembered(crosstokens._Tokenizers(path("byte_bpe_50k.json"), path("piece_bpe_32k.model")))
        once = [d[:5] for t in texts for d in crosstokens._described(known, [(t or "").encode()])]
        assert once == [(*w[:4], w[6]) for w in plainly(texts)]
    got = {r["doc_id"]: tuple(r)[1:] for r in crosstokens.link_tokens(docs, path("byte_bpe_50k.json"), path("piece_bpe_32k.model"), table).collect()}
    for k, want in enumerate(plainly(texts)):
        assert got[k] == want, (k, texts[k])


def test_no_rows_and_rows_without_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (None, None)], "doc_id long, text string")
    files = path("byte_bpe_50k.json"), path("piece_bpe_32k.model")
    assert crosstokens.link_tokens(docs.limit(0), *files).collect() == []
    assert sorted(r["count_sum"] for r in crosstokens.link_tokens(docs, *files).collect()) == [0, 4, 4]
