"""Token counts and token files against the tokenizers library itself."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tabclf.llm import tokencounts, tokenfiles

ODD = [
    "", None, " ", "  a  b ", "a\n\n b\n\nc", "x<|endoftext|> y", "X  <|ENDOFTEXT|>  <|startoftext|>  y", "a  b", "a 　 b",
    "a\x1cb !\x1c! \x85 x", "it's we'll 've dogs'. y'!", "\t\tx\r\ny", "á ́b", "H̱ İ. é.».", "12 34٣ ½x",
    "ßà í,. ÷. Én. ΣΑΣ", "word, " * 3000,
]


def rows(spark, texts):
    """Texts with an extra column named like a result column."""
    return spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, n_tokens string").repartition(3)


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_counts_equal_the_library(spark):
    tokenizer = Tokenizer.from_file(path("byte_bpe_50k.json"))
    got = {r["doc_id"]: r for r in tokencounts.count_tokens(rows(spark, ODD), path("byte_bpe_50k.json"), limit=100).collect()}
    for k, text in enumerate(ODD):
        want = len(tokenizer.encode(text or "", add_special_tokens=False))
        assert (got[k]["n_tokens"], got[k]["n_bytes"], got[k]["over_limit"]) == (want, len((text or "").encode()), want > 100)


def test_counts_of_no_rows(spark):
    assert tokencounts.count_tokens(rows(spark, ODD).limit(0), path("byte_bpe_50k.json")).collect() == []


def test_files_give_back_every_document(spark, scratch):
    tokenizer = Tokenizer.from_file(path("word_bpe_49k.json"))
    tokenfiles.write_token_files(rows(spark, ODD), path("word_bpe_49k.json"), scratch + "/ids")
    got = {r["doc_id"]: tuple(r)[1:] for r in tokenfiles.read_token_files(spark, scratch + "/ids").collect()}
    everything = []
    for k, text in enumerate(ODD):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert got[k] == (len(everything), len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        everything += ids
    for place in (0, 7, len(everything) - 1):
        assert tokenfiles.token_at(spark, scratch + "/ids", place) == everything[place]
    with pytest.raises(IndexError):
        tokenfiles.token_at(spark, scratch + "/ids", len(everything))


@pytest.mark.parametrize("ids", [[], [0], [255, 256, 65535, 65536, 2**32 - 1], list(range(0, 90_000, 37))])
def test_codes_round_trip_and_random_access(ids):
    codes = tokenfiles.DirectCodes.from_bytes(tokenfiles.DirectCodes.encode(np.array(ids)).to_bytes())
    assert codes.decode().tolist() == ids
    assert [codes[k] for k in range(0, len(ids), 11)] == ids[::11]
