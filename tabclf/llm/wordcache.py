"""Tokenizer results of whole texts from remembered results of their words.

Byte-pair encoding never joins tokens across a word boundary, so a text's tokens are those of its
words, one after another. Each worker process keeps the results of the words it has met and sends
only new ones to the tokenizers library, many at a time. Where a text's white space or special
strings could join across the cuts made here, the library encodes that text whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np

SPACES = rb" \t\n\r\x0b\x0c"
#: A word with the one space before it, or white space up to that space, as byte-level tokenizers cut it.
SPACED_WORDS = re.compile(rb" ?[^" + SPACES + rb"]+|[" + SPACES + rb"]+(?![^" + SPACES + rb"])|[" + SPACES + rb"]+")
#: White space beyond ASCII (U+0085, 00A0, 1680, 2000-200A, 2028, 2029, 202F, 205F, 3000) beside ASCII white space.
_WIDE = rb"(?:\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80)"
MIXED_SPACE = re.compile(_WIDE + rb"[" + SPACES + rb"]|[" + SPACES + rb"]" + _WIDE)

#: Words remembered by a worker before it starts anew.
MOST_WORDS = 600_000


def load_tokenizer(path: str):
    """A tokenizer of the tokenizers library that stays on its task's core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def special_strings(tokenizer) -> list[bytes]:
    return [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]


def batches(texts: Iterable[bytes | None], size: int = 1 << 21) -> Iterator[list[bytes]]:
    """Runs of texts of about ``size`` bytes together; nulls count as empty."""
    held, total = [], 0
    for text in texts:
        held.append(text or b"")
        total += len(held[-1])
        if total > size:
            yield held
            held, total = [], 0
    if held:
        yield held


def ids_of_words(tokenizer, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words in one array, and where each word's ids begin, the end included.

    The words go to the library as one text with a special token between them, which costs half
    as much as one call result per word. No word may hold a special string.
    """
    between, mark = next((t.content, i) for i, t in tokenizer.get_added_tokens_decoder().items())
    text = between.encode().join(words).decode("utf-8", "replace")
    ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
    marks = np.flatnonzero(ids == mark)
    return np.delete(ids, marks), np.concatenate([[0], marks - np.arange(len(marks)), [len(ids) - len(marks)]])


class WordCache:
    """Results of words by ``encode(words) -> list of results``.

    A worker process serves many tasks, so keep the cache in the module and not in the task.
    """

    def __init__(self, encode: Callable[[list[bytes]], list]) -> None:
        self.encode = encode
        self.known: dict = {}
        self.met: dict = {}

    def learn(self, known: dict) -> None:
        """Results that stay in the cache for good."""
        if known is not self.known:
            self.known = known
            self.met.update(known)

    def results(self, texts: list[list[bytes]]) -> Callable:
        """Learn every word of ``texts`` and return the lookup.

        A full cache keeps the known words and those of the texts at hand.
        """
        words = set().union(*texts)
        new = list(words.difference(self.met))
        if len(self.met) + len(new) > MOST_WORDS + len(self.known):
            self.met = self.known | {w: self.met[w] for w in words.intersection(self.met)}
        for k in range(0, len(new), 50_000):
            some = new[k : k + 50_000]
            self.met.update(zip(some, self.encode(some)))
        return self.met.__getitem__
