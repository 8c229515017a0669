"""Words of whole texts as arrays of 64-bit hashes, without a Python loop over words.

Texts are joined into byte buffers of bounded size. A running polynomial sum over the bytes
gives the hash of any byte range by one subtraction, so words and character n-grams of a whole
buffer are hashed in a few array operations. A text longer than the buffer size is hashed
piece by piece, cut between words, so memory follows the longest word and not the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

BUFFER_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C55


def _separators(members: Iterable[int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = _separators([32, *range(9, 14)])
#: Every ASCII character but letters and digits.
NOT_ALPHANUMERIC = _separators(c for c in range(128) if not chr(c).isalnum())


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


#: A random 64-bit value for each byte.
_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, extended on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            n = max(n, BUFFER_BYTES + 1)
            factors = np.ones((2, n), dtype=np.uint64)
            factors[0, 1:] = _BASE
            factors[1, 1:] = pow(_BASE, -1, 1 << 64)
            self.up, self.down = np.cumprod(factors, axis=1)
        return self.up, self.down


_powers = _Powers()


@dataclass
class Hashed:
    """One buffer: its bytes, the running sum, and where its words begin and end."""

    data: np.ndarray
    running: np.ndarray
    begins: np.ndarray
    ends: np.ndarray

    def ranges(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the byte ranges; equal bytes give equal hashes wherever they stand."""
        _, down = _powers.upto(len(self.data) + 1)
        return mixed((self.running[ends] - self.running[begins]) * down[begins])

    def words(self) -> np.ndarray:
        return self.ranges(self.begins, self.ends)


def hashed(buffer: bytes, separators: np.ndarray = WHITE_SPACE) -> Hashed:
    data = np.frombuffer(buffer, dtype=np.uint8)
    up, _ = _powers.upto(len(data) + 1)
    running = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=running[1:])
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~separators[data]
    edges = np.diff(inside)
    return Hashed(data, running, np.flatnonzero(edges == 1), np.flatnonzero(edges == -1))


def pieces(text: bytes, separators: np.ndarray = WHITE_SPACE, size: int = BUFFER_BYTES) -> Iterator[bytes]:
    """Cut a long text between words into pieces of about ``size`` bytes."""
    start = 0
    while len(text) - start > size:
        end = start + size
        while end < len(text) and not separators[text[end]]:
            end += 1
        yield text[start:end]
        start = end
    yield text[start:]


def groups(texts: Iterable[bytes | None], size: int = BUFFER_BYTES) -> Iterator[list[bytes]]:
    """Runs of consecutive texts of about ``size`` bytes together; nulls count as empty."""
    group, held = [], 0
    for text in texts:
        text = text or b""
        if group and held + len(text) > size:
            yield group
            group, held = [], 0
        group.append(text)
        held += len(text) + 1
    if group:
        yield group


def joined(group: list[bytes], separators: np.ndarray = WHITE_SPACE, again: int = 0) -> Iterator[tuple[Hashed, np.ndarray]]:
    """The hashed buffers of a group, each with the byte offset at which every text begins in it.

    Several texts share one buffer, separated by a line feed; a single long text comes as
    several buffers, each with the one offset 0. Each further one begins with the last ``again``
    words before it.
    """
    if len(group) == 1 and len(group[0]) > BUFFER_BYTES:
        kept = b""
        for piece in pieces(group[0], separators):
            piece = kept + piece
            h = hashed(piece, separators)
            yield h, np.zeros(1, dtype=np.int64)
            if again:
                kept = b" ".join(piece[i:j] for i, j in zip(h.begins[-again:], h.ends[-again:]))
        return
    offsets = np.zeros(len(group), dtype=np.int64)
    np.cumsum([len(t) + 1 for t in group[:-1]], out=offsets[1:])
    yield hashed(b"\n".join(group), separators), offsets


def word_hashes(texts: Iterable[bytes | None], separators: np.ndarray = WHITE_SPACE) -> Iterator[np.ndarray]:
    """The word hashes of each text, in order."""
    for group in groups(texts):
        parts = [(h.words(), np.searchsorted(h.begins, offsets)) for h, offsets in joined(group, separators)]
        if len(parts) > 1:
            yield np.concatenate([words for words, _ in parts])
        else:
            words, firsts = parts[0]
            yield from np.split(words, firsts[1:])
