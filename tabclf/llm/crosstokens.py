"""How the tokens of two tokenizers correspond, over a whole corpus.

Each text is tokenised whole by both. Where both end a token before one that starts with a space, the
text falls into windows of token ids, which are aligned on their own: places where both tokenizers end a
token cut a window into groups, and all tokens of a group are linked. The same windows come back all the
time, so each worker remembers the alignment of those it has met, up to a bounded number of bytes.
Neither tokenizer joins what stands before such a place with what stands after it, so the ids of a text
are those of its windows, and only new windows are given to the tokenizer libraries. The ids of a window
spell its bytes, so its bytes stand for both id tuples as the key.

Links are counted over all documents. Counts of frequent pairs are broadcast in a table of bounded size;
the other pairs are joined.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclf.llm.wordcache import MIXED_SPACE, SPACES, batches, ids_of_words, load_tokenizer, special_strings
from tabclf.storage import shared_dir

#: Bytes of windows and their alignments that a worker remembers, before what Python adds to them.
REMEMBERED = 64 << 20
#: Rows of the broadcast table of pair counts, and pairs that a task counts before it passes them on.
TABLE, COUNTED = 2_000_000, 4_000_000

_SPACED = re.compile(rb"[" + SPACES + rb"] ")
_BEFORE_SPACE = re.compile(rb"(?<=[^" + SPACES + rb"])(?= )")


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: printable Latin-1 characters are
    their own bytes, and the others are numbered from U+0100."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (k for k in range(256) if k not in own)
    return {chr(k): k for k in own} | {chr(0x100 + n): k for n, k in enumerate(others)}


def _windows(text: bytes) -> list[bytes]:
    """The windows of a space and ``text``, each without its first space."""
    spaced = b" " + text
    if _SPACED.search(spaced) is None:
        return text.split(b" ")
    return [w[1:] for w in _BEFORE_SPACE.split(spaced)]


def _ends_open(window: bytes) -> bool:
    return not window[-1:].strip()


class _Tokenizers:
    """A byte-level tokenizer A and a piece model B, and the bytes of their tokens."""

    def __init__(self, a_path: str, b_path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = load_tokenizer(a_path), SentencePieceProcessor(model_file=b_path)
        self.special = special_strings(self.a)
        letters, vocabulary = _byte_letters(), self.a.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, k in vocabulary.items():
            self.a_bytes[k] = bytes(letters[c] for c in token if c in letters)
        pieces = map(self.b.id_to_piece, range(len(self.b)))
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]
        self.lengths = [np.array(list(map(len, t)), np.int64) for t in (self.a_bytes, self.b_bytes)]
        #: Every id as text with what may follow it: the next id of the group, the other tokenizer, the next group.
        self.labels = [b"%d%c" % (k, c) for k in range(max(map(len, self.lengths))) for c in b",|;"]

    def first(self, windows: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of A of all windows, and their number in each."""
        if not any(s in w for w in windows for s in self.special):
            ids, ends = ids_of_words(self.a, [b" " + w for w in windows])
            return ids.astype(np.int64), np.diff(ends)
        self.a.encode_special_tokens = True
        ids = [self.a.encode((b" " + w).decode(), add_special_tokens=False).ids for w in windows]
        self.a.encode_special_tokens = False
        return _flat(ids)

    def second(self, windows: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of B of all windows, and their number in each."""
        return _flat(list(chain.from_iterable(self._pieces(windows[k : k + 500]) for k in range(0, len(windows), 500))))

    def _pieces(self, windows: list[bytes]) -> list[list[int]]:
        """The ids of B of some windows: those of one text that joins them, if it ends a piece with each.

        Windows that end in white space could change the next one, so they are encoded alone.
        """
        if any(map(_ends_open, windows)):
            return [self.b.encode(w.decode()) if w else [self.b.piece_to_id("▁")] for w in windows]
        ids = self.b.encode(b" ".join(windows).decode())
        reached = np.cumsum(self.lengths[1][ids])
        ends = np.cumsum([1 + len(w) for w in windows])
        cuts = np.searchsorted(reached, ends)
        if len(reached) and reached[-1] == ends[-1] and (reached[cuts] == ends).all():
            return [ids[i:j] for i, j in zip([0, *(cuts[:-1] + 1).tolist()], (cuts + 1).tolist())]
        return [self.b.encode(w.decode()) for w in windows]


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array(list(map(len, lists)), np.int64)
    return np.fromiter(chain.from_iterable(lists), np.int64, sizes.sum()), sizes


def _spread(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places of all ranges, one range after another."""
    return np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())


class _Remembered:
    """Alignments of the windows that a worker process has met, as rows of a few arrays."""

    def __init__(self, tokenizers: _Tokenizers) -> None:
        self.tokenizers = tokenizers
        self.row, self.text, self.size, self.used = {}, [], 0, np.zeros(0, np.int64)
        #: Tokens of A and of B, groups, links and whether the ids spell the window; then where its links begin.
        self.figures, self.begin, self.links = np.zeros((0, 5), np.int64), np.zeros(1, np.int64), np.zeros(0, np.int64)

    def forget(self) -> None:
        """Keep the windows met again, if they take less than half of the room."""
        windows = list(self.row)
        cost = np.array([len(w) + len(t) + 150 for w, t in zip(windows, self.text)], np.int64) + 8 * self.figures[:, 3]
        kept = np.flatnonzero(self.used > 1)
        if cost[kept].sum() > REMEMBERED // 2:
            kept = kept[:0]
        links = self.figures[kept, 3]
        self.row = {windows[k]: n for n, k in enumerate(kept.tolist())}
        self.text = [self.text[k] for k in kept.tolist()]
        self.links = self.links[_spread(self.begin[kept], links)]
        self.begin = np.append(0, np.cumsum(links))
        self.figures, self.used, self.size = self.figures[kept], self.used[kept] // 2, int(cost[kept].sum())

    def rows(self, texts: list[list[bytes]]) -> np.ndarray:
        words = set().union(*texts)
        new = words.difference(self.row)
        if self.size + sum(map(len, new)) > REMEMBERED:
            self.forget()
            new = words.difference(self.row)
        if new:
            self._learn(sorted(new, key=_ends_open))
        rows = np.fromiter(map(self.row.__getitem__, chain.from_iterable(texts)), np.int64)
        self.used += np.bincount(rows, minlength=len(self.used))
        return rows

    def _learn(self, windows: list[bytes]) -> None:
        known = self.tokenizers
        (a, a_size), (b, b_size) = known.first(windows), known.second(windows)
        spelled = b" " + b" ".join(windows)
        if any(b"".join(map(table.__getitem__, ids.tolist())) != spelled for table, ids in ((known.a_bytes, a), (known.b_bytes, b))):
            # Windows that the ids do not spell are found by halving.
            if len(windows) > 1:
                self._learn(windows[: len(windows) // 2])
                self._learn(windows[len(windows) // 2 :])
                return
            self._add(windows, [b""], np.zeros((1, 5), np.int64), np.zeros(0, np.int64))
            return
        a_end, b_end = np.cumsum(known.lengths[0][a]), np.cumsum(known.lengths[1][b])
        ends = np.zeros((2, len(spelled) + 1), bool)
        ends[0, a_end] = ends[1, b_end] = True
        both = np.cumsum(ends.all(axis=0))
        a_group, b_group = both[a_end - 1], both[b_end - 1]
        a_many, b_many = np.bincount(a_group), np.bincount(b_group)
        a_stop, b_stop = np.cumsum(a_many), np.cumsum(b_many)
        links = np.repeat(a, b_many[a_group]) << 32 | b[_spread((b_stop - b_many)[a_group], b_many[a_group])]
        # In the text, the tokens of A of a group are followed by those of B.
        label = np.empty(len(a) + len(b), np.int64)
        a_last, b_last = np.arange(len(a)) + 1 == a_stop[a_group], np.arange(len(b)) + 1 == b_stop[b_group]
        label[np.arange(len(a)) + (b_stop - b_many)[a_group]] = 3 * a + a_last
        label[np.arange(len(b)) + a_stop[b_group]] = 3 * b + 2 * b_last
        labels, stops = list(map(known.labels.__getitem__, label.tolist())), np.cumsum(a_size + b_size).tolist()
        text = [b"".join(labels[i:j]) for i, j in zip([0, *stops], stops)]
        window = np.repeat(np.arange(len(windows)), a_size)[a_stop - 1]
        count = lambda weights=None: np.bincount(window, weights, len(windows)).astype(np.int64)
        self._add(windows, text, np.stack([a_size, b_size, count(), count(a_many * b_many), np.ones_like(a_size)], axis=1), links)

    def _add(self, windows: list[bytes], text: list[bytes], figures: np.ndarray, links: np.ndarray) -> None:
        self.row.update(zip(windows, range(len(self.text), len(self.text) + len(windows))))
        self.text += text
        self.size += sum(map(len, windows)) + sum(map(len, text)) + 8 * len(links) + 150 * len(windows)
        self.figures = np.concatenate([self.figures, figures])
        self.begin = np.concatenate([self.begin, self.begin[-1] + np.cumsum(figures[:, 3])])
        self.links = np.concatenate([self.links, links])
        self.used = np.concatenate([self.used, np.zeros(len(windows), np.int64)])


@cache
def _worker(a_path: str, b_path: str) -> _Remembered:
    return _Remembered(_Tokenizers(a_path, b_path))


def _packed(links: np.ndarray, times: np.ndarray) -> bytes:
    """Links and how often each occurs; equal bytes of neighbouring numbers stand together and compress well."""
    return np.stack([links >> 32, links & 0xFFFFFFFF, times]).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(packed: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row number, link and count of all links of ``packed``."""
    parts = [np.frombuffer(p, np.uint8).reshape(4, -1).T.copy().view("<u4").reshape(3, -1).astype(np.int64) for p in packed]
    a, b, times = np.concatenate(parts, axis=1) if parts else np.zeros((3, 0), np.int64)
    return np.repeat(np.arange(len(parts)), [p.shape[1] for p in parts]), a << 32 | b, times


def _described(known: _Remembered, texts: list[bytes]) -> Iterator[tuple]:
    """``(n_a, n_b, n_groups, n_links, groups_sha256, links)`` of every text."""
    hard = [any(s in t for s in known.tokenizers.special) or not t.isascii() and MIXED_SPACE.search(t) for t in texts]
    cut = [[] if not t else [t] if h else _windows(t) for t, h in zip(texts, hard)]
    rows, sizes = known.rows(cut), np.array(list(map(len, cut)))
    owner, ends = np.repeat(np.arange(len(texts)), sizes), np.cumsum(sizes)
    figures = np.stack([np.bincount(owner, known.figures[rows, k], len(texts)) for k in range(5)], axis=1).astype(np.int64)
    good = (figures[:, 4] == sizes) & (sizes > 0)
    window, often = np.unique(owner << 32 | rows, return_counts=True)
    window, text = window & 0xFFFFFFFF, window >> 32
    n = known.figures[window, 3]
    links, text, often = known.links[_spread(known.begin[window], n)], np.repeat(text, n), np.repeat(often, n)
    order = np.lexsort((links, text))
    links, text, often = links[order], text[order], often[order]
    first = np.flatnonzero(np.append(True, (np.diff(links) != 0) | (np.diff(text) != 0))) if len(links) else np.zeros(0, np.int64)
    times = np.add.reduceat(often, first) if len(links) else often
    links, at = links[first], np.searchsorted(text[first], np.arange(len(texts) + 1))
    listed = rows.tolist()
    for k in range(len(texts)):
        if good[k]:
            whole = b"".join(map(known.text.__getitem__, listed[ends[k] - sizes[k] : ends[k]]))
            yield *figures[k, :4].tolist(), hashlib.sha256(whole[:-1]).hexdigest(), _packed(links[at[k] : at[k + 1]], times[at[k] : at[k + 1]])
        else:
            yield 0, 0, 0, 0, "", b""


def _counts(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(link, held)``: how many documents of a task hold each link."""
    links, held = np.zeros(0, np.int64), np.zeros(0, np.int64)
    out = lambda: pa.RecordBatch.from_arrays([pa.array(links), pa.array(held)], ["link", "held"])
    for part in parts:
        new = _unpacked(part.column("links").to_pylist())[1]
        links, where = np.unique(np.concatenate([links, new]), return_inverse=True)
        held = np.bincount(where, np.concatenate([held, np.ones(len(new), np.int64)]), len(links)).astype(np.int64)
        if len(links) > COUNTED:
            yield out()
            links, held = links[:0], held[:0]
    yield out()


def link_tokens(docs: DataFrame, a_path: str, b_path: str, table: int = TABLE) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)``, a row for each row.

    ``a_path`` is a byte-level tokenizer of the tokenizers library and ``b_path`` a sentencepiece model that
    puts a space before a text; A gets the same space. A link's count is the number of documents that hold
    its pair of ids. ``n_best`` counts the links whose count no other link of their id of A exceeds, and
    ``count_sum`` adds up the counts of all. The groups are hashed as ``a1,a2|b1;a3|b2,b3``.

    Texts that are null or empty, or that the ids of A or B do not spell, have zeros and no hash. Special
    strings inside texts are plain text. Rows that share an id stay apart. Other columns are ignored.
    """
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "row", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def describe(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, numbers = _worker(a_path, b_path), count(TaskContext.get().partitionId() << 40)
        for part in parts:
            begin = 0
            for texts in batches(t.as_py() for t in part.column("text")):
                columns = [pa.array(c, t) for c, t in zip(zip(*_described(known, texts)), types)]
                rows = pa.array([next(numbers) for _ in texts], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id").slice(begin, len(texts)), rows, *columns], names)
                begin += len(texts)

    path = f"{shared_dir(spark)}/tabclf/token-links/{uuid.uuid4().hex}"
    figures = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    texts.mapInArrow(describe, f"doc_id {kind}, row bigint, {figures}, links binary").write.option("compression", "zstd").parquet(path)
    described = spark.read.parquet(path)

    counts = described.select("links").mapInArrow(_counts, "link bigint, held bigint")
    counts = counts.groupBy("link").agg(F.sum("held").alias("held")).checkpoint()
    best = counts.groupBy(F.shiftright("link", 32).alias("a")).agg(F.max("held").alias("most")).toArrow()
    most = np.zeros(max(best.column("a").to_pylist(), default=0) + 1, np.int64)
    most[best.column("a").to_numpy()] = best.column("most").to_numpy()
    frequent = counts.orderBy(F.desc("held"), "link").limit(table).toArrow()
    order = np.argsort(frequent.column("link").to_numpy())
    shared = spark.sparkContext.broadcast((*(frequent.column(c).to_numpy()[order] for c in ("link", "held")), most))

    def add(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held, most = shared.value
        for part in parts:
            owner, links, times = _unpacked(part.column("links").to_pylist())
            at = np.minimum(np.searchsorted(known, links), max(0, len(known) - 1))
            found = known[at] == links if len(known) else np.zeros(len(links), bool)
            number = np.where(found, held[at], 0) if len(known) else np.zeros(len(links), np.int64)
            total = lambda v: pa.array(np.bincount(owner, v, len(part)).astype(np.int64))
            rest = np.flatnonzero(~found)
            pairs = pa.StructArray.from_arrays([pa.array(x[rest]) for x in (links, times, most[links >> 32])], ["link", "times", "most"])
            ends = pa.array(np.searchsorted(owner[rest], np.arange(len(part) + 1)).astype(np.int32))
            columns = [part.column(c) for c in names[:-1]]
            yield pa.RecordBatch.from_arrays(
                [*columns, total(times * (found & (number == most[links >> 32]))), total(times * number), pa.ListArray.from_arrays(ends, pairs)],
                [*names[:-1], "n_best", "count_sum", "rest"],
            )

    added = described.mapInArrow(
        add, f"doc_id {kind}, row bigint, {figures}, n_best bigint, count_sum bigint, rest array<struct<link: bigint, times: bigint, most: bigint>>"
    )
    rare = added.select("row", F.explode("rest").alias("rest")).select("row", "rest.*").join(counts, "link").groupBy("row").agg(
        F.sum(F.when(F.col("held") == F.col("most"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("held")).alias("more")
    )
    plus = lambda c, more: (F.col(c) + F.coalesce(more, F.lit(0))).alias(c)
    return added.join(rare, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", plus("n_best", F.col("more_best")), plus("count_sum", F.col("more")), "groups_sha256"
    )
