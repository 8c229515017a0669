"""Byte strings of a given length that occur more than once are cut out of every document.

Strings are found in suffix order, one bucket of suffixes at a time. Sorting by the first bytes leaves
long ties; they are settled by ranks computed before for a sample of places, a difference cover: any
two places have a common distance of less than :data:`STEP` at which both are sampled, so the ranks
there compare what the first bytes did not. Memory is bounded by the size of a block of text.

Machines share this work by content. In every window of the given length, the gram with the least hash
is its anchor, so equal windows have equal anchors wherever they stand. Neighbouring windows with one
anchor form a piece. Only the positions and hashes of pieces are shuffled at first: pieces whose anchor
occurs once hold nothing repeated, and pieces that occur twice as a whole are repeated throughout. The
text of the others is sorted, with all pieces of an anchor in one block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclf.llm.shuffles import releasing_shuffles

#: A difference cover: every remainder modulo STEP is the difference of two of these places.
STEP, COVER = 21, (3, 6, 7, 12, 14)
#: Bytes compared at either end of a window; ranks of the cover compare what lies between.
ENDS = 40
#: Suffixes sorted at once, and bytes of text in a block.
BUCKET, BLOCK = 1 << 18, 1 << 22
#: Pieces of one anchor that are sorted in one block; the windows of larger groups are counted one by one.
GROUP = 20_000
#: Bytes hashed at once; longer texts are cut into overlapping parts.
PART = 1 << 21

_PLACE = np.uint64((1 << 23) - 1)
_BASES = tuple(0x9E3779B97F4A7C15 + 2 * k for k in (0, 0x51F3A6B7))


def _powers(base: int) -> np.ndarray:
    powers = np.full(PART + 1, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class _Hashes:
    """Hashes of any substring of ``text`` from two running sums."""

    tables: dict = {}

    def __init__(self, text: np.ndarray, kind: int) -> None:
        if kind not in self.tables:
            letters = np.random.default_rng(kind).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
            self.tables[kind] = letters, _powers(_BASES[kind]), _powers(pow(_BASES[kind], -1, 1 << 64))
        letters, powers, self.back = self.tables[kind]
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(letters[text] * powers[: len(text)], out=self.sums[1:])

    def all(self, size: int) -> np.ndarray:
        return _mixed((self.sums[size:] - self.sums[:-size]) * self.back[: len(self.sums) - size])

    def at(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.back[start])


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _least(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring keys."""
    rows = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max)
    rows[: len(keys)] = keys
    rows = rows.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(keys) - width + 1], ahead[width - 1 : len(keys)])


def pieces_of(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Text, first window, number of windows, anchor hash and whole hash of every piece; the texts hold
    at most :data:`PART` bytes together."""
    text = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    if len(text) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    gram = length // 4
    grams = _Hashes(text, 0).all(gram)
    least = _least((grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64), length - gram + 1)
    owner = np.searchsorted(ends, np.arange(len(least)), side="right")
    inside = np.arange(length, len(least) + length) <= ends[owner]
    first = np.flatnonzero(inside & np.append(True, (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])))
    stop = np.minimum(np.append(first[1:], len(least)), ends[owner[first]] - length + 1)
    anchor = grams[(least[first] & _PLACE).astype(np.int64)]
    whole = _Hashes(text, 1).at(first, stop + length - 1)
    start = first - np.append(0, ends)[owner[first]]
    return owner[first], start, stop - first, anchor.view(np.int64), whole.view(np.int64)


def _parts(texts: list[bytes], length: int) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Texts in runs of an eighth of :data:`PART`; each part of a long text is followed by one that holds
    the windows across the cut."""
    rows, shifts, held, total = [], [], [], 0
    for k, text in enumerate(texts):
        for shift in range(0, max(1, len(text) - length + 1), PART - length + 1):
            part = text[shift : shift + PART]
            if total and total + len(part) > PART // 8:
                yield rows, shifts, held
                rows, shifts, held, total = [], [], [], 0
            rows.append(k)
            shifts.append(shift)
            held.append(part)
            total += len(part)
    if held:
        yield rows, shifts, held


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes at every place as a number that sorts like them."""
    return np.ndarray((len(text) - 7,), ">u8", text.tobytes(), strides=(1,))


def _ranks(*keys: np.ndarray) -> np.ndarray:
    """Ranks of rows by ``keys``, the first one leading; equal rows have equal ranks."""
    order = np.lexsort(keys[::-1])
    step = np.zeros(len(order), bool)
    for key in keys:
        along = key[order]
        step[1:] |= along[1:] != along[:-1]
    ranks = np.empty(len(order), np.uint32)
    ranks[order] = np.cumsum(step)
    return ranks


def _tied(ranks: np.ndarray) -> np.ndarray:
    return np.bincount(ranks)[ranks] > 1 if len(ranks) else np.zeros(0, bool)


def cover_ranks(text: np.ndarray, depth: int) -> np.ndarray:
    """At the sampled places of ``text``, their rank by the ``depth`` bytes that follow.

    ``depth`` is a multiple of :data:`STEP`. Ranks for a depth are those for half of it, taken twice.
    """
    words = _words(text)
    sampled = np.flatnonzero(np.isin(np.arange(STEP), COVER)[np.arange(len(text)) % STEP])
    ranks, reached = np.zeros(len(text), np.uint32), STEP
    at = sampled[sampled + STEP <= len(text)]
    ranks[at] = _ranks(*(words[at + k].astype(np.uint64) for k in (0, 8, STEP - 8)))
    while reached < depth:
        further = min(2 * reached, depth)
        at = sampled[sampled + further <= len(text)]
        ranks[at] = _ranks(ranks[at], ranks[at + further - reached])
        reached = further
    return ranks


def repeated(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes at each of ``starts`` are also found at another of them."""
    found = np.zeros(len(starts), bool)
    if len(starts) < 2:
        return found
    ranks, words = cover_ranks(text, (length - STEP + 1) // STEP * STEP), _words(text)
    lead = text[starts].astype(np.uint16) << 8 | text[starts + 1]
    order = np.argsort(lead, kind="stable")
    changes = np.append(np.flatnonzero(np.diff(lead[order])) + 1, len(order))
    cuts = changes[np.append(np.diff(changes // BUCKET) > 0, True)]
    for bucket in np.split(order, cuts[:-1]):
        for end in (0, length - ENDS):
            at = starts[bucket]
            same = _ranks(*(words[at + end + k].astype(np.uint64) for k in range(0, ENDS, 8)), *([same] if end else []))
            tied = _tied(same)
            bucket, same = bucket[tied], same[tied]
        for ahead in range(STEP):
            sampled = np.isin((starts[bucket] + ahead) % STEP, COVER)
            some = bucket[sampled]
            found[some[_tied(_ranks(same[sampled], ranks[starts[some] + ahead]))]] = True
    return found


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def _same_row(left: DataFrame, right: DataFrame):
    return left["doc_id"].eqNullSafe(right["id"]) & (left["h"] == right["hash"])


@releasing_shuffles
def repeated_spans(docs: DataFrame, length: int = 200, group: int = GROUP) -> DataFrame:
    """``(id, hash, spans)``: for documents with repeated strings, the byte ranges that these cover.

    ``docs`` has ``doc_id``, ``text`` as binary and its hash ``h``, which tell rows apart.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    row = f"id {kind}, hash bigint, start int, windows int, anchor bigint, whole bigint"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, shifts, texts in _parts([t.as_py() for t in batch.column("text")], length):
                owner, start, windows, anchor, whole = pieces_of(texts, length)
                at = pa.array(np.array(rows)[owner])
                columns = [batch.column("doc_id").take(at), batch.column("h").take(at), (start + np.array(shifts)[owner]).astype(np.int32), windows.astype(np.int32), anchor, whole]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], ["id", "hash", "start", "windows", "anchor", "whole"])

    pieces = docs.where(F.length("text") >= length).select("doc_id", "h", "text").mapInArrow(cut, row)
    anchors = pieces.groupBy("anchor").agg(F.count("*").alias("n"), F.min("whole").alias("least"), F.max("whole").alias("most"))
    # Written first, so that Spark can split a common anchor's pieces among tasks when it joins them.
    anchors = anchors.where("n > 1").checkpoint()
    shared = pieces.join(anchors, "anchor").select("id", "hash", "start", "windows", "anchor", "whole", F.expr("least = most").alias("same"))
    shared = shared.checkpoint()

    span = lambda windows: F.struct(F.col("start").alias("from"), (F.col("start") + windows + length - 1).alias("to"))
    varied = shared.where("NOT same").groupBy("anchor", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "hash", "start", "windows")).alias("at")
    ).checkpoint()
    twice = shared.join(varied.where("n > 1").select("anchor", "whole"), ["anchor", "whole"]).unionByName(shared.where("same").select("anchor", "whole", "id", "hash", "start", "windows", "same"))
    spans = twice.select("id", "hash", span(F.col("windows")).alias("span"))

    large = varied.groupBy("anchor").count().where(F.col("count") > group).select("anchor", F.lit(True).alias("large"))
    listed = varied.join(large, "anchor", "left").groupBy("at.id", "at.hash").agg(
        F.collect_list(F.struct("at.start", "at.windows", "anchor", "n", F.coalesce("large", F.lit(False)).alias("large"))).alias("pieces")
    )
    part = F.col("piece.start") + 1, F.col("piece.windows") + (length - 1)
    texts = docs.join(listed, _same_row(docs, listed)).select("id", "hash", "text", F.explode("pieces").alias("piece"))
    texts = texts.select("id", "hash", "piece.*", F.substring("text", *part).alias("text")).checkpoint()
    spans = spans.unionByName(_sorted_spans(texts.where("NOT large"), length)).unionByName(_counted_spans(texts.where("large"), length))
    return spans.groupBy("id", "hash").agg(F.collect_set("span").alias("spans")).checkpoint()


def _sorted_spans(texts: DataFrame, length: int) -> DataFrame:
    """Repeated spans of pieces that occur once, found in suffix order; pieces of an anchor share a block."""
    kind = texts.schema["id"].dataType.simpleString()

    def search(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        parts = block.column("text").to_pylist()
        windows = block.column("windows").to_numpy()
        text = np.frombuffer(b"".join(parts), np.uint8)
        begin = np.cumsum([0, *map(len, parts)])[:-1]
        first = np.cumsum(windows) - windows
        owner = np.repeat(np.arange(len(parts)), windows)
        starts = begin[owner] + np.arange(len(owner)) - first[owner]
        found = repeated(text, starts, length) & (block.column("n").to_numpy() == 1)[owner]
        # A piece's last window is followed by a gap, so runs end with their piece.
        spaced = np.zeros(len(owner) + len(parts), bool)
        spaced[np.arange(len(owner)) + owner] = found
        low, high = _runs(spaced)
        at = np.searchsorted(first + np.arange(len(parts)), low, side="right") - 1
        shift = block.column("start").to_numpy()[at] - first[at] - at
        ranges = pa.StructArray.from_arrays([pa.array((low + shift).astype(np.int32)), pa.array((high + shift + length - 1).astype(np.int32))], ["from", "to"])
        return pa.table({"id": block.column("id").take(pa.array(at)), "hash": block.column("hash").take(pa.array(at)), "span": ranges})

    blocks = (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK + 1
    keyed = texts.withColumn("block", F.pmod(F.xxhash64("anchor"), F.lit(blocks)))
    return keyed.groupBy("block").applyInArrow(search, f"id {kind}, hash bigint, span struct<from: int, to: int>")


def _counted_spans(texts: DataFrame, length: int) -> DataFrame:
    """The same for anchors with too many pieces for one block: their windows are counted by hash."""
    place = F.posexplode(F.transform(F.sequence(F.lit(1), F.col("windows")), lambda k: F.struct(
        F.xxhash64(F.substring("text", k, F.lit(length))).alias("a"), F.xxhash64(F.lit(1), F.substring("text", k, F.lit(length))).alias("b")))).alias("k", "window")
    windows = texts.select("id", "hash", "start", "n", place).select("id", "hash", (F.col("start") + F.col("k")).alias("start"), "n", "window.*")
    often = windows.groupBy("a", "b").agg(F.sum("n").alias("all")).where(F.col("all") > 1).select("a", "b")
    return windows.where("n = 1").join(often, ["a", "b"]).select("id", "hash", F.struct(F.col("start").alias("from"), (F.col("start") + length).alias("to")).alias("span"))


def without_repeats(docs: DataFrame, length: int = 200, group: int = GROUP) -> DataFrame:
    """Every row of ``docs`` with its ``doc_id``, the kept bytes as ``kept`` and the figures ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs) and ``kept_sha256``.

    A byte goes if it lies in a string of ``length`` bytes (64 or more) that begins at two places or more,
    in one document or several. Null texts count as empty. Repeated rows are copies of each other, so both
    lose their text. Cutting may split a character, so ``kept`` is binary. Other columns are ignored.
    """
    if length < 64:
        raise ValueError("strings of 64 bytes or more can be searched")
    rows = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")).withColumn("h", F.xxhash64("text"))
    found = repeated_spans(rows, length, group)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
                text, runs, left, end = text.as_py(), 0, [], 0
                for low, high in sorted((s["from"], s["to"]) for s in spans or []):
                    if low > end or not runs:
                        left.append(text[end:low])
                        runs += 1
                    end = max(end, high)
                kept = b"".join([*left, text[end:]])
                out.append((kept, len(text), len(text) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.string()))]
            if out:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    joined = rows.join(found, _same_row(rows, found), "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(keep, f"doc_id {kind}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
