"""Token-id files with direct access: any token can be read without decoding a block.

Ids are split into bytes. Level 0 holds the low byte of every id; a bitmap marks the ids that go
on, whose next bytes stand close together in level 1, and so on. A rank directory keeps the number
of marked ids before every 512th, so the place of an id's next byte takes one lookup and the count
of a few bits. Frequent words have small ids in byte-pair vocabularies and take one byte.

A corpus is written in document order as segments, each one row of a Parquet table: Spark commits
the files, so a lost executor leaves no partial output, and any file system will do. A segment
holds whole documents up to about ``SEGMENT_TOKENS`` ids, and their boundaries.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabclf.llm.wordcache import SPACES, WordCache, batches, ids_of_words, load_tokenizer, special_strings

SEGMENT_TOKENS = 1 << 20
RANK_STEP = 512


class DirectCodes:
    """Ids as byte levels with continuation bitmaps and rank directories."""

    def __init__(self, size: int, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        self.size, self.levels = size, levels

    @classmethod
    def encode(cls, ids: np.ndarray) -> DirectCodes:
        rest, levels = np.asarray(ids, dtype=np.uint32), []
        while len(rest) or not levels:
            low, high = (rest & 0xFF).astype(np.uint8), rest >> 8
            more = high > 0
            padded = np.zeros(-(-len(rest) // RANK_STEP) * RANK_STEP, dtype=np.uint8)
            padded[: len(rest)] = more
            before = np.zeros(len(padded) // RANK_STEP + 1, dtype=np.uint32)
            np.cumsum(padded.reshape(-1, RANK_STEP).sum(axis=1, dtype=np.uint32), out=before[1:])
            levels.append((low, np.packbits(padded), before))
            rest = high[more]
        return cls(len(ids), levels)

    def __getitem__(self, k: int) -> int:
        """The id at place ``k``, from one byte and one rank a level."""
        if not 0 <= k < self.size:
            raise IndexError(k)
        value, shift = 0, 0
        for low, bits, before in self.levels:
            value |= int(low[k]) << shift
            if not bits[k >> 3] >> (7 - (k & 7)) & 1:
                break
            start = k // RANK_STEP
            inside = np.unpackbits(bits[start * RANK_STEP // 8 : (k >> 3) + 1])[: k - start * RANK_STEP]
            k, shift = int(before[start]) + int(inside.sum()), shift + 8
        return value

    def decode(self) -> np.ndarray:
        """All ids."""
        rest = np.zeros(0, dtype=np.uint32)
        for low, bits, _ in reversed(self.levels):
            ids = low.astype(np.uint32)
            ids[np.unpackbits(bits, count=len(low)).view(bool)] |= rest << 8
            rest = ids
        return rest

    def to_bytes(self) -> bytes:
        """A header of 8-byte counts (ids, levels, length of each level), then the levels' arrays."""
        header = np.array([self.size, len(self.levels), *(len(low) for low, _, _ in self.levels)], dtype="<u8")
        parts = [a.astype(a.dtype.newbyteorder("<"), copy=False).tobytes() for level in self.levels for a in level]
        return header.tobytes() + b"".join(parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> DirectCodes:
        size, count = (int(x) for x in np.frombuffer(data, "<u8", 2))
        at, levels = 16 + 8 * count, []
        for n in np.frombuffer(data, "<u8", count, 16).tolist():
            blocks = -(-n // RANK_STEP)
            level = []
            for kind, length in (("u1", n), ("u1", blocks * RANK_STEP // 8), ("<u4", blocks + 1)):
                level.append(np.frombuffer(data, kind, length, at))
                at += level[-1].nbytes
            levels.append(tuple(level))
        return cls(size, levels)


class LowerCaseEncoder:
    """Ids of whole texts by a lower-casing tokenizer that splits letters from punctuation.

    Texts are lower-cased and final punctuation is cut from its word before words are looked up,
    which leaves far fewer distinct ones. New words of small Latin letters need neither
    normalizing nor splitting and go straight to the library's model. The library encodes a text
    whole if it holds a special string, or a combining mark that could join a letter.
    """

    COMBINING = re.compile(rb"[\xcc\xcd]")
    #: The look behind stands after the first mark, so that the search can skip from mark to mark.
    FINAL = re.compile(rb"([!-/:-@\[-`{-~](?:(?<=[a-z].)|(?<=\xc3[\xa0-\xb6\xb8-\xbf].))[!-/:-@\[-`{-~]*)(?![^" + SPACES + rb"])")
    #: a to z and the small letters from U+00DF to U+00FF.
    PLAIN = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")
    #: Byte-level vocabularies write a byte as the character of the same number, but for these.
    BYTES = {0x9F: 321, 0xA0: 322, 0xAD: 323}

    def __init__(self, path: str) -> None:
        self.tokenizer = load_tokenizer(path)
        self.model = self.tokenizer.model
        self.special = special_strings(self.tokenizer)
        self.cache = WordCache(self._words)

    def _words(self, words: list[bytes]) -> list[bytes]:
        plain = [self.PLAIN.fullmatch(w) is not None for w in words]
        others = [w for w, p in zip(words, plain) if not p]
        ids, begins = ids_of_words(self.tokenizer, others) if others else (np.zeros(0, "<u4"), np.zeros(1, int))
        data, at = ids.tobytes(), (4 * begins).tolist()
        rest = iter([data[i:j] for i, j in zip(at, at[1:])])
        own, table = self.model.tokenize, self.BYTES
        letters = (w.decode() if w.isascii() else w.decode("latin-1").translate(table) for w, p in zip(words, plain) if p)
        return [array("I", [t.id for t in own(next(letters))]).tobytes() if p else next(rest) for p in plain]

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        lowered = [t.lower() for t in texts]
        whole = {k for k, t in enumerate(lowered) if any(s in t for s in self.special) or self.COMBINING.search(t)}
        cut = [[] if k in whole else self.FINAL.sub(rb" \1", t).split() for k, t in enumerate(lowered)]
        found = self.cache.results(cut)
        for k, words in enumerate(cut):
            if k in whole:
                yield np.array(self.tokenizer.encode(texts[k].decode(), add_special_tokens=False).ids, "<u4").tobytes()
            else:
                yield b"".join(map(found, words))


@cache
def encoder(path: str) -> LowerCaseEncoder:
    """This worker process's encoder for a tokenizer file."""
    return LowerCaseEncoder(path)


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 1) -> None:
    """Encode every text, append ``end_id``, and write the ids to ``path`` in order of the id.

    Repeated ids stay separate documents, in order of a hash of their texts; null ids come first.
    Null texts count as empty and give the end id alone. The tokenizer must lower-case and split
    letters from punctuation (see :class:`LowerCaseEncoder`). Existing files at ``path`` are an error.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ending = np.array([end_id], "<u4").tobytes()
        names, texts_ids, held, place, before = [], [], 0, 0, 0

        def segment() -> pa.RecordBatch:
            nonlocal place, before, held, names, texts_ids
            codes = DirectCodes.encode(np.frombuffer(b"".join(texts_ids), "<u4"))
            ends = np.cumsum([len(t) // 4 for t in texts_ids])
            row = pa.RecordBatch.from_arrays(
                [
                    shard, pa.array([place], pa.int64()), pa.array([before], pa.int64()), pa.array([codes.size], pa.int64()),
                    pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), pa.array(names, parts_kind)),
                    pa.array([ends.tolist()], pa.list_(pa.int64())), pa.array([codes.to_bytes()], pa.binary()),
                ],
                ["shard", "place", "start", "n_tokens", "doc_ids", "ends", "codes"],
            )
            place, before, held, names, texts_ids = place + 1, before + codes.size, 0, [], []
            return row

        for part in parts:
            shard, parts_kind = part.column("shard").slice(0, 1), part.column("doc_id").type
            ids = iter(part.column("doc_id").to_pylist())
            for texts in batches(t.as_py() for t in part.column("text")):
                for own_ids in encoder(tokenizer_path).encode(texts):
                    names.append(next(ids))
                    texts_ids.append(own_ids + ending)
                    held += len(texts_ids[-1]) // 4
                    if held >= SEGMENT_TOKENS:
                        yield segment()
        if names:
            yield segment()

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    sorted_rows.select(F.spark_partition_id().alias("shard"), "doc_id", "text").mapInArrow(
        encode,
        f"shard int, place bigint, start bigint, n_tokens bigint, doc_ids array<{kind}>, ends array<bigint>, codes binary",
    ).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document of the files: ``(doc_id, start, n_tokens, ids_crc32)``.

    ``start`` counts the ids of all documents before it. The checksum is that of the ids as
    little-endian unsigned 32-bit integers.
    """
    segments = spark.read.parquet(path)
    # One row per output partition, so neither the window nor the broadcast grows with the corpus.
    shards = segments.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("ahead"))
    kind = segments.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for row in range(part.num_rows):
                ids = DirectCodes.from_bytes(part.column("codes")[row].as_py()).decode().astype("<u4", copy=False)
                ends = part.column("ends")[row].values.to_numpy()
                begins = np.concatenate([[0], ends[:-1]])
                data = memoryview(ids).cast("B")
                sums = [zlib.crc32(data[4 * i : 4 * j]) for i, j in zip(begins.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_ids")[row].values, pa.array(begins + part.column("first")[row].as_py()), pa.array(ends - begins), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    placed = segments.join(F.broadcast(shards), "shard").select((F.col("ahead") + F.col("start")).alias("first"), "doc_ids", "ends", "codes")
    return placed.mapInArrow(decode, f"doc_id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_at(spark: SparkSession, path: str, place: int) -> int:
    """The id at a place of the whole corpus, read from the one segment that holds it."""
    segments = spark.read.parquet(path)
    ahead = 0
    for shard in segments.groupBy("shard").agg(F.sum("n_tokens").alias("size")).orderBy("shard").collect():
        if place < ahead + shard["size"]:
            inside = place - ahead
            row = segments.where(
                (F.col("shard") == shard["shard"]) & (F.col("start") <= inside) & (F.col("start") + F.col("n_tokens") > inside)
            ).first()
            return DirectCodes.from_bytes(bytes(row["codes"]))[inside - row["start"]]
        ahead += shard["size"]
    raise IndexError(place)
