"""Near-duplicate documents by an exact Jaccard join over word n-grams, using signature trees.

A signature tree holds sets at its leaves. Every node keeps the OR of the bitmaps below it and the
range of set sizes. Two trees are walked together, and a pair of nodes is dropped as soon as their
common bits and sizes show that no two sets below them can overlap enough. What is left at the
leaves is compared exactly.

To spread the join over a cluster without comparing everything with everything, documents that may
be linked are brought together first. If two sets are similar enough, they differ in at most ``d``
members; so if members are dealt by hash into more than ``d`` parts, at least one part is the same
in both. Documents with an equal part are joined into groups, and every link lies inside a group.
Large groups are cut by set size into blocks of bounded memory, and trees are joined for each pair of
blocks whose sizes allow a link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclf.llm.components import connected_components
from tabclf.llm.selection import without_ids
from tabclf.llm.shuffles import releasing_shuffles
from tabclf.llm.wordhash import mixed, word_hashes
from tabclf.operators.running import running_totals

#: Set members in one block: about 4 MB of hashes.
BLOCK_MEMBERS = 400_000
LEAF, FANOUT = 16, 8
#: Node pairs opened at once, which bounds the memory of a walk.
NODE_PAIRS = 1024


def shingle_sets(texts: Iterator[bytes | None], words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of every text's word n-grams; A-Z are lower-cased first.

    A text of fewer words gives one hash of its whole sequence, one without words none.
    """
    for hashes in word_hashes((t or b"").lower() for t in texts):
        n = min(words, len(hashes))
        if not n:
            yield hashes
            continue
        last = len(hashes) - n + 1
        total = np.full(last, n, dtype=np.uint64)
        for k in range(n):
            total = mixed(total * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + last])
        yield np.unique(total)


def _digest(members: np.ndarray) -> bytes:
    """16 bytes that name a set of hashes."""
    halves = (mixed(members ^ np.uint64(seed)).sum(dtype=np.uint64) for seed in (0x5851F42D4C957F2D, 0x14057B7EF767814F))
    return b"".join(int(h).to_bytes(8, "big") for h in halves)


@cache
def _size_classes(percent: int, upto: int) -> list[int]:
    """Least sizes of the size classes: linked sets lie in the same class or in neighbouring ones."""
    least = [1, 2]
    while least[-1] <= upto:
        least.append(max(least[-1] + 1, (least[-1] - 1) * 100 // percent + 1))
    return least


@cache
def _parts(percent: int, low: int, high: int) -> tuple[int, int]:
    """Into how many parts to deal sets of ``low`` to ``high`` members, and how many may be empty.

    Empty parts agree without meaning anything. With ``spare`` parts more, a set with at most
    ``spare`` empty ones also agrees in a filled part, and only the few others list empty parts.
    """
    differ = 2 * high * (100 - percent) // (100 + percent)
    if differ == 0:
        return 1, 0
    def risk(spare: int) -> float:
        mean = (differ + 1 + spare) * math.exp(-low / (differ + 1 + spare))
        return max(1e-7, 1 - sum(math.exp(-mean + k * math.log(mean) - math.lgamma(k + 1)) for k in range(spare + 1)))
    spare = min(range(64), key=risk)
    return differ + 1 + spare, spare


def _signatures(members: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the set's parts, as the larger and as the smaller of a pair."""
    classes = _size_classes(percent, 1 << max(10, len(members).bit_length() + 1))
    own = int(np.searchsorted(classes, len(members), "right")) - 1
    spread, content, found = members >> np.uint64(33), mixed(members ^ np.uint64(0x2545F4914F6CDD1D)), []
    for level in (own, own + 1):
        count, spare = _parts(percent, classes[max(0, level - 1)], classes[level + 1] - 1)
        part = (spread % np.uint64(count)).astype(np.int64)
        sums = np.zeros(count, dtype=np.uint64)
        order = np.argsort(part, kind="stable")
        filled, first = np.unique(part[order], return_index=True)
        sums[filled] = np.add.reduceat(content[order], first)
        listed = np.arange(count) if count - len(filled) > spare else filled
        found.append(mixed(mixed(sums[listed]) + (listed + level * 1_000_003).astype(np.uint64)))
    return np.concatenate(found)


class _Level:
    """Nodes of one tree level."""

    def __init__(self, bits: np.ndarray, low: np.ndarray, high: np.ndarray, extra: np.ndarray) -> None:
        self.bits, self.low, self.high, self.extra = bits, low, high, extra

    def above(self, fanout: int) -> _Level:
        at = np.arange(0, len(self.low), fanout)
        return _Level(
            np.bitwise_or.reduceat(self.bits, at, axis=0), np.minimum.reduceat(self.low, at),
            np.maximum.reduceat(self.high, at), np.maximum.reduceat(self.extra, at),
        )

    def possible(self, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether nodes ``a`` and ``b`` may hold linked sets, by size and by largest overlap."""
        sizes = (100 * self.high[a] >= percent * self.low[b]) & (100 * self.high[b] >= percent * self.low[a])
        common = np.zeros(len(a), dtype=np.int64)
        some = np.flatnonzero(sizes)
        for k in range(0, len(some), 4096):
            now = some[k : k + 4096]
            common[now] = np.bitwise_count(self.bits[a[now]] & self.bits[b[now]]).sum(axis=1, dtype=np.int64)
        overlap = common + np.minimum(self.extra[a], self.extra[b])
        return sizes & ((100 + percent) * overlap >= percent * (self.low[a] + self.low[b]))


def bitmap(members: np.ndarray, width: int) -> np.ndarray:
    """A set as ``width`` bits, a power of two of 64 or more."""
    place = np.zeros(width, dtype=bool)
    place[(members % np.uint64(width)).astype(np.int64)] = True
    return np.packbits(place).view(np.uint64)


def possible_links(sizes: np.ndarray, bits: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Walk the signature tree over sets, in the given order, against itself; yields pairs of sets
    that sizes and bitmaps do not rule out."""
    levels = [_Level(bits, sizes, sizes, sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64))]
    fanouts = [LEAF]
    while len(levels[-1].low) > 1:
        levels.append(levels[-1].above(fanouts[-1]))
        fanouts.append(FANOUT)

    def below(a: np.ndarray, b: np.ndarray, depth: int) -> Iterator[tuple[int, int]]:
        if depth == 0:
            yield from zip(a.tolist(), b.tolist())
            return
        fanout, count = fanouts[depth - 1], len(levels[depth - 1].low)
        inside = np.arange(fanout)
        for k in range(0, len(a), NODE_PAIRS):
            x = (a[k : k + NODE_PAIRS, None, None] * fanout + inside[:, None] + 0 * inside).ravel()
            y = (b[k : k + NODE_PAIRS, None, None] * fanout + inside + 0 * inside[:, None]).ravel()
            real = (x <= y if depth > 1 else x < y) & (y < count)
            x, y = x[real], y[real]
            possible = levels[depth - 1].possible(x, y, percent)
            yield from below(x[possible], y[possible], depth - 1)

    top = np.zeros(1, dtype=np.int64)
    yield from below(top, top, len(levels) - 1)


def _connecting(count: int, pairs: Iterator[tuple[int, int]], linked) -> list[tuple[int, int]]:
    """The linked pairs that connect what was not connected before; others are not looked at."""
    parent, links = list(range(count)), []

    def root(k: int) -> int:
        while parent[k] != k:
            parent[k] = k = parent[parent[k]]
        return k

    for i, j in pairs:
        if (x := root(i)) != (y := root(j)) and linked(i, j):
            parent[x] = y
            links.append((i, j))
    return links


def join_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar sets, enough of them to connect all that are connected."""
    if len(sets) < 2:
        return []
    order = sorted(range(len(sets)), key=lambda k: (len(sets[k]).bit_length(), int(sets[k][0])))
    sizes = np.array([len(sets[k]) for k in order])
    width = 1 << min(16, max(8, int(4 * sizes.max()).bit_length()))
    bits = np.stack([bitmap(sets[k], width) for k in order])

    def linked(i: int, j: int) -> bool:
        x, y = sets[order[i]], sets[order[j]]
        common = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * common >= percent * (len(x) + len(y) - common)

    return [(order[i], order[j]) for i, j in _connecting(len(sets), possible_links(sizes, bits, percent), linked)]


def join_bitmaps(sizes: np.ndarray, bits: list[bytes], percent: int) -> list[tuple[int, int]]:
    """Pairs of sets that may be linked as far as their sizes and bitmaps tell, enough to connect all.

    Wider bitmaps are folded to the narrowest one's width.
    """
    if len(bits) < 2:
        return []
    width = min(map(len, bits)) // 8
    folded = np.stack([np.bitwise_or.reduce(np.frombuffer(b, np.uint64).reshape(-1, width), axis=0) for b in bits])
    return _connecting(len(bits), possible_links(sizes, folded, percent), lambda i, j: True)


def _in_block_pairs(members: DataFrame, percent: int) -> DataFrame:
    """``(group, i, j, first)``: the members ``(group, first, n)`` of every two blocks to compare.

    Blocks hold about :data:`BLOCK_MEMBERS` set members each, in order of set size, and a pair of
    blocks is left out when their sizes rule out a link.
    """
    placed = running_totals(members, ["group"], ["n", "first"], ["n"])
    placed = placed.withColumn("block", F.floor(F.col("n_before") / BLOCK_MEMBERS)).checkpoint()
    blocks = placed.groupBy("group", "block").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    other = blocks.select(F.col("group").alias("of"), F.col("block").alias("with"), F.col("low").alias("from"))
    same = F.col("block") == F.col("with")
    pairs = blocks.join(other, (F.col("group") == F.col("of")) & (F.col("block") <= F.col("with"))).where(
        same | (F.lit(percent) * F.col("from") <= 100 * F.col("high"))
    )
    tasks = pairs.select(
        "group", F.col("block").alias("i"), F.col("with").alias("j"),
        F.explode(F.when(same, F.array("block")).otherwise(F.array("block", "with"))).alias("block"),
    )
    return placed.join(tasks, ["group", "block"]).select("group", "i", "j", "first")


def _tight_groups(placed: DataFrame, shared: DataFrame, bits: DataFrame, percent: int) -> DataFrame:
    """``(group, first, n)``: the groups of texts to compare word by word.

    Common passages can chain texts into groups of any size whose members mostly have nothing else
    in common. A group that does not fit one block is therefore taken apart into the texts that
    agree in one part, each distinct set of them once. Signature trees over the bitmaps alone, which
    are a small fraction of the texts, show who may still be linked, and these form new groups.
    """
    sizes = placed.groupBy("group").agg(F.sum("n").alias("total"))
    small = placed.join(sizes.where(F.col("total") <= BLOCK_MEMBERS), "group").select("group", "first", "n")
    large = placed.join(sizes.where(F.col("total") > BLOCK_MEMBERS), "group").select("a", "first", "n").checkpoint()
    if large.isEmpty():
        return small
    agreeing = shared.join(large, "a").select("part", "a", "first", "n")
    same = agreeing.groupBy("part").agg(F.bit_xor(F.xxhash64("a", "first")).alias("x"), F.bit_xor(F.xxhash64("a", "first", F.lit(1))).alias("y"))
    once = same.groupBy("x", "y").agg(F.min("part").alias("part")).select("part")
    units = agreeing.join(once, "part").select(F.col("part").alias("group"), "first", "n")
    kind = placed.schema["first"].dataType.simpleString()

    def compare(group: pa.Table) -> pa.Table:
        found = join_bitmaps(group.column("n").to_numpy(), group.column("bits").to_pylist(), percent)
        return _taken(group.column("first"), found)

    held = _in_block_pairs(units, percent).join(bits, "first")
    candidates = connected_components(held.groupBy("group", "i", "j").applyInArrow(compare, f"a {kind}, b {kind}"))
    found = candidates.join(large, F.col("node") == F.col("first")).select(F.xxhash64("component").alias("group"), "first", "n")
    return small.unionByName(found)


def _taken(ids: pa.ChunkedArray, pairs: list[tuple[int, int]]) -> pa.Table:
    return pa.table({name: ids.take(pa.array([pair[k] for pair in pairs], pa.int64())) for k, name in enumerate("ab")})


@releasing_shuffles
def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``, one row per input row.

    Two documents are linked when the Jaccard similarity of their sets of ``words``-grams is at
    least ``percent`` hundredths. ``component_id`` is the least id that links lead to, itself
    included. Null and empty texts have no n-grams and are linked with nothing; neither are rows
    without an id, whose component is null. Rows sharing an id count as one document. Other columns
    are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))

    def describe(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            sets = [
                (len(s), _digest(s), bitmap(s, 1 << max(6, (2 * len(s)).bit_length())).tobytes())
                for s in shingle_sets((t.as_py() for t in part.column("text")), words)
            ]
            columns = [pa.array([s[k] for s in sets], kind) for k, kind in enumerate((pa.int64(), pa.binary(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "n_shingles", "digest", "bits"])

    def sign(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()  # copies within a task need no second set of rows
        for part in parts:
            found, names, held = [], [], 0
            for members in shingle_sets((t.as_py() for t in part.column("text")), words):
                if len(members) and (digest := _digest(members)) not in seen:
                    if len(seen) > 500_000:
                        seen.clear()
                    seen.add(digest)
                    found.append(_signatures(members, percent).view(np.int64))
                    names.append(np.full(len(found[-1]), int.from_bytes(digest[:8], "big", signed=True)))
                    held += len(found[-1])
                if held > 500_000:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(np.concatenate(names))], ["part", "a"])
                    found, names, held = [], [], 0
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(np.concatenate(names))], ["part", "a"])

    described = rows.mapInArrow(describe, f"doc_id {kind}, n_shingles bigint, digest binary, bits binary").checkpoint()
    texts = described.where("doc_id IS NOT NULL AND n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.min("n_shingles").alias("n"), F.min("bits").alias("bits")
    )
    texts = texts.withColumn("a", F.conv(F.hex(F.substring("digest", 1, 8)), 16, -10).cast("bigint")).checkpoint()

    # Groups of texts with an equal part. The first half of a digest names a text well enough here:
    # a clash only makes a group larger.
    parts = rows.where("doc_id IS NOT NULL").mapInArrow(sign, "part bigint, a bigint")
    shared = parts.selectExpr("part", "a", "min(a) OVER (PARTITION BY part) AS b", "max(a) OVER (PARTITION BY part) AS c")
    # Each text once in a part, however many tasks met it: texts listed twice would cancel out in a part's name.
    shared = shared.where("b < c").select("part", "a", "b").distinct().checkpoint()
    grouped = connected_components(shared).select(F.col("node").alias("a"), F.col("component").alias("group"))
    placed = texts.join(grouped, "a").select("group", "a", "first", "n").checkpoint()
    bits = texts.select("first", "n", "bits")
    members = _tight_groups(placed, shared, bits, percent)
    compared = _in_block_pairs(members, percent).withColumnRenamed("first", "doc_id")

    def link(group: pa.Table) -> pa.Table:
        found = join_sets(list(shingle_sets((t.as_py() for t in group.column("text")), words)), percent)
        return _taken(group.column("doc_id"), found)

    links = compared.join(rows, "doc_id").groupBy("group", "i", "j").applyInArrow(link, f"a {kind}, b {kind}")
    components = connected_components(links)
    named = texts.join(components, F.col("first") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "first").alias("component_id")
    )
    filled = described.where("doc_id IS NOT NULL AND n_shingles > 0").join(named, "digest")
    alone = described.where("doc_id IS NULL OR n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    return filled.select("doc_id", "n_shingles", "component_id").unionByName(alone.select("doc_id", "n_shingles", "component_id"))


@releasing_shuffles
def one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with one document of each group of similar ones: that with the least id.

    Of rows that share an id one stays. Rows without an id, and without a text, stay.
    """
    found = similar_documents(docs, words, percent).checkpoint()
    kept = without_ids(docs, found.where("component_id <> doc_id"))
    repeated = found.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").checkpoint()
    if repeated.isEmpty():
        return kept
    again = kept.join(repeated.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return without_ids(kept, repeated).unionByName(again.select(*kept.columns))
