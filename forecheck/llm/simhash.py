"""Near-duplicate documents by 64-bit SimHash fingerprints and BK-trees.

Fingerprints at most ``MAX_BITS`` apart agree on at least two of five bit blocks. Each pair of
blocks gives one table of shards, and each shard's distinct fingerprints are searched through a
BK-tree of their own. A shard over ``SHARD_LIMIT`` is divided by further bits, by the same argument,
until its free bits alone bound it; so no task holds an unbounded tree and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecheck.llm.components import components
from forecheck.llm.rows import KEY, document_key, map_batches, map_texts
from forecheck.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
SHARD_LIMIT = 4096
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_BLOCK = 1 << 16


def simhash(text: str, width: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit fingerprint: a bit is set if it is set in over half the shingles' hashes.

    Words are split at ASCII white space and A-Z lower-cased; a text of fewer words than ``width``
    is one shingle, and a text without words has fingerprint zero.
    """
    words = text.encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(width, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - width + 1]
    ends, digest = ends[width - 1:], xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), _BLOCK):
        pairs = zip(starts[at:at + _BLOCK].tolist(), ends[at:at + _BLOCK].tolist())
        hashes = np.array([digest(joined[s:e], SEED) for s, e in pairs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, keep=("doc_id",), width: int = SHINGLE_WORDS) -> DataFrame:
    """The ``keep`` columns and ``fingerprint`` (the 64 bits as a signed long) of each document."""
    def start():
        return lambda texts: [np.array([simhash(t, width) for t in texts], np.uint64).view(np.int64)]
    return map_texts(docs, start, "fingerprint bigint", keep)


class BKTree:
    """Fingerprints in a tree whose child edges are keyed by the Hamming distance to the parent."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def near(self, value: int, radius: int) -> list[int]:
        """Positions of values within ``radius``; only edges that can lead to one are followed."""
        found, todo = [], [0] if self.values else []
        while todo:
            at = todo.pop()
            gap = (self.values[at] ^ value).bit_count()
            if gap <= radius:
                found.append(at)
            edges = self.children[at]
            todo += [edges[d] for d in range(gap - radius, gap + radius + 1) if d in edges]
        return found

    def add(self, value: int) -> int:
        """Insert a value that is not in the tree yet; returns its position."""
        at, new = 0, len(self.values)
        while new:
            gap = (self.values[at] ^ value).bit_count()
            if gap not in self.children[at]:
                self.children[at][gap] = new
                break
            at = self.children[at][gap]
        self.values.append(value)
        self.children.append({})
        return new


def shard_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join each of a shard's groups: at most one per value, not all pairs."""
    tree, parent = BKTree(), []

    def top(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for value in values:
        near = {top(i) for i in tree.near(value, radius)}
        at = tree.add(value)
        parent.append(at)
        for i in near:
            parent[max(i, top(at))] = min(i, top(at))
    mask = (1 << 64) - 1
    signed = [v - (mask + 1) if v >> 63 else v for v in values]
    for i in range(len(values)):
        if (root := top(i)) != i:
            yield signed[i], signed[root]


def _blocks(bits: list[int], n: int) -> list[int]:
    """``bits`` dealt into ``n`` masks of even size."""
    return [sum(1 << b for b in part.tolist()) for part in np.array_split(np.array(bits), n)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _search(shards: DataFrame, radius: int) -> DataFrame:
    """Links within each shard (mask, value); shards stream through the tasks one after another."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((0, 3), np.int64)
        for batch in batches:
            rows = np.column_stack([batch.column(i).to_numpy() for i in range(3)])
            rows = np.concatenate((rest, rows))
            cuts = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(1)) + 1
            last = int(cuts[-1]) if len(cuts) else 0
            yield _linked(rows[:last], cuts[:-1], radius)
            rest = rows[last:]
        yield _linked(rest, np.empty(0, np.int64), radius)

    ordered = shards.repartition("mask", "value").sortWithinPartitions("mask", "value", "fingerprint")
    return map_batches(ordered, run, "a bigint, b bigint")


def _linked(rows: np.ndarray, cuts: np.ndarray, radius: int) -> pa.RecordBatch:
    bounds = np.concatenate(([0], cuts, [len(rows)])).astype(np.int64)
    links: list[tuple[int, int]] = []
    for i in np.flatnonzero(np.diff(bounds) > 1):
        links += shard_links(rows[bounds[i]:bounds[i + 1], 2].view(np.uint64).tolist(), radius)
    return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])


def near_links(distinct: DataFrame, radius: int = MAX_BITS, limit: int = SHARD_LIMIT) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits of each other."""
    masks = [a | b for a, b in combinations(_blocks(list(range(64)), radius + 2), 2)]
    rows = distinct.select("fingerprint", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask"))
    links = None
    while True:
        shards = rows.select("mask", F.expr("mask & fingerprint").alias("value"), "fingerprint")
        large = shards.groupBy("mask", "value").count().where(F.col("count") > limit).drop("count").checkpoint()
        bounded = all(2 ** (64 - m.bit_count()) <= limit for m in masks)
        done = bounded or large.isEmpty()
        found = _search(shards if done else shards.join(large, ["mask", "value"], "left_anti"), radius)
        links = found if links is None else links.unionByName(found)
        if done:
            return links
        finer = {m: [m | part for part in _blocks([b for b in range(64) if not m >> b & 1], radius + 1)] for m in masks}
        masks = sorted({x for parts in finer.values() for x in parts})
        table = F.create_map(*[x for m, parts in finer.items() for x in
                               (F.lit(_signed(m)), F.array(*[F.lit(_signed(p)) for p in parts]))])
        rows = (shards.join(large, ["mask", "value"], "left_semi")
                .select("fingerprint", F.explode(table[F.col("mask")]).alias("mask")).distinct())


def fingerprint_groups(prints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """(fingerprint, group) for the distinct fingerprints of ``prints``; group is one of its members."""
    distinct = prints.select("fingerprint").distinct().checkpoint()
    linked = components(near_links(distinct, radius)).checkpoint()
    return (distinct.join(linked, distinct["fingerprint"] == linked["node"], "left")
            .select("fingerprint", F.coalesce("component", "fingerprint").alias("group")))


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    component_id is the smallest doc_id that is reachable over fingerprints ``radius`` or fewer bits
    apart, itself included. Null and empty texts have fingerprint zero and are linked like others;
    repeated rows stay; null ids are passed over when the smallest is taken. No rows give no rows.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, ["doc_id"], width).checkpoint()
    named = _with_least(prints, "doc_id", radius)
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("least").alias("component_id"))


def _with_least(prints: DataFrame, column: str, radius: int) -> DataFrame:
    """(fingerprint, least): the least ``column`` over each fingerprint's group."""
    firsts = prints.groupBy("fingerprint").agg(F.min(column).alias("least"))
    groups = firsts.join(fingerprint_groups(prints, radius), "fingerprint").checkpoint()
    least = groups.groupBy("group").agg(F.min("least").alias("least")).checkpoint()
    return groups.drop("least").join(least, "group").select("fingerprint", "least").checkpoint()


def drop_near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """The documents with one row left of each group: that of the smallest doc_id (null ids last).

    All columns are kept as they are. Documents without words form one group.
    """
    checkpoint_root(docs.sparkSession)
    keyed = docs.select("doc_id", "text", *document_key())
    prints = fingerprints(keyed, ["doc_id", *KEY], width).select(
        F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", *KEY).alias("row"), "fingerprint").checkpoint()
    chosen = _with_least(prints, "row", radius).select("least.*").select(*KEY).distinct()
    rows = docs.select(F.struct("*").alias("doc"), *document_key()).join(chosen, KEY, "left_semi")
    # Repeated rows share a key, and the join has already brought them together.
    return rows.dropDuplicates(KEY).select("doc.*")
