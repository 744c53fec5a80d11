"""Dropping lines that many documents share, with an index that documents can join and leave.

The index is a table of exact reference counts: in how many documents each line key occurs. Cuckoo
filters over the keys that are frequent, one per shard, tell most other lines apart at once; what
passes them is settled against the exact counts. Counts and filters both take insertions and deletions.
The number of shards follows the number of frequent keys, so that no filter outgrows a task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecheck.llm.rows import KEY, document_key, map_batches, map_texts
from forecheck.session import checkpoint_root, reach_package, run_folder

MIN_DOCS = 10
# There are at least this many shards, and more once they would hold more keys than this each.
SHARDS = 64
SHARD_KEYS = 1 << 18
# Filters up to this many bytes in all go to every task; beyond it, the lines go to the filters.
FILTER_BYTES = 64 << 20
# Then each shard's lines are spread over this many copies of its filter, as one line may be in most documents.
COPIES = 16
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def line_hashes(text: str) -> list[bytes]:
    """A 128-bit hash of each line's key: stripped of ASCII white space, A-Z lower-cased; b"" if nothing is left."""
    keys = [line.strip() for line in text.encode().translate(_LOWER).split(b"\n")]
    return [xxhash.xxh3_128_digest(k) if k else b"" for k in keys]


class CuckooFilter:
    """Membership of 64-bit hashes in buckets of four 16-bit marks; members can be taken out again."""

    def __init__(self, capacity: int = 0, table: bytes | None = None):
        if table is None:
            buckets = 1 << max(2, (capacity * 5 // 16 + 1).bit_length())
            self.marks = np.zeros((buckets, 4), np.uint16)
        else:
            self.marks = np.frombuffer(table, np.uint16).reshape(-1, 4).copy()

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        last = np.uint64(len(self.marks) - 1)
        mark = (hashes >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
        first = hashes & last
        return mark, first.astype(np.int64), (first ^ self._jump(mark)).astype(np.int64)

    def _jump(self, mark) -> np.ndarray:
        return np.asarray(mark).astype(np.uint64) * np.uint64(0x5BD1E995) & np.uint64(len(self.marks) - 1)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may be a member; never False for one."""
        mark, a, b = self._places(hashes)
        return ((self.marks[a] == mark[:, None]) | (self.marks[b] == mark[:, None])).any(1)

    def insert(self, value: int) -> bool:
        """Add one hash; False if there is no room left, and then a larger filter has to be built."""
        mark, a, b = (x[0] for x in self._places(np.array([value], np.uint64)))
        for at in (a, b):
            free = np.flatnonzero(self.marks[at] == 0)
            if len(free):
                self.marks[at, free[0]] = mark
                return True
        undo, at = [], a
        for turn in range(500):
            slot = turn % 4
            undo.append((at, slot, self.marks[at, slot]))
            mark, self.marks[at, slot] = self.marks[at, slot], mark
            at = int(np.uint64(at) ^ self._jump(mark))
            free = np.flatnonzero(self.marks[at] == 0)
            if len(free):
                self.marks[at, free[0]] = mark
                return True
        for at, slot, old in reversed(undo):
            self.marks[at, slot] = old
        return False

    def delete(self, value: int) -> bool:
        """Take out one hash that was inserted before; False if there is none like it."""
        mark, a, b = (x[0] for x in self._places(np.array([value], np.uint64)))
        for at in (a, b):
            held = np.flatnonzero(self.marks[at] == mark)
            if len(held):
                self.marks[at, held[0]] = 0
                return True
        return False

    @classmethod
    def of(cls, hashes: list[int]) -> CuckooFilter:
        capacity = len(hashes)
        while True:
            made = cls(capacity)
            if all(made.insert(h) for h in hashes):
                return made
            capacity = 2 * capacity + 8


def _hash64(lines: pd.Series | list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(lines), "<u8")[::2]


def _shard(shards: int) -> Column:
    return F.pmod(F.crc32("line"), F.lit(shards)).cast("int")


def document_lines(docs: DataFrame) -> DataFrame:
    """One row per document and distinct non-empty line key: the document's key columns and ``line``."""
    def start():
        return lambda texts: [[list(set(line_hashes(t)) - {b""}) for t in texts]]
    lines = map_texts(docs.select("text", *document_key()), start, "lines array<binary>", KEY)
    return lines.select(*KEY, F.explode("lines").alias("line"))


def reference_counts(docs: DataFrame) -> DataFrame:
    """(line, n_docs): in how many documents each line key occurs. Counted before the shuffle, then summed."""
    return document_lines(docs).groupBy("line").agg(F.count(F.lit(1)).alias("n_docs"))


def change_counts(counts: DataFrame, inserted: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """The counts after documents have been inserted or deleted; keys no longer in any document go."""
    for docs, sign in ((inserted, 1), (deleted, -1)):
        if docs is not None:
            counts = counts.unionByName(reference_counts(docs).withColumn("n_docs", sign * F.col("n_docs")))
    return counts.groupBy("line").agg(F.sum("n_docs").alias("n_docs")).where("n_docs > 0")


FILTERS = "shard int, shards int, filter binary"


def build_filters(counts: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """(shard, shards, filter): a cuckoo filter for each of the ``shards`` of keys found in ``min_docs`` documents.

    ``counts`` are read twice, first for the number of frequent keys; they are best read from a written table.
    """
    frequent = counts.where(F.col("n_docs") >= min_docs)
    return _filters_of(frequent, max(SHARDS, -(-frequent.count() // SHARD_KEYS)))


def _filters_of(frequent: DataFrame, shards: int) -> DataFrame:
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        made = CuckooFilter.of(_hash64(rows["line"]).tolist())
        return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "shards": [shards], "filter": [made.marks.tobytes()]})
    reach_package(frequent.sparkSession)
    return frequent.select("line", _shard(shards).alias("shard")).groupBy("shard").applyInPandas(build, FILTERS)


def change_filters(filters: DataFrame, before: DataFrame, after: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """The filters once counts went from ``before`` to ``after``: only keys that crossed ``min_docs`` are touched.

    A shard that has no room left is built anew from ``after``, and all are if their number no longer fits the keys.
    """
    first, frequent = filters.first(), after.where(F.col("n_docs") >= min_docs)
    if first is None or frequent.count() > 2 * first.shards * SHARD_KEYS:
        return build_filters(after, min_docs)
    shards = first.shards
    old = before.where(F.col("n_docs") >= min_docs).select("line", F.lit(-1).alias("way"))
    crossed = (old.unionByName(frequent.select("line", F.lit(1).alias("way")))
               .groupBy("line").agg(F.sum("way").alias("way")).where("way <> 0").withColumn("shard", _shard(shards)))

    def change(held: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        made = CuckooFilter(table=held["filter"].iloc[0]) if len(held) else CuckooFilter(len(rows))
        hashes = _hash64(rows["line"]).tolist() if len(rows) else []
        fits = all(made.insert(value) if way > 0 else made.delete(value)
                   for value, way in sorted(zip(hashes, rows["way"]), key=lambda x: x[1]))
        shard = (held if len(held) else rows)["shard"].iloc[0]
        return pd.DataFrame({"shard": [shard], "shards": [shards], "filter": [made.marks.tobytes() if fits else None]})

    spark = filters.sparkSession
    reach_package(spark)
    checkpoint_root(spark)
    changed = filters.groupBy("shard").cogroup(crossed.groupBy("shard")).applyInPandas(change, FILTERS).checkpoint()
    full = changed.where(F.col("filter").isNull()).select("shard")
    anew = frequent.withColumn("shard", _shard(shards)).join(full, "shard", "left_semi")
    return changed.where(F.col("filter").isNotNull()).unionByName(_filters_of(anew, shards))


def _may_be_frequent(lines: DataFrame, filters: DataFrame) -> DataFrame:
    """The lines that pass their shard's filter."""
    checkpoint_root(lines.sparkSession)
    filters = filters.checkpoint()
    size, shards = filters.agg(F.sum(F.octet_length("filter")), F.max("shards")).first()
    lines = lines.withColumn("shard", _shard(shards or SHARDS))
    return (_filters_to_lines if (size or 0) <= FILTER_BYTES else _lines_to_filters)(lines, filters).drop("shard")


def _filters_to_lines(lines: DataFrame, filters: DataFrame) -> DataFrame:
    """Every task gets all filters, and no line is shuffled."""
    tables = {r["shard"]: bytes(r["filter"]) for r in filters.collect()}

    def run(batches):
        held = {s: CuckooFilter(table=t) for s, t in tables.items()}
        for batch in batches:
            shards, hashes = batch.column("shard").to_numpy(), _hash64(batch.column("line").to_pylist())
            keep = np.zeros(batch.num_rows, bool)
            for s in np.intersect1d(shards, list(held)).tolist():
                of = np.flatnonzero(shards == s)
                keep[of] = held[s].contains(hashes[of])
            yield batch.filter(keep)
    return map_batches(lines, run, lines.schema)


def _lines_to_filters(lines: DataFrame, filters: DataFrame) -> DataFrame:
    """Lines are shuffled to their shard's filter, so that a task holds one filter at a time, whatever their number."""
    copies = filters.select("shard", "filter", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))).alias("copy"))
    spread = lines.withColumn("copy", F.pmod(F.col(KEY[0]), F.lit(COPIES)).cast("int"))
    met = (spread.unionByName(copies, allowMissingColumns=True).repartition("shard", "copy")
           .sortWithinPartitions("shard", F.col("filter").isNull()))
    names = lines.columns

    def run(batches):
        shard, held = None, None
        for batch in batches:
            shards, tables, own = batch.column("shard").to_numpy(), batch.column("filter"), batch.column("line")
            is_line, keep = tables.is_null().to_numpy(zero_copy_only=False), np.zeros(batch.num_rows, bool)
            for s in np.unique(shards).tolist():
                of = np.flatnonzero(shards == s)
                if not is_line[of[0]]:
                    shard, held = s, CuckooFilter(table=tables[int(of[0])].as_py())
                of = of[is_line[of]]
                if shard == s and len(of):
                    keep[of] = held.contains(_hash64(own.take(pa.array(of)).to_pylist()))
            yield batch.select(names).filter(keep)
    return map_batches(met, run, lines.schema)


def drop_shared_lines(docs: DataFrame, min_docs: int = MIN_DOCS, counts: DataFrame | None = None) -> DataFrame:
    """All columns of ``docs`` as ``doc``, the text without shared lines, n_lines (before) and n_dropped.

    A line goes from every document if its key occurs in ``min_docs`` documents or more, by ``counts``
    or else by ``docs`` themselves. Lines that are blank stay. Each row counts as a document, repeated
    rows too; a null text is one empty line and comes back as "".
    """
    spark = docs.sparkSession
    if counts is None:
        folder = f"{run_folder(spark, 'line_counts')}/counts"
        reference_counts(docs).where(F.col("n_docs") >= min_docs).write.parquet(folder)
        counts = spark.read.parquet(folder)
    frequent = counts.where(F.col("n_docs") >= min_docs)
    found = _may_be_frequent(document_lines(docs), build_filters(frequent, min_docs)).join(frequent, "line")
    hits = found.groupBy(*KEY).agg(F.collect_set("line").alias("shared"))
    rows = docs.select(F.struct("*").alias("doc"), "text", *document_key()).join(hits, KEY, "left")

    def start():
        def scan(texts, shared):
            kept, before, dropped = [], [], []
            for text, gone in zip(texts, shared):
                lines = text.split("\n")
                left = lines
                if gone:
                    gone = set(gone)
                    left = [x for x, h in zip(lines, line_hashes(text)) if h not in gone]
                kept.append("\n".join(left))
                before.append(len(lines))
                dropped.append(len(lines) - len(left))
            return kept, before, dropped
        return scan
    return map_texts(rows, start, "kept string, n_lines bigint, n_dropped bigint", ["doc"], ["shared"])


def line_digests(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Per document: doc_id, n_lines, n_dropped and the SHA-256 of the text that is left."""
    return drop_shared_lines(docs.select("doc_id", "text"), min_docs).select(
        "doc.doc_id", "n_lines", "n_dropped", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))


def without_shared_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """The documents with their shared lines gone from ``text``; every other column is as it was."""
    rows = drop_shared_lines(docs, min_docs)
    return rows.select(*[F.col("kept").alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])
