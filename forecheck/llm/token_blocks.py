"""Token ids of a corpus written as Simple-8b blocks in document order, and read back.

A block table has one row per block: the range it belongs to, its documents' ids and lengths, where
it starts among the range's token ids, and the packed words. Spark writes and commits it as Parquet,
so it works on any storage and a task that runs again leaves nothing twice.
"""

from __future__ import annotations

import unicodedata
from array import array
from codecs import charmap_decode
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from forecheck.llm.chunks import ChunkEncoder
from forecheck.llm.rows import held_by_worker, map_batches
from forecheck.llm.simple8b import pack, unpack

END_ID = 1
BLOCK_IDS = 1 << 17
# Bytes of text encoded at a time: a chunk is looked up once in them, however often it occurs.
TEXT_BYTES = 6 << 20
_BLOCKS = "part int, start bigint, doc_ids array<bigint>, lengths array<bigint>, words binary"
_ARROW = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
_NAMES = ["part", "start", "doc_ids", "lengths", "words"]


def library_encoder(spec: str) -> ChunkEncoder:
    """Encodes with the ``tokenizers`` library, each distinct chunk of white-space-free text once.

    A chunk of letters alone is one piece, so it goes straight to the library's model, written in the signs that the
    vocabulary has for its bytes. All that normalising does to such a chunk is to lower its case. Other chunks, and those
    with letters that normalising takes apart, are normalised and split by the library too. So are all chunks if it
    doesn't take each of their letters for one.
    """
    tokenizer = Tokenizer.from_str(spec)
    split, merge = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize
    # Visible Latin-1 bytes are written as themselves, and the others, in order, as the rest of the alphabet.
    alphabet = set(pre_tokenizers.ByteLevel.alphabet())
    rest = iter(sorted(c for c in alphabet if c > "\u00ff"))
    signs = "".join([chr(b) if chr(b) in alphabet else next(rest) for b in range(256)])
    blank = signs[ord(" ")]

    def by_library(chunks: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]

    def encode_new(chunks: list[str]) -> list[bytes]:
        # A few letters become two signs in lower case, and a capital sigma's small form depends on its place.
        whole = [c.isalpha() and (c.isascii() or (
            c.lower().isalpha() and "\u03a3" not in c and unicodedata.is_normalized("NFC", c))) for c in chunks]
        text = " ".join(compress(chunks, whole)).lower()
        if len(split("".join(set(text) - {" "}))) != 1:
            return by_library(chunks)
        pieces = iter(charmap_decode(text.encode(), "strict", signs)[0].split(blank))
        odd = [c for c, w in zip(chunks, whole) if not w]
        others = iter(by_library(odd) if odd else [])
        return [array("I", [t.id for t in merge(next(pieces))]).tobytes() if w else next(others) for w in whole]

    return ChunkEncoder(encode_new)


def text_slices(batch: pa.RecordBatch, column: int, size: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """A batch's rows in order, in parts that hold less than ``size`` bytes of text besides their first row's."""
    ends = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = (np.flatnonzero(np.diff(ends // size)) + 1).tolist()
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
        if a < b:
            yield batch.slice(a, b - a)


def write_blocks(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Write the token ids of all texts, ``end_id`` after each, in ascending doc_id order.

    Ranges of doc_id are dealt to tasks, so ranges in order, and blocks in order within them, hold the
    whole sequence. Null ids come first; rows that share an id lie in the order of a hash of their text.
    A null or empty text has its end id alone. A document is never split between blocks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, start = held_by_worker(library_encoder, spec), TaskContext.get().partitionId(), 0
        docs, lengths, held, size = [], [], [], 0

        def block() -> pa.RecordBatch:
            row = [part, start, docs, lengths, pack(np.concatenate(held))]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _ARROW)], names=_NAMES)

        for batch in batches:
            for some in text_slices(batch, 1):
                ids, bounds = encode(some.column(1))
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                for doc_id, a, b in zip(some.column(0).to_pylist(), bounds.tolist(), bounds[1:].tolist()):
                    docs.append(doc_id)
                    lengths.append(b - a)
                    held.append(ids[a:b])
                    size += b - a
                    if size >= BLOCK_IDS:
                        yield block()
                        start, docs, lengths, held, size = start + size, [], [], [], 0
        if held:
            yield block()

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("tie"))
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(ranges, "doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    map_batches(ordered, run, _BLOCKS, holds=True).write.parquet(path)


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """One row per written document: doc_id, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, the end id included. Only one total per range
    of documents is summed in a single task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                ids, ends = unpack(row["words"]).astype("<u4"), np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["part"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts + row["start"], pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    names=["part", "doc_id", "start", "ids"])

    blocks = spark.read.schema(_BLOCKS).parquet(path)
    totals = blocks.groupBy("part").agg(F.max(F.expr("start + aggregate(lengths, 0L, (a, x) -> a + x)")).alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    # One row per range, of which there are as many as shuffle partitions.
    return (map_batches(blocks, run, "part int, doc_id bigint, start bigint, ids binary")
            .join(F.broadcast(offsets), "part")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids"))


def block_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per written document: doc_id, start, n_tokens (the end id included) and the CRC-32 of its ids."""
    return read_blocks(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
