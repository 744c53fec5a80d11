"""Shared plumbing: mapping whole texts in Arrow batches, and keys that identify a document row."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from forecheck.session import reach_package

# Texts turned into Python objects at a time, so a batch of long texts is never held twice.
TEXTS_AT_ONCE = 256
_held: dict[tuple, Any] = {}


def held_by_worker(make: Callable[..., Any], *args: Hashable) -> Any:
    """``make(*args)``, kept by the Python worker for later tasks that ask for the same; it keeps one such object."""
    if (make.__name__, *args) not in _held:
        _held.clear()
        _held[make.__name__, *args] = make(*args)
    return _held[make.__name__, *args]


def map_batches(rows: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: StructType | str, holds: bool = False) -> DataFrame:
    """``mapInArrow`` with workers that can import this package.

    Workers outlive a stage, so a task frees what earlier ones left with ``held_by_worker``, unless it ``holds`` too.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not holds:
            free_worker()
        yield from run(batches)

    reach_package(rows.sparkSession)
    return rows.mapInArrow(task, schema)


def free_worker() -> None:
    """Let go of what this Python worker keeps between tasks."""
    if _held:
        _held.clear()
        pa.default_memory_pool().release_unused()


def map_texts(docs: DataFrame, start: Callable[[], Callable[..., Sequence]], added: str,
              keep: Sequence[str] = ("doc_id",), also: Sequence[str] = (), arrow: bool = False, holds: bool = False) -> DataFrame:
    """The ``keep`` columns of ``docs`` plus the ``added`` columns computed from each whole text.

    ``start`` runs once per task. It returns a function from a list of texts (null as "") and one list
    for each column of ``also`` to one sequence per added column (a DDL string); with ``arrow`` it gets
    Arrow arrays instead of lists. Nothing is shuffled, and other columns are not read. ``holds`` is as in
    ``map_batches``.
    """
    rows = docs.select(*keep, F.coalesce(F.col("text"), F.lit("")).alias("__text"), *also)
    new = StructType.fromDDL(added)
    n_kept = len(keep)
    schema = StructType(rows.schema.fields[:n_kept] + new.fields)
    types, names = [to_arrow_type(f.dataType) for f in new], schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = start()
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                given = part.columns[n_kept:]
                made = scan(*(given if arrow else [c.to_pylist() for c in given]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in range(n_kept)] +
                    [c if isinstance(c, pa.Array) else pa.array(c, type=t) for c, t in zip(made, types)],
                    names=names)

    return map_batches(rows, run, schema, holds)


def document_key() -> list[Column]:
    """Two 64-bit hashes of (doc_id, text), never null: equal only for repeated rows of a document."""
    return [F.xxhash64("doc_id", "text").alias("__k1"), F.xxhash64("text", F.lit("#"), "doc_id").alias("__k2")]


KEY = ["__k1", "__k2"]


def fold(column: str, buckets: int) -> Column:
    """CRC-32 of a column's text modulo ``buckets``: a reproducible split of documents into folds."""
    return F.crc32(F.col(column).cast("string")) % buckets
