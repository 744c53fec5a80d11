"""Pending documents read straight from landing folders, exactly as the collectors left them.

Spark's own file readers pass over empty files and names that begin with ``_`` or ``.``; this data source lists and
reads the files itself. Only the folders that hold pending files are listed, so archives of handled files below
them cost nothing. Folders may be local, on a shared mount or in any store that Arrow can open by its URI.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fnmatch import fnmatchcase

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from forecheck.session import reach_package
from forecheck.sources.landing import pending

# Where each feed's pending files lie, relative to the landing root.
PENDING_FOLDERS = ("*/kma/ultrashort", "*/kma/current", "*/nws/hourly", "*/metno/hourly", "owm-*")
# A task reads about so many bytes, or so many files if they are small.
TASK_BYTES = 64 << 20
TASK_FILES = 2000
_BATCH_BYTES = 8 << 20
_SCHEMA = pa.schema([("path", pa.string()), ("body", pa.string()), ("n_bytes", pa.int64()),
                     ("modified_at", pa.timestamp("us", tz="UTC"))])


@dataclass
class Files(InputPartition):
    """Paths relative to the root that one task reads."""
    paths: list[str]


class FolderReader(DataSourceReader):
    def __init__(self, root: str, folders: tuple[str, ...]):
        self.root, self.folders = root, folders

    def _open(self) -> tuple[fs.FileSystem, str]:
        store, base = fs.FileSystem.from_uri(self.root)
        return store, base.rstrip("/")

    def files(self) -> Iterator[tuple[str, int]]:
        """Path and size of every file directly in a matching folder."""
        store, base = self._open()

        def entries(folder: str) -> list[fs.FileInfo]:
            return store.get_file_info(fs.FileSelector(f"{base}/{folder}".rstrip("/"), allow_not_found=True))
        for pattern in self.folders:
            found = [""]
            for part in pattern.split("/"):
                found = [f"{folder}/{e.base_name}".lstrip("/") for folder in found for e in entries(folder)
                         if e.type == fs.FileType.Directory and fnmatchcase(e.base_name, part)]
            for folder in found:
                yield from ((f"{folder}/{e.base_name}", e.size) for e in entries(folder) if e.type == fs.FileType.File)

    def partitions(self) -> list[Files]:
        tasks, size = [Files([])], 0
        for path, n_bytes in self.files():
            if size + n_bytes > TASK_BYTES and tasks[-1].paths or len(tasks[-1].paths) >= TASK_FILES:
                tasks.append(Files([]))
                size = 0
            tasks[-1].paths.append(path)
            size += n_bytes
        return tasks

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, base = self._open()
        rows, size = [], 0
        for path in partition.paths:
            try:
                modified = store.get_file_info(f"{base}/{path}").mtime
                with store.open_input_stream(f"{base}/{path}", compression=None) as file:
                    data = file.read()
            except FileNotFoundError:  # a loader has moved it since the folders were listed
                continue
            rows.append((path, data.decode(errors="replace"), len(data), modified))
            size += len(data)
            if size > _BATCH_BYTES:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), _SCHEMA.types)), schema=_SCHEMA)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), _SCHEMA.types)), schema=_SCHEMA)


class LandingFolder(DataSource):
    """``spark.read.format("landing_folder").load(root)``: every pending file with its text, size and time."""

    @classmethod
    def name(cls) -> str:
        return "landing_folder"

    def schema(self) -> str:
        return "path string, body string, n_bytes bigint, modified_at timestamp"

    def reader(self, schema) -> FolderReader:
        return FolderReader(self.options["path"], PENDING_FOLDERS)


def pending_files(spark: SparkSession, root: str) -> DataFrame:
    """Pending documents below ``root`` as (path, body, n_bytes, modified_at, feed); ``path`` is relative to it."""
    reach_package(spark)
    spark.dataSource.register(LandingFolder)
    return pending(spark.read.format(LandingFolder.name()).load(root))
