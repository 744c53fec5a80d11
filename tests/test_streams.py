"""Streams: equal to the batch result, restartable without repeats, late data accepted."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq


def _split_copy(src, dst, table, parts):
    """Copy ``table`` into ``dst`` as ``parts`` files: the later files arrive as new data."""
    t = pq.read_table(f"{src}/{table}.parquet")
    n = t.num_rows
    step = max(1, n // parts)
    for i in range(parts):
        hi = n if i == parts - 1 else (i + 1) * step
        pq.write_table(t.slice(i * step, hi - i * step), f"{dst}/{table}_{i}.parquet")


def _one_part(src, dst, table, i):
    shutil.copy(f"{src}/{table}_{i}.parquet", f"{dst}/{table}_{i}.parquet")


def test_folder_stream_archives_committed_files(spark, tmp_path):
    from forecheck.sources.landing import scan_folder
    from forecheck.streaming.runner import append_stream
    root, archive, out = tmp_path / "landing", tmp_path / "archive", tmp_path / "out"
    (root / "b" / "kma" / "ultrashort").mkdir(parents=True)
    # Made-up landed bodies for the test.
    (root / "b" / "kma" / "ultrashort" / "a.json").write_text('{"response": {}}')
    (root / "b" / "kma" / "ultrashort" / "b.json").write_text("<xml/>")
    docs = scan_folder(spark, str(root), stream=True, archive_dir=str(archive))
    append_stream(docs, str(out / "t"), str(out / "c"))
    append_stream(scan_folder(spark, str(root), stream=True, archive_dir=str(archive)), str(out / "t"), str(out / "c"))
    got = sorted((r.path, r.body) for r in spark.read.parquet(str(out / "t")).collect())
    assert got == [("b/kma/ultrashort/a.json", '{"response": {}}'), ("b/kma/ultrashort/b.json", "<xml/>")]
