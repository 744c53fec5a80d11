"""Reading landing folders that hold empty files and unusual names, which are made up for the test."""

from forecheck.sources import folder

FILES = {
    "bucket/kma/ultrashort/plain.json": "{}", "bucket/kma/ultrashort/_empty": "", "bucket/kma/ultrashort/.hidden": " \r\n a\n",
    "b 2/nws/hourly/100%25 + ü:é 한국.json": "한국어\n", "owm-x/a?b*[c].json": "x" * 100_000, "owm-x/z.gz": "not compressed",
    "bucket/kma/ultrashort/done/old.json": "done", "bucket/kma/other/x.json": "no feed", "top.json": "no folder",
    "owm-x/invalid/y.json": "bad", "bucket/metno/hourly/last_modified/1_2": "state"}
PENDING = {p for p in FILES if p.startswith(("bucket/kma/ultrashort/", "b 2/", "owm-x/")) and "done" not in p and "invalid" not in p}


def test_pending_files_are_read_as_they_are(spark, tmp_path, monkeypatch):
    for path, body in FILES.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(body.encode())
    rows = folder.pending_files(spark, str(tmp_path)).collect()
    assert {r.path: (r.body, r.n_bytes) for r in rows} == {p: (FILES[p], len(FILES[p].encode())) for p in PENDING}
    assert len(rows) == len(PENDING) and all(r.modified_at for r in rows)

    monkeypatch.setattr(folder, "TASK_FILES", 2)
    reader = folder.FolderReader(f"file://{tmp_path}", folder.PENDING_FOLDERS)
    tasks = reader.partitions()
    assert len(tasks) == 3
    (tmp_path / "owm-x/z.gz").rename(tmp_path / "owm-x/invalid/z.gz")
    left = [p for t in tasks for batch in reader.read(t) for p in batch.column("path").to_pylist()]
    assert sorted(left) == sorted(PENDING - {"owm-x/z.gz"})


def test_a_missing_or_empty_folder_gives_no_rows(spark, tmp_path):
    assert folder.pending_files(spark, str(tmp_path / "none")).count() == 0
    assert folder.pending_files(spark, str(tmp_path)).count() == 0
