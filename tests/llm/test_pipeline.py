"""The corpus pipeline as a whole: it goes on where it broke off, and its result is that of its stages."""

import pytest

import corpus_pipeline


def test_a_broken_run_goes_on_after_its_last_complete_stage(spark, data_root, tmp_path, monkeypatch):
    ran, broken = [], [True]

    def counted(name, stage):
        def run(spark, docs, folder):
            ran.append(name)
            if name == "decontamination" and broken:
                raise RuntimeError(broken.pop())
            return stage(spark, docs, folder)
        return name, run
    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(*s) for s in corpus_pipeline.STAGES])
    source, folder = str(data_root / "sf0.001"), str(tmp_path / "stages")
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, source, folder)
    tokens = corpus_pipeline.run(spark, source, folder)
    names = [n for n, _ in corpus_pipeline.STAGES]
    assert ran == [*names[:4], *names[3:]]
    kept = spark.read.parquet(f"{folder}/decontamination-1")
    documents = spark.read.parquet(f"{source}/documents.parquet")
    assert kept.columns == documents.columns and 0 < kept.count() < documents.count()
    assert {r.doc_id for r in tokens.select("doc_id").collect()} == {r.doc_id for r in kept.select("doc_id").collect()}
