"""From raw documents to token ids: five stages, each written as Parquet and read again by the next.

    from corpus_pipeline import run
    tokens = run(spark, "/data/corpus")      # a folder with documents.parquet and benchmark.parquet

A run that was given a ``folder`` for its stages goes on after the last complete one when it is started again, and
a lost executor costs no more than the tasks it held. Set ``spark.checkpoint.dir`` to a folder that all executors
share. Null texts have no language, so they go in the first stage, as texts without letters do; repeated rows and
near copies end as one document. Columns that documents have besides text stay as they are up to the last stage.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from forecheck.llm import jobs
from forecheck.session import path_exists, run_folder
from forecheck.tables import read_table

STAGES = [
    ("language_id", jobs.keep_known_languages),
    ("line_dedup", jobs.remove_shared_lines),
    ("near_dedup", jobs.keep_one_of_near_duplicates),
    ("decontamination", jobs.remove_benchmark_leaks),
    ("tokens", jobs.tokens_of_documents),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the last one's rows.

    The stages' tables lie in ``folder``, which belongs to one input, or else in a fresh one.
    """
    docs, folder = read_table(spark, sf_dir, "documents"), folder or run_folder(spark, "corpus")
    for name, stage in STAGES:
        # What a broken write left behind stays where it is, and the stage is written beside it.
        tries = (f"{folder}/{name}-{n}" for n in count(1))
        path = next(p for p in tries if path_exists(spark, f"{p}/_SUCCESS") or not path_exists(spark, p))
        if not path_exists(spark, path):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
