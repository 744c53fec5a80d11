"""Draining newly landed files into raw tables, with a separate quarantine output."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecheck.sources.landing import classify, pending
from forecheck.streaming.runner import append_stream


@dataclass
class StreamOutput:
    raw: str
    quarantine: str


def ingest_stream(docs: DataFrame, feed: str, extract: Callable[[DataFrame], DataFrame], out: str,
                  name_filter: Column | None = None, extra_reason=None) -> StreamOutput:
    """Load one feed's newly landed documents into ``out/raw`` and stop when caught up.

    Two file-sink queries read the same source with their own checkpoints: one
    appends valid documents' rows, the other invalid files with their reason.
    Each file is handled once across restarts; late files are simply new files.
    """
    todo = pending(docs).where(F.col("feed") == feed)
    if name_filter is not None:
        todo = todo.where(name_filter)
    c = classify(todo)
    if extra_reason is not None:
        c = (c.withColumn("reason", F.coalesce(F.col("reason"), extra_reason(F.col("doc"))))
             .withColumn("valid", F.col("reason").isNull()))
    append_stream(extract(c.where(F.col("valid"))), f"{out}/raw", f"{out}/_checkpoints/raw")
    bad = c.where(~F.col("valid")).select("path", "feed", "reason", "body", F.current_timestamp().alias("recorded_at"))
    append_stream(bad, f"{out}/quarantine", f"{out}/_checkpoints/quarantine")
    return StreamOutput(f"{out}/raw", f"{out}/quarantine")
