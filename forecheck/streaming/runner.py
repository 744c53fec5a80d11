"""Running streams to completion and staging micro-batches idempotently.

Every query here uses ``trigger(availableNow=True)``: it processes what is
available, then stops; progress lives in its checkpoint, so a rerun resumes
where the last one stopped and repeats nothing.

Micro-batch outputs are written to ``<path>/batch_id=<n>`` with overwrite, so a
batch replayed after a failure replaces its own earlier attempt.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def drain(query_builder) -> None:
    """Start a configured ``DataStreamWriter`` with availableNow and wait for it to finish."""
    q = query_builder.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def append_stream(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None) -> None:
    """Append a stream to a Parquet file sink; the sink's log makes each file count once."""
    w = df.writeStream.format("parquet").outputMode("append").option("path", path) \
        .option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    drain(w)


def each_batch(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "append") -> None:
    """Run ``fn(batch, batch_id)`` per micro-batch until caught up."""
    drain(df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(fn))


def stage_batch(batch: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch to its own folder, replacing any earlier attempt of the same batch."""
    w = batch.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def touched(batch: DataFrame, col: str) -> list:
    """Distinct partition values in a micro-batch (a handful of days or years)."""
    return [r[0] for r in batch.select(col).distinct().collect() if r[0] is not None]


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def latest_per_key(spark: SparkSession, path: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """The last staged version of each key across batch folders (updates of a stateful stream)."""
    reader = spark.read
    df = reader.parquet(path)
    values = [c for c in df.columns if c not in keys and c != BATCH_COLUMN]
    best = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a table a stream may have left empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
