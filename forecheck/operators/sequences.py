"""Consecutive rows within ordered groups, with hot groups split into buckets.

A plain ``lag`` over ``partitionBy(key)`` sends a whole key to one task; a key
holding a third of all rows would then run in one task. Here rows are windowed
within (key, bucket), e.g. a day, and the first row of each bucket takes its
predecessor from the last row of the key's previous non-empty bucket, which a
small per-bucket aggregate supplies. The result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, keys: list[str], order: list[str], values: list[str],
                  bucket: Column) -> DataFrame:
    """Add ``prev_<v>`` for each value: its value on the preceding row in ``order`` within ``keys``."""
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    out = b.withColumn("_rn", F.row_number().over(w))
    for v in values:
        out = out.withColumn(f"prev_{v}", F.lag(v).over(w))
    last = (b.groupBy(*keys, "_bucket")
            .agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_last")))
    last = last.withColumn("_prev_last", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_bucket"))) \
        .select(*keys, "_bucket", "_prev_last")
    out = out.join(last, [*keys, "_bucket"], "left")
    for v in values:
        out = out.withColumn(f"prev_{v}", F.when(F.col("_rn") == 1, F.col(f"_prev_last.{v}"))
                             .otherwise(F.col(f"prev_{v}")))
    return out.drop("_rn", "_prev_last", "_bucket")


def max_gap_hours(times: DataFrame, keys: list[str], ts: str, bucket: Column) -> DataFrame:
    """Largest gap in hours between consecutive distinct times per key (0 with one time)."""
    d = times.select(*keys, ts).distinct()
    p = with_previous(d, keys, [ts], [ts], bucket)
    gap = (F.unix_micros(F.col(ts)) - F.unix_micros(F.col(f"prev_{ts}"))) / 3.6e9
    return p.groupBy(*keys).agg(F.coalesce(F.max(gap), F.lit(0.0)).alias("max_gap_hours"))
