"""Landing audits: consecutive-row logic, samples, backfill hours, outages, versions."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from forecheck.operators.sequences import max_gap_hours, with_previous

T0 = dt.datetime(2026, 1, 1)


def _docs(spark, rows):
    return spark.createDataFrame(rows, "path string, body string, modified_at timestamp")


def test_with_previous_equals_plain_lag(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice(["hot", "hot", "hot", "a", "b"]), T0 + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 9)),
             rnd.randrange(5)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "k string, t timestamp, v int").dropDuplicates(["k", "t"])
    got = with_previous(df, ["k"], ["t"], ["v"], F.date_trunc("day", "t"))
    want = df.withColumn("prev_v", F.lag("v").over(Window.partitionBy("k").orderBy("t")))
    assert sorted(got.collect()) == sorted(want.collect())


def test_max_gap_hours(spark):
    rows = [("a", T0), ("a", T0 + dt.timedelta(hours=30)), ("a", T0 + dt.timedelta(hours=31)), ("b", T0), ("b", T0)]
    got = {r.k: r.max_gap_hours for r in max_gap_hours(spark.createDataFrame(rows, "k string, t timestamp"),
                                                       ["k"], "t", F.date_trunc("day", "t")).collect()}
    assert got == {"a": 30.0, "b": 0.0}
