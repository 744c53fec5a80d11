"""The wide KMA forecast kept up to date by increments: each load adds a run with the rows that it changed.

The wide table takes the greatest value of each category, so a row of it can be brought up to date from its last
state and the new items alone. A run holds whole rows as they are after its load, in folders by target day. Reading
merges the runs; a load reads only the days that it touches and writes nothing else anew.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecheck.operators.kma import CATEGORIES, WIDE_KEYS, kma_wide
from forecheck.plans.loads import LOAD_COLUMN, load_feed
from forecheck.schemas import KMA_LONG, KMA_WIDE, LOAD_LEDGER, ddl
from forecheck.session import run_folder, use_utc
from forecheck.sources import kma
from forecheck.streaming.runner import read_or_empty
from forecheck.tables import read_table

MEASURES = [name for _, name, _ in CATEGORIES]
_TEXTS = [name for _, name, kind in CATEGORIES if kind == "string"]
_RAW = f"{KMA_LONG}, {LOAD_COLUMN} string, landed_on date"
_RUNS = f"{KMA_WIDE}, change string, load_day timestamp, run string, fcst_day date"
_DONE = "run string"


def read_runs(spark: SparkSession, out: str) -> DataFrame:
    """Rows that committed runs added or changed, each as it was after its run."""
    done = read_or_empty(spark, f"{out}/wide_done", ddl(_DONE)).distinct()
    return read_or_empty(spark, f"{out}/wide", ddl(_RUNS)).join(done, "run", "left_semi")


def merged(runs: DataFrame) -> DataFrame:
    """The wide table that runs add up to. Values only ever grow, so the greatest is the latest."""
    # Rows are hash-aggregated first; a maximum of text would sort them all.
    parts = runs.groupBy(*WIDE_KEYS, *_TEXTS).agg(*[F.max(m).alias(m) for m in MEASURES if m not in _TEXTS])
    return parts.groupBy(*WIDE_KEYS).agg(*[F.max(m).alias(m) for m in MEASURES])


def read_wide(spark: SparkSession, out: str) -> DataFrame:
    """The wide forecast table over everything loaded so far."""
    return merged(read_runs(spark, out))


def add_run(items: DataFrame, out: str, run: str, load_day: dt.date) -> None:
    """Bring the wide table up to date with new raw items.

    The run counts from the moment it is recorded in ``wide_done``. One that broke off before isn't seen, and
    whoever writes it again has to give it another name.
    """
    spark = items.sparkSession
    first, last = items.agg(F.min(F.to_date("fcstTimestamp")), F.max(F.to_date("fcstTimestamp"))).first()
    # Items without a target time lie in a folder of their own.
    days = F.col("fcst_day").between(F.lit(first), F.lit(last)) | F.col("fcst_day").isNull()
    old = merged(read_runs(spark, out).where(days)).select(*WIDE_KEYS, F.struct(*MEASURES).alias("old"))
    both = kma_wide(items, strict=False).alias("new").join(
        old.alias("old"), [F.col(f"new.{k}").eqNullSafe(F.col(f"old.{k}")) for k in WIDE_KEYS], "left")
    now = both.select(*[f"new.{k}" for k in WIDE_KEYS], "old.old",
                      *[F.greatest(f"new.{m}", f"old.old.{m}").alias(m) for m in MEASURES])
    change = F.when(F.col("old").isNull(), "added").when(~F.struct(*MEASURES).eqNullSafe(F.col("old")), "changed")
    (now.withColumn("change", change).where(F.col("change").isNotNull()).drop("old")
     .withColumns({"load_day": F.lit(load_day).cast("timestamp"), "run": F.lit(run), "fcst_day": F.to_date("fcstTimestamp")})
     .write.mode("append").partitionBy("run", "fcst_day").parquet(f"{out}/wide"))
    spark.range(1).select(F.lit(run).alias("run")).write.mode("append").parquet(f"{out}/wide_done")


def load_days(docs: DataFrame, out: str) -> None:
    """Load pending KMA forecast documents, then bring the wide table up to date landing day by landing day.

    Files that earlier calls recorded under ``out`` are left out, invalid ones are set aside with their reason. Days
    whose run an earlier call didn't finish get it now, so a call after a failure catches up.
    """
    spark, day = docs.sparkSession, F.to_date("modified_at")
    load_feed(docs.withColumn("landed_on", day), None, "kma_forecast",
              lambda valid: kma.forecast_rows(valid, keep=("landed_on",)), f"{KMA_LONG}, landed_on date", out,
              writer=lambda rows, path: rows.write.partitionBy("landed_on").parquet(path))
    loads = read_or_empty(spark, f"{out}/ledger", ddl(LOAD_LEDGER)).select(LOAD_COLUMN).distinct()
    raw = read_or_empty(spark, f"{out}/raw", ddl(_RAW)).join(loads, LOAD_COLUMN, "left_semi")
    runs = raw.select("landed_on", LOAD_COLUMN).distinct().withColumn("source", F.concat_ws("_", "landed_on", LOAD_COLUMN))
    done = read_or_empty(spark, f"{out}/wide_done", ddl(_DONE)).select(F.substring_index("run", ".", 1).alias("source"))
    for row in runs.join(done, "source", "left_anti").orderBy("source").collect():  # a row per day and load
        items = raw.where((F.col("landed_on") == F.lit(row["landed_on"])) & (F.col(LOAD_COLUMN) == row[LOAD_COLUMN]))
        add_run(items, out, f"{row['source']}.{uuid.uuid4().hex}", row["landed_on"])


def kma_wide_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """What each day's load added to the wide KMA forecast or changed in it."""
    use_utc(spark)
    out = run_folder(spark, "kma_wide_change_log")
    load_days(read_table(spark, folder, "revised_files"), out)
    return read_runs(spark, out).select("load_day", *WIDE_KEYS, "change", *MEASURES)
