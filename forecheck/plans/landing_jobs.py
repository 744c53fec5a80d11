"""Jobs over the landing archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecheck.operators import drift, landing_audit as audit
from forecheck.session import run_folder, use_utc
from forecheck.sources.landing import catalog, classify, not_in_ledger, pending
from forecheck.sources.sinks import quarantine
from forecheck.tables import read_table

# The archive's span of polling hours, [start, end), for the backfill list.
SPAN_START = "2025-12-17 00:00:00"
SPAN_END = "2026-01-14 00:00:00"


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "landed_files")


def landing_scan(spark: SparkSession, folder: str) -> DataFrame:
    return pending(_docs(spark, folder)).select("path", "body", "modified_at")


def landing_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return catalog(_docs(spark, folder)).select("path", "feed", "folder", "grid_x", "grid_y", "lat", "lon",
                                                "fetched_at")


def landing_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Valid/invalid per pending file; invalid ones are written to a quarantine table.

    Bodies are parsed once: the outcome of every file is written first, and the
    quarantine takes the invalid files' bodies from that table.
    """
    out = run_folder(spark, "landing_validation")
    c = classify(pending(_docs(spark, folder)))
    (c.select("path", "feed", "valid", "reason", F.when(~F.col("valid"), F.col("body")).alias("body"))
     .write.parquet(f"{out}/outcomes"))
    outcomes = spark.read.parquet(f"{out}/outcomes")
    quarantine(outcomes.where(~F.col("valid")), f"{out}/quarantine")
    return outcomes.select("path", "feed", "valid", "reason")


def short_payload_flags(spark: SparkSession, folder: str) -> DataFrame:
    return audit.short_payloads(_docs(spark, folder))


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    p = pending(_docs(spark, folder))
    return not_in_ledger(p, read_table(spark, folder, "load_ledger")).select("path", "modified_at")


def load_outcome_report(spark: SparkSession, folder: str) -> DataFrame:
    return audit.load_outcomes(_docs(spark, folder))


def duplicate_bodies(spark: SparkSession, folder: str) -> DataFrame:
    return audit.duplicate_bodies(_docs(spark, folder))


def landing_freshness(spark: SparkSession, folder: str) -> DataFrame:
    return audit.landing_freshness(_docs(spark, folder))


def approx_distinct_locations(spark: SparkSession, folder: str) -> DataFrame:
    return audit.distinct_locations(_docs(spark, folder))


def document_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    return audit.audit_sample(_docs(spark, folder))


def misfiled_nws_documents(spark: SparkSession, folder: str) -> DataFrame:
    return audit.misfiled_nws(_docs(spark, folder), read_table(spark, folder, "fetch_targets"))


def missing_fetches(spark: SparkSession, folder: str) -> DataFrame:
    return audit.missing_fetches(read_table(spark, folder, "fetch_targets"), _docs(spark, folder),
                                 SPAN_START, SPAN_END)


def feed_outage_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return audit.outage_sessions(missing_fetches(spark, folder))


def metno_latest_versions(spark: SparkSession, folder: str) -> DataFrame:
    return audit.metno_latest_versions(_docs(spark, folder))


def metno_changed_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return audit.metno_changed_snapshots(_docs(spark, folder))


def schema_conformance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: wrong types, undeclared fields and missing required fields."""
    from forecheck.operators.conformance import schema_report
    return schema_report(_docs(spark, folder), read_table(spark, folder, "station_obs"))


def kma_backfill_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Request parameters (grid, base date and time in KST) for each missing KMA target-hour."""
    from forecheck.functions.time import kst_base_hour
    targets = read_table(spark, folder, "fetch_targets")
    missing = missing_fetches(spark, folder).where(F.col("feed").isin("kma_forecast", "kma_observation"))
    grids = targets.select("target_id", F.col("grid_x").alias("nx"), F.col("grid_y").alias("ny"))
    return (missing.join(grids, "target_id")
            .select("target_id", "feed", "hour_start", "nx", "ny", kst_base_hour("hour_start").alias("b"))
            .select("target_id", "feed", "hour_start", "nx", "ny", "b.base_date", "b.base_time"))


def landing_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Fields that appear, vanish or change type from one day of a feed to the next; each day's fields are written."""
    use_utc(spark)
    path = run_folder(spark, "landing_schema_drift") + "/field_types"
    drift.field_types(read_table(spark, folder, "revised_files")).write.parquet(path)
    return drift.schema_changes(spark.read.parquet(path))
