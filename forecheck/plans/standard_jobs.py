"""Jobs that fill and inspect the standard forecast, observation and zone tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecheck.operators import kma, standardize as std, zones as Z
from forecheck.session import run_folder, use_utc
from forecheck.sources import metno
from forecheck.sources.landing import classify, file_name, pending
from forecheck.tables import read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, name)


def nws_forecast_standardize(spark: SparkSession, folder: str) -> DataFrame:
    return std.nws(_t(spark, folder, "nws_hourly"), _t(spark, folder, "condition_codes"))


def owm_hourly_standardize(spark: SparkSession, folder: str) -> DataFrame:
    return std.owm_hourly(_t(spark, folder, "owm_onecall"))


def owm_daily_standardize(spark: SparkSession, folder: str) -> DataFrame:
    return std.owm_daily(_t(spark, folder, "owm_onecall"))


def observation_standardize(spark: SparkSession, folder: str) -> DataFrame:
    return std.owm_observations(_t(spark, folder, "owm_onecall"), _t(spark, folder, "weather_services"))


def metno_forecast_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Standard rows of the valid archived MET Norway files (no writes)."""
    docs = pending(_t(spark, folder, "landed_files")).where(
        (F.col("feed") == "metno_forecast") & file_name().rlike(r"^metno_hr_fc_.*\.json$"))
    valid = classify(docs).where(F.col("valid") & metno.loadable(F.col("doc")))
    return metno.forecast_rows(valid, _t(spark, folder, "condition_codes"))


def standard_forecast_union(spark: SparkSession, folder: str) -> DataFrame:
    """All providers' standardized forecasts in one table (multiset union by name)."""
    codes = _t(spark, folder, "condition_codes")
    wide = kma.kma_wide(_t(spark, folder, "kma_fc_long"))
    owm_raw = _t(spark, folder, "owm_onecall")
    return std.union_forecasts(
        kma.standardize(wide, _t(spark, folder, "fetch_targets"), codes).drop("location"),
        std.nws(_t(spark, folder, "nws_hourly"), codes), std.owm_hourly(owm_raw), std.owm_daily(owm_raw),
        metno_forecast_rows(spark, folder))


def forecast_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    return std.with_lead_time(_t(spark, folder, "point_forecasts")).select(
        "service", "location", "issued_at", "target_start", "target_finish", "forecast_before_hr", "scored")


def latest_forecast_per_lead(spark: SparkSession, folder: str) -> DataFrame:
    return std.latest_per_lead(_t(spark, folder, "point_forecasts"))


def period_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return std.with_periods(_t(spark, folder, "point_forecasts")).select(
        "service", "location", "issued_at", "target_start", "day_start", "week_start", "month_start")


def observations_with_service(spark: SparkSession, folder: str) -> DataFrame:
    return std.with_service(_t(spark, folder, "station_obs"), _t(spark, folder, "weather_services"))


def zone_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The nested zone dimension, written, and returned one row per city entry."""
    path = run_folder(spark, "zone_dimension") + "/zones"
    Z.zone_dimension(_t(spark, folder, "forecast_zones")).select("forecast_zone").write.parquet(path)
    dim = spark.read.parquet(path).select(F.col("forecast_zone.id").alias("zone_id"), "forecast_zone")
    return Z.flatten_zone_dimension(dim)


def station_zone_assignment(spark: SparkSession, folder: str) -> DataFrame:
    index = Z.ZoneIndex(_t(spark, folder, "forecast_zones"))
    return Z.station_zones(_t(spark, folder, "station_obs"), index).select("station_id", "lon", "lat", "zone_id")


def forecast_point_zone_assignment(spark: SparkSession, folder: str) -> DataFrame:
    index = Z.ZoneIndex(_t(spark, folder, "forecast_zones"))
    return Z.location_zones(_t(spark, folder, "point_forecasts"), index)


def kma_observation_standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Archived KMA current observations as standard observation rows with station and service."""
    from forecheck.sources import kma as kma_source
    docs = pending(_t(spark, folder, "landed_files")).where(F.col("feed") == "kma_observation")
    long = kma_source.observation_rows(classify(docs).where(F.col("valid")))
    return std.kma_observations(long, _t(spark, folder, "fetch_targets"), _t(spark, folder, "weather_services"),
                                _t(spark, folder, "condition_codes"))
