"""Jobs over the raw KMA long forecast table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecheck.operators import kma
from forecheck.schemas import KMA_LONG
from forecheck.session import run_folder, use_utc
from forecheck.sources.sinks import YEAR_COLUMN, read_time_partitioned, write_time_partitioned
from forecheck.tables import read_table


def _long(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "kma_fc_long")


def kma_wide_view(spark: SparkSession, folder: str) -> DataFrame:
    """The wide KMA table, materialized partitioned by the UTC year of the target and read back."""
    path = run_folder(spark, "kma_wide_view") + "/wide"
    write_time_partitioned(kma.kma_wide(_long(spark, folder)), path, mode="overwrite")
    return spark.read.parquet(path).drop(YEAR_COLUMN)


def kma_wide_query(spark: SparkSession, folder: str) -> DataFrame:
    """The wide KMA table computed directly, without materializing it."""
    return kma.kma_wide(_long(spark, folder))


def kma_year_partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows written partitioned by target year, read back with the matching year filter."""
    path = run_folder(spark, "kma_year_partitioned_write") + "/raw"
    write_time_partitioned(_long(spark, folder), path, mode="overwrite")
    cols = [c.split()[0] for c in KMA_LONG.split(", ")]
    return read_time_partitioned(spark, path).select(*cols, F.col(YEAR_COLUMN).cast("int"))


def kma_raw_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw rows; rows differing in any column are all kept."""
    return _long(spark, folder).distinct()


def kma_conflicting_values(spark: SparkSession, folder: str) -> DataFrame:
    return kma.conflicting_values(_long(spark, folder))


def kma_incomplete_groups(spark: SparkSession, folder: str) -> DataFrame:
    return kma.incomplete_issues(_long(spark, folder))


def kma_wind_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return kma.wind_consistency(kma.kma_wide(_long(spark, folder)))


def forecast_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return kma.temperature_revisions(kma.kma_wide(_long(spark, folder)))


def forecast_stability_by_lead(spark: SparkSession, folder: str) -> DataFrame:
    return kma.stability_by_lead(kma.kma_wide(_long(spark, folder)))


def top_polled_locations(spark: SparkSession, folder: str) -> DataFrame:
    return kma.top_grids(_long(spark, folder))


def kma_forecast_standardize(spark: SparkSession, folder: str) -> DataFrame:
    wide = kma.kma_wide(_long(spark, folder))
    return kma.standardize(wide, read_table(spark, folder, "fetch_targets"),
                           read_table(spark, folder, "condition_codes"))
