"""Aligning forecasts with observations: zone hourly means, window matching, pairs, nesting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecheck.functions.metrics import circular_mean, circular_mean_parts, most_frequent
from forecheck.functions.time import hour_buckets, hour_start, plus_hours
from forecheck.operators.standardize import latest_per_lead
from forecheck.operators.zones import ZoneIndex, join_places, location_zones, observations_in_zones, zone_dimension
from forecheck.schemas import FORECAST_V_OBS, ddl

PAIR_MEASURES = ["precipitation_mm", "main_desc", "sub_desc", "temp_c", "wind_speed_ms",
                 "wind_dir_deg", "precipitation_prob", "uv_index"]
MEAN_MEASURES = ["temp_c", "wind_speed_ms", "precipitation_mm", "precipitation_prob", "uv_index"]


def reduce_rows(df: DataFrame, keys: list[str], count_as: str | None = None) -> DataFrame:
    """Group rows into one: means of numbers, circular mean of direction, most frequent text."""
    aggs = [F.avg(m).alias(m) for m in MEAN_MEASURES]
    aggs += circular_mean_parts(F.col("wind_dir_deg"), "_dir")
    aggs += [most_frequent(F.col(m)).alias(m) for m in ["main_desc", "sub_desc"]]
    if count_as:
        aggs.insert(0, F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    return out.withColumn("wind_dir_deg", circular_mean(F.col("_dir_sin"), F.col("_dir_cos"))) \
        .drop("_dir_sin", "_dir_cos")


def zone_observation_means(obs: DataFrame, index: ZoneIndex) -> DataFrame:
    """Mean observed weather per zone and UTC hour over distinct rows of zoned stations."""
    rows = observations_in_zones(obs, index).withColumn("window_start", hour_start("observed_at"))
    means = reduce_rows(rows, ["zone_id", "window_start"], count_as="n_obs")
    return means.select("zone_id", "window_start", plus_hours("window_start", 1).alias("window_finish"),
                        "n_obs", *PAIR_MEASURES)


def forecast_windows(fc: DataFrame, index: ZoneIndex) -> DataFrame:
    """Distinct (zone_id, target_start, target_finish) of forecasts located in a zone."""
    zones = location_zones(fc, index).where(F.col("zone_id").isNotNull())
    rows = fc.select("service", "location", "lat", "lon", "target_start", "target_finish")
    return (join_places(rows, zones, ["service", "location", "lat", "lon"])
            .select("zone_id", "target_start", "target_finish").distinct())


def match_windows(obs_rows: DataFrame, windows: DataFrame) -> DataFrame:
    """Interval join: observations with every window of their zone with start <= t < finish.

    Windows are exploded to the UTC hours they cover, so the join is an equi-join
    on (zone, hour) followed by the exact range test; no nested-loop join.
    """
    w = windows.select("*", F.explode(hour_buckets("target_start", "target_finish")).alias("_hour"))
    o = obs_rows.withColumn("_hour", hour_start("observed_at"))
    return (o.join(w, ["zone_id", "_hour"])
            .where((F.col("target_start") <= F.col("observed_at")) & (F.col("observed_at") < F.col("target_finish")))
            .drop("_hour"))


def hourly_forecasts_in_zones(fc: DataFrame, index: ZoneIndex) -> DataFrame:
    """Latest forecast per lead, one-hour windows only, reduced per (service, zone, hour, lead)."""
    latest = latest_per_lead(fc)
    hourly = latest.where(F.col("target_finish") == plus_hours("target_start", 1))
    zones = location_zones(fc, index).where(F.col("zone_id").isNotNull())
    located = join_places(hourly, zones, ["service", "location", "lat", "lon"])
    return reduce_rows(located, ["service", "zone_id", "target_start", "forecast_before_hr"])


def pair_forecasts(fc_zone: DataFrame, obs_means: DataFrame) -> DataFrame:
    """Inner join on zone and hour; windows without observations give no pair."""
    f = fc_zone.select("service", "zone_id", "target_start", "forecast_before_hr",
                       *[F.col(m).alias(f"f_{m}") for m in PAIR_MEASURES])
    o = obs_means.select("zone_id", F.col("window_start").alias("target_start"),
                         *[F.col(m).alias(f"o_{m}") for m in PAIR_MEASURES])
    return f.join(o, ["zone_id", "target_start"]).select(
        "service", "zone_id", "target_start", "forecast_before_hr",
        *[f"f_{m}" for m in PAIR_MEASURES], *[f"o_{m}" for m in PAIR_MEASURES])


def forecast_observation_pairs(fc: DataFrame, obs: DataFrame, zones: DataFrame,
                               index: ZoneIndex | None = None) -> DataFrame:
    """Each service's latest forecast per zone, hour and lead beside the zone's observed mean."""
    index = index or ZoneIndex(zones)
    return pair_forecasts(hourly_forecasts_in_zones(fc, index), zone_observation_means(obs, index))


def _measures_struct(prefix: str, extra) -> F.Column:
    fields = [F.col(f"{prefix}{m}").alias(m) for m in PAIR_MEASURES]
    return F.struct(*fields, extra.alias("extra_conditions"))


def forecast_v_obs(pairs: DataFrame, obs_means: DataFrame, zones: DataFrame,
                   conditions: Column | None = None) -> DataFrame:
    """The nested forecast-versus-observation table, one row per zone and hour.

    Lists are bounded by services times leads per zone-hour. ``conditions`` is what ``obs_means`` say about an
    observed mean in text, by default the number of observations behind it.
    """
    conditions = F.col("n_obs").cast("string") if conditions is None else conditions
    data = F.struct(F.col("forecast_before_hr"), *[F.col(f"f_{m}").alias(m) for m in PAIR_MEASURES],
                    F.lit(None).cast("string").alias("extra_conditions"))
    per_service = (pairs.groupBy("zone_id", "target_start", "service")
                   .agg(F.array_sort(F.collect_list(data)).alias("forecast_data")))
    nested = (per_service.groupBy("zone_id", "target_start")
              .agg(F.array_sort(F.collect_list(F.struct(F.col("service").alias("forecast_service"),
                                                        "forecast_data"))).alias("forecasts")))
    hours = F.lit(1.0)
    obs = obs_means.select(
        "zone_id", F.col("window_start").alias("target_start"),
        F.struct(*[(F.col(m) * hours).alias(m) if m == "precipitation_mm" else F.col(m).alias(m)
                   for m in PAIR_MEASURES],
                 conditions.alias("extra_conditions")).alias("observation_mean"))
    out = (nested.join(obs, ["zone_id", "target_start"]).join(zone_dimension(zones), "zone_id")
           .select(F.col("target_start").alias("forecast_target_time_start"),
                   plus_hours("target_start", 1).alias("forecast_target_time_finish"),
                   "forecast_zone", "forecasts", "observation_mean"))
    return out.to(ddl(FORECAST_V_OBS))


def check_forecast_v_obs(nested: DataFrame) -> DataFrame:
    """Fail the job when a required field (window times, observation_mean) is null."""
    bad = (F.col("forecast_target_time_start").isNull() | F.col("forecast_target_time_finish").isNull()
           | F.col("observation_mean").isNull())
    return nested.withColumn("forecast_target_time_start", F.when(
        bad, F.raise_error(F.lit("forecast_v_obs: a required field is null")).cast("timestamp"))
        .otherwise(F.col("forecast_target_time_start")))


def flatten_forecast_v_obs(nested: DataFrame) -> DataFrame:
    """One row per forecast_data entry beside the hour's observation mean."""
    s = nested.select("forecast_target_time_start", "forecast_target_time_finish",
                      F.col("forecast_zone.id").alias("zone_id"), "observation_mean",
                      F.explode("forecasts").alias("svc"))
    d = s.select("*", F.col("svc.forecast_service").alias("forecast_service"),
                 F.explode("svc.forecast_data").alias("fd"))
    return d.select("forecast_target_time_start", "forecast_target_time_finish", "zone_id",
                    "forecast_service", F.col("fd.forecast_before_hr").alias("forecast_before_hr"),
                    F.struct(*[F.col(f"fd.{m}").alias(m) for m in [*PAIR_MEASURES, "extra_conditions"]])
                    .alias("forecast"), "observation_mean")
