"""Verification analytics over forecast-observation pairs and station data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecheck.functions.time import day_start, hour_start, local_day_start, plus_hours
from forecheck.operators.align import match_windows
from forecheck.operators.standardize import KELVIN, with_lead_time
from forecheck.operators.zones import ZoneIndex, geography_zones, observations_in_zones

WET_MM = 0.1


def _both(*cols: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _ratio(num, den):
    return F.when(den != 0, num / den)


def rain_contingency(pairs: DataFrame, wet_mm: float = WET_MM) -> DataFrame:
    """Rain/no-rain contingency counts and POD, FAR, CSI per service and lead hour."""
    p = pairs.where(_both("f_precipitation_mm", "o_precipitation_mm"))
    fw, ow = F.col("f_precipitation_mm") >= wet_mm, F.col("o_precipitation_mm") >= wet_mm

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))
    t = p.groupBy("service", "forecast_before_hr").agg(
        n(fw & ow).alias("hits"), n(~fw & ow).alias("misses"), n(fw & ~ow).alias("false_alarms"),
        n(~fw & ~ow).alias("correct_negatives"))
    h, m, f = F.col("hits"), F.col("misses"), F.col("false_alarms")
    return t.select("*", _ratio(h, h + m).alias("pod"), _ratio(f, h + f).alias("far"),
                    _ratio(h, h + m + f).alias("csi"))


def pop_reliability(pairs: DataFrame, wet_mm: float = WET_MM, bins: int = 10) -> DataFrame:
    """Forecast probability bins against the observed frequency of rain."""
    p = pairs.where(_both("f_precipitation_prob", "o_precipitation_mm"))
    b = F.least(F.floor(F.col("f_precipitation_prob") * bins), F.lit(bins - 1)).cast("int")
    return p.groupBy("service", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n_pairs"), F.avg("f_precipitation_prob").alias("mean_prob"),
        F.avg((F.col("o_precipitation_mm") >= wet_mm).cast("double")).alias("observed_freq"))


def persistence_skill(pairs: DataFrame, obs_means: DataFrame) -> DataFrame:
    """Temperature skill against persisting the zone's mean from (lead + 1) hours before the target."""
    past = obs_means.select("zone_id", F.col("window_start").alias("_past"), F.col("temp_c").alias("persist"))
    p = pairs.withColumn("_past", plus_hours("target_start", -(F.col("forecast_before_hr") + 1)))
    j = p.join(past, ["zone_id", "_past"]).where(_both("f_temp_c", "o_temp_c", "persist"))
    out = j.groupBy("service", "forecast_before_hr").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(F.abs(F.col("f_temp_c") - F.col("o_temp_c"))).alias("mae_forecast"),
        F.avg(F.abs(F.col("persist") - F.col("o_temp_c"))).alias("mae_persistence"))
    return out.withColumn("skill", F.when(F.col("mae_persistence") != 0,
                                          1 - F.col("mae_forecast") / F.col("mae_persistence")))


def service_rank(pairs: DataFrame) -> DataFrame:
    """Services ranked by temperature MAE within each UTC day; equal errors share a rank."""
    s = (pairs.where(_both("f_temp_c", "o_temp_c"))
         .groupBy(day_start("target_start").alias("period_start"), "service")
         .agg(F.count(F.lit(1)).alias("n_pairs"),
              F.avg(F.abs(F.col("f_temp_c") - F.col("o_temp_c"))).alias("temp_mae")))
    return s.withColumn("rank", F.rank().over(Window.partitionBy("period_start").orderBy("temp_mae")).cast("int"))


def lead_error_growth(pairs: DataFrame) -> DataFrame:
    """Least-squares line through temperature MAE by lead, per service (leads weighted equally)."""
    mae = (pairs.where(_both("f_temp_c", "o_temp_c"))
           .groupBy("service", "forecast_before_hr")
           .agg(F.avg(F.abs(F.col("f_temp_c") - F.col("o_temp_c"))).alias("mae")))
    x, y = F.col("forecast_before_hr").cast("double"), F.col("mae")
    fit = mae.groupBy("service").agg(F.count(F.lit(1)).alias("n_leads"), F.regr_slope(y, x).alias("slope"),
                                     F.regr_intercept(y, x).alias("intercept"))
    few = F.col("n_leads") < 2
    return fit.select("service", "n_leads", F.when(~few, F.col("slope")).alias("slope"),
                      F.when(~few, F.col("intercept")).alias("intercept"))


def error_quantiles(pairs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of absolute temperature error.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    n / accuracy) and returns actual group values.
    """
    e = pairs.where(_both("f_temp_c", "o_temp_c")).withColumn("e", F.abs(F.col("f_temp_c") - F.col("o_temp_c")))
    q = F.percentile_approx("e", [0.5, 0.9, 0.99], accuracy)
    return (e.groupBy("service", "forecast_before_hr").agg(F.count(F.lit(1)).alias("n_pairs"), q.alias("q"))
            .select("service", "forecast_before_hr", "n_pairs", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def bias_correction(pairs: DataFrame, split) -> DataFrame:
    """Fit o = a + b*f per (service, lead, zone) on pairs before ``split``; score the rest.

    Fewer than two distinct forecasts fall back to b = 1, a = mean(o - f); no
    training pair to a = 0, b = 1.
    """
    p = pairs.where(_both("f_temp_c", "o_temp_c"))
    is_train = F.col("target_start") < F.lit(split).cast("timestamp")
    train, test = p.where(is_train), p.where(~is_train)
    f, o = F.col("f_temp_c"), F.col("o_temp_c")
    keys = ["service", "forecast_before_hr", "zone_id"]
    fit = train.groupBy(*keys).agg(F.regr_slope(o, f).alias("_b"), F.regr_intercept(o, f).alias("_a"),
                                   F.avg(o - f).alias("_shift"), (F.min(f) < F.max(f)).alias("_spread"))
    fit = fit.select(*keys, F.when(F.col("_spread"), F.col("_b")).otherwise(1.0).alias("b"),
                     F.when(F.col("_spread"), F.col("_a")).otherwise(F.col("_shift")).alias("a"))
    scored = (test.join(fit, keys, "left")
              .withColumn("corrected", F.coalesce("a", F.lit(0.0)) + F.coalesce("b", F.lit(1.0)) * f))
    res = scored.groupBy("service", "forecast_before_hr").agg(
        F.count(F.lit(1)).alias("n_test"), F.avg(F.abs(f - o)).alias("mae_raw"),
        F.avg(F.abs(F.col("corrected") - o)).alias("mae_corrected"))
    n_train = train.groupBy("service", "forecast_before_hr").agg(F.count(F.lit(1)).alias("n_train"))
    return (res.join(n_train, ["service", "forecast_before_hr"], "left")
            .select("service", "forecast_before_hr", F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"),
                    "n_test", "mae_raw", "mae_corrected"))


def daily_extremes(owm: DataFrame, obs: DataFrame, index: ZoneIndex) -> DataFrame:
    """OpenWeather daily min/max temperature against station extremes in the zone and local day."""
    # Documents outside every zone are dropped before whole nested documents are compared.
    places = index.assign(owm.select("lat", "lon").distinct()).where(F.col("zone_id").isNotNull())
    docs = (owm.join(places, ["lat", "lon"], "left_semi").distinct()
            .select("lat", "lon", "timezone_offset", "current_dt", "daily"))
    d = docs.select("lat", "lon", "timezone_offset", "current_dt", F.explode("daily").alias("d"))
    start = local_day_start(F.col("d.dt"), F.col("timezone_offset"))
    fc = d.select("lat", "lon", start.alias("target_start"), plus_hours(start, 24).alias("target_finish"),
                  F.floor((F.unix_seconds(start) - F.col("current_dt")) / 86400).cast("bigint").alias("lead_days"),
                  (F.col("d.temp.min") - KELVIN).alias("f_min"), (F.col("d.temp.max") - KELVIN).alias("f_max"))
    fc = fc.where(F.col("lead_days") >= 0).join(places, ["lat", "lon"])
    windows = fc.select("zone_id", "target_start", "target_finish").distinct()
    rows = observations_in_zones(obs, index).where(F.col("temp_c").isNotNull())
    ext = (match_windows(rows.select("zone_id", "observed_at", "temp_c"), windows)
           .groupBy("zone_id", "target_start", "target_finish")
           .agg(F.min("temp_c").alias("o_min"), F.max("temp_c").alias("o_max")))
    pairs = fc.join(ext, ["zone_id", "target_start", "target_finish"])
    return pairs.groupBy("lead_days").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.avg(F.abs(F.col("f_min") - F.col("o_min"))).alias("mae_min"),
        F.avg(F.abs(F.col("f_max") - F.col("o_max"))).alias("mae_max"))


def forecast_coverage(fc: DataFrame) -> DataFrame:
    """Share of each UTC day's hours with any scored one-hour forecast, per service and location."""
    f = with_lead_time(fc).where((F.col("forecast_before_hr") >= 0)
                                 & (F.col("target_finish") == plus_hours("target_start", 1)))
    out = f.groupBy("service", "location", day_start("target_start").alias("day_start")).agg(
        F.count_distinct(hour_start("target_start")).alias("n_hours"))
    return out.withColumn("coverage", F.col("n_hours") / 24.0)


def alerts_by_hour(owm: DataFrame) -> DataFrame:
    """Locations under each active alert event per UTC hour [h, h+1): start < h + 1h and end > h."""
    a = (owm.select("lat", "lon", F.explode("alerts").alias("a"))
         .select("lat", "lon", F.col("a.event").alias("event"), F.col("a.start").alias("start"),
                 F.col("a.end").alias("end"))
         .where(F.col("start").isNotNull() & F.col("end").isNotNull()).distinct())
    first, last = F.floor(F.col("start") / 3600), F.ceil(F.col("end") / 3600) - 1
    hours = a.select("lat", "lon", "event", F.explode(F.when(last >= first, F.sequence(first, last))).alias("k"))
    return (hours.groupBy("event", F.timestamp_seconds(F.col("k") * 3600).alias("hour_start"))
            .agg(F.count_distinct("lat", "lon").alias("n_locations")))


def zone_station_activity(obs: DataFrame, index: ZoneIndex) -> DataFrame:
    """Stations, distinct rows and rows with a temperature per zone and UTC day."""
    rows = observations_in_zones(obs, index)
    return rows.groupBy("zone_id", day_start("observed_at").alias("day_start")).agg(
        F.count_distinct("station_id").alias("n_stations"), F.count(F.lit(1)).alias("n_obs"),
        F.count("temp_c").alias("n_temp"))


def station_outliers(obs: DataFrame, index: ZoneIndex, low: float = -80.0, high: float = 60.0,
                     min_rows: int = 3, max_dev: float = 10.0) -> DataFrame:
    """Implausible station temperatures, and those far from the zone-hour median.

    The median is exact (``percentile`` over the zone-hour's values); a group
    holds one zone's stations for one hour.
    """
    rows = (obs.distinct().where(F.col("temp_c").isNotNull())
            .select(F.col("station.id").alias("station_id"), F.col("station.geography").alias("geography"),
                    "observed_at", "temp_c")
            .join(geography_zones(obs, index), "geography", "left"))
    t = F.col("temp_c")
    implausible = (t < low) | (t > high)
    zoned = rows.where(F.col("zone_id").isNotNull()).withColumn("_hour", hour_start("observed_at"))
    med = zoned.groupBy("zone_id", "_hour").agg(F.count(F.lit(1)).alias("_n"),
                                                F.percentile("temp_c", 0.5).alias("zone_median"))
    rows = rows.withColumn("_hour", hour_start("observed_at")).join(med, ["zone_id", "_hour"], "left")
    reason = (F.when(implausible, F.lit("implausible"))
              .when((F.col("_n") >= min_rows) & (F.abs(t - F.col("zone_median")) > max_dev), F.lit("neighbour")))
    return (rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("station_id", "observed_at", "temp_c", "zone_id",
                    F.when(F.col("zone_id").isNotNull(), F.col("zone_median")).alias("zone_median"), "reason"))

