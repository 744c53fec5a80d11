"""Provider rows to the standard forecast and observation tables, plus lead time and dedup."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecheck.functions.geo import ring_centre
from forecheck.functions.text import compass_degrees, kma_rainfall_mm, strip, wind_speed_ms
from forecheck.functions.time import (day_start, epoch_seconds, lead_hours, local_day_start,
                                      month_start, plus_hours, week_start)
from forecheck.schemas import MEASURES, SERVICE

KELVIN = 273.15
STD_FORECAST_COLUMNS = ["service", "lat", "lon", "issued_at", "target_start", "target_finish",
                        *MEASURES]
NUMERIC_MEASURES = ["precipitation_mm", "temp_c", "wind_speed_ms", "wind_dir_deg",
                    "precipitation_prob", "uv_index"]


def _null(t: str) -> Column:
    return F.lit(None).cast(t)


def extra_json(fields: Column) -> Column:
    """Unused provider fields (a struct) as JSON text, null fields kept so every row has the same keys."""
    return F.to_json(fields, {"ignoreNullFields": "false"})


def _amount(*cols: Column) -> Column:
    """Sum of amounts where an absent amount counts as 0."""
    return reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(0.0)) for c in cols])


def nws(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """One standard row per NWS period: metric temperature, wind in m/s, compass in degrees.

    Location is the mean of the distinct vertices of the grid cell's outer ring.
    """
    lookup = (codes.where((F.col("provider") == "nws") & (F.col("field") == "shortForecast"))
              .dropDuplicates(["provider", "field", "code"])
              .groupBy(F.lower(strip("code")).alias("_short"))
              .agg(F.min("main_desc").alias("main_desc")))
    p = raw.select(ring_centre(F.col("geometry")).alias("centre"),
                   F.coalesce("updateTime", "updated", "generatedAt").alias("issued_at"),
                   F.explode("periods").alias("p"))
    t = F.col("p.temperature").cast("double")
    temp = F.when(F.upper(F.trim("p.temperatureUnit")) == "F", (t - 32) * 5 / 9).otherwise(t)
    short = strip("p.shortForecast")
    rows = p.select(
        F.lit("nws").alias("service"), F.col("centre.lat").alias("lat"), F.col("centre.lon").alias("lon"),
        "issued_at", F.col("p.startTime").alias("target_start"), F.col("p.endTime").alias("target_finish"),
        _null("double").alias("precipitation_mm"), F.lower(short).alias("_short"),
        short.alias("sub_desc"), temp.alias("temp_c"), wind_speed_ms("p.windSpeed").alias("wind_speed_ms"),
        compass_degrees("p.windDirection").alias("wind_dir_deg"),
        _null("double").alias("precipitation_prob"), _null("double").alias("uv_index"),
        extra_json(F.struct(F.col("p.number").alias("number"), F.col("p.isDaytime").alias("isDaytime"),
                           F.col("p.windSpeed").alias("windSpeed"),
                           F.col("p.windDirection").alias("windDirection"),
                           F.col("p.temperatureTrend").alias("temperatureTrend")))
        .alias("extra_conditions"))
    return rows.join(lookup, "_short", "left").select(*STD_FORECAST_COLUMNS)


def _weather(arr: str) -> tuple[Column, Column]:
    w = F.get(F.col(arr), 0)
    return w["main"], w["description"]


def owm_hourly(raw: DataFrame) -> DataFrame:
    """One standard one-hour row per OpenWeather hourly element."""
    h = raw.select("lat", "lon", epoch_seconds("current_dt").alias("issued_at"),
                   F.explode("hourly").alias("h"))
    main, desc = _weather("h.weather")
    return h.select(
        F.lit("owm").alias("service"), "lat", "lon", "issued_at",
        epoch_seconds("h.dt").alias("target_start"),
        plus_hours(epoch_seconds("h.dt"), 1).alias("target_finish"),
        _amount(F.col("h.rain.last_hr"), F.col("h.snow.last_hr")).alias("precipitation_mm"),
        main.alias("main_desc"), desc.alias("sub_desc"),
        (F.col("h.temp") - KELVIN).alias("temp_c"), F.col("h.wind_speed").alias("wind_speed_ms"),
        F.col("h.wind_deg").alias("wind_dir_deg"), F.col("h.pop").alias("precipitation_prob"),
        F.col("h.uvi").alias("uv_index"),
        extra_json(F.struct(*[F.col(f"h.{k}").alias(k) for k in
                             ["clouds", "humidity", "dew_point", "visibility", "pressure",
                              "feels_like", "wind_gust"]])).alias("extra_conditions"))


def owm_daily(raw: DataFrame) -> DataFrame:
    """One standard row per OpenWeather daily element, over the local calendar day."""
    d = raw.select("lat", "lon", "timezone_offset", epoch_seconds("current_dt").alias("issued_at"),
                   F.explode("daily").alias("d"))
    parts = [F.col(f"d.temp.{k}") for k in ["morn", "day", "eve", "night"]]
    n = reduce(lambda a, b: a + b, [F.when(c.isNotNull(), 1).otherwise(0) for c in parts])
    total = reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(0.0)) for c in parts])
    start = local_day_start(F.col("d.dt"), F.col("timezone_offset"))
    main, desc = _weather("d.weather")
    return d.select(
        F.lit("owm").alias("service"), "lat", "lon", "issued_at", start.alias("target_start"),
        plus_hours(start, 24).alias("target_finish"),
        _amount(F.col("d.rain"), F.col("d.snow")).alias("precipitation_mm"),
        main.alias("main_desc"), desc.alias("sub_desc"),
        F.when(n > 0, total / n - KELVIN).alias("temp_c"), F.col("d.wind_speed").alias("wind_speed_ms"),
        F.col("d.wind_deg").alias("wind_dir_deg"), F.col("d.pop").alias("precipitation_prob"),
        F.col("d.uvi").alias("uv_index"),
        extra_json(F.struct(F.col("d.temp.min").alias("temp_min"), F.col("d.temp.max").alias("temp_max"),
                           *[F.col(f"d.{k}").alias(k) for k in
                             ["clouds", "humidity", "pressure", "dew_point", "wind_gust", "moon_phase"]]))
        .alias("extra_conditions"))


def service_record(services: DataFrame, name: str) -> Column:
    """The record of the service called ``name`` as a scalar subquery (null when absent).

    One record is attached to every row, so this is a scalar rather than a join
    (a join on a constant key would be a cross join). If several rows share the
    name, the smallest service_id is taken.
    """
    record = F.struct("service_id", "name", "website", "is_closed", "not_changed_since")
    return services.where(F.col("name") == name).agg(F.min_by(record, "service_id")).scalar()


def owm_observations(raw: DataFrame, services: DataFrame | None = None, service_name: str = "owm") -> DataFrame:
    """OpenWeather current conditions as standard observations, with the service attached if there is a table of them."""
    no_service = _null(SERVICE)
    main, desc = _weather("current_weather")
    precip = _amount(F.col("current_rain.last_hr"), F.col("current_snow.last_hr"))
    point = F.to_json(F.struct(F.lit("Point").alias("type"), F.array("lon", "lat").alias("coordinates")))
    obs = raw.select(
        F.struct(_null("bigint").alias("id"), point.alias("geography")).alias("station"),
        (no_service if services is None else service_record(services, service_name)).alias("obs_service"),
        epoch_seconds("current_dt").alias("observed_at"), precip.alias("precipitation_mm"),
        main.alias("main_desc"), desc.alias("sub_desc"),
        (F.col("current_temp") - KELVIN).alias("temp_c"),
        F.col("current_wind_speed").alias("wind_speed_ms"),
        F.col("current_wind_deg").alias("wind_dir_deg"),
        F.when(precip > 0, 1.0).otherwise(0.0).alias("precipitation_prob"),
        F.col("current_uvi").alias("uv_index"),
        extra_json(F.struct(*[F.col(f"current_{k}").alias(k) for k in
                             ["humidity", "pressure", "clouds", "dew_point", "visibility",
                              "feels_like", "wind_gust"]])).alias("extra_conditions"))
    return obs.select("station", "obs_service", "observed_at", *MEASURES)


def with_service(obs: DataFrame, services: DataFrame) -> DataFrame:
    """Each observation with the full service record matched by name (null when unmatched)."""
    svc = services.select(F.col("name").alias("_name"), "service_id", "name", "website",
                          "is_closed", "not_changed_since")
    return (obs.select(F.col("station.id").alias("station_id"), "observed_at",
                       F.col("obs_service.name").alias("_name"))
            .join(svc, "_name", "left")
            .select("station_id", "observed_at", "service_id", "name", "website", "is_closed",
                    "not_changed_since"))


def with_lead_time(fc: DataFrame) -> DataFrame:
    """Add ``forecast_before_hr`` (floored whole hours to the target) and ``scored`` (lead >= 0)."""
    lead = lead_hours("target_start", "issued_at")
    return fc.withColumn("forecast_before_hr", lead).withColumn("scored", F.col("forecast_before_hr") >= 0)


def latest_per_lead(fc: DataFrame) -> DataFrame:
    """One forecast per service, location, window and lead: the latest issue.

    Ties on the issue time go to the row whose nine measures sort first
    (ascending, nulls last). Written as a min over a sort key, which Spark
    aggregates partially before the shuffle, so a hot location never lands
    whole in one task.
    """
    keys = ["service", "location", "target_start", "target_finish", "forecast_before_hr"]
    order = [(-F.unix_micros("issued_at")).alias("k_issue")]
    for m in MEASURES:
        order += [F.col(m).isNull().alias(f"k_null_{m}"), F.col(m).alias(m)]
    best = F.min(F.struct(*order, F.col("issued_at"), F.col("lat"), F.col("lon"))).alias("best")
    scored = with_lead_time(fc).where(F.col("forecast_before_hr") >= 0)
    return (scored.groupBy(*keys).agg(best)
            .select("service", "location", F.col("best.lat").alias("lat"), F.col("best.lon").alias("lon"),
                    F.col("best.issued_at").alias("issued_at"), "target_start", "target_finish",
                    "forecast_before_hr", *[F.col(f"best.{m}").alias(m) for m in MEASURES]))


def with_periods(fc: DataFrame, ts: str = "target_start") -> DataFrame:
    """Starts of the UTC day, ISO week (Monday) and calendar month containing ``ts``."""
    return (fc.withColumn("day_start", day_start(ts)).withColumn("week_start", week_start(ts))
            .withColumn("month_start", month_start(ts)))


def union_forecasts(*frames: DataFrame) -> DataFrame:
    """Multiset union by column name; a column a source lacks is null."""
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    cols = [c for c in STD_FORECAST_COLUMNS if c in out.columns]
    return out.select(*cols)



# KMA observation categories used by the standard table, and their types.
KMA_OBS_CATEGORIES = {"T1H": "double", "RN1": "string", "PTY": "bigint", "REH": "double", "UUU": "double",
                      "VVV": "double", "VEC": "double", "WSD": "double"}


def kma_observations(obs_long: DataFrame, targets: DataFrame, services: DataFrame, codes: DataFrame,
                     service_name: str = "kma_obs") -> DataFrame:
    """KMA current observations (long rows) as standard observations, one per grid and time.

    Values are cast leniently (a bad value becomes null). The station is the
    kma_observation polling target of the grid (smallest target_id).
    """
    aggs = [F.max(F.when(F.col("category") == c, F.col("obsrValue").try_cast(t))).alias(c)
            for c, t in KMA_OBS_CATEGORIES.items()]
    wide = obs_long.groupBy("nx", "ny", "observed_at").agg(*aggs)
    station = (targets.where(F.col("feed") == "kma_observation")
               .groupBy(F.col("grid_x").alias("nx"), F.col("grid_y").alias("ny"))
               .agg(F.min_by(F.struct("target_id", "lat", "lon"), "target_id").alias("t")))
    pty = (codes.where((F.col("provider") == "kma") & (F.col("field") == "PTY"))
           .dropDuplicates(["provider", "field", "code"])
           .select(F.col("code").alias("_pty"), F.col("main_desc"), F.col("sub_desc")))
    rain = kma_rainfall_mm(F.col("RN1"))
    point = F.to_json(F.struct(F.lit("Point").alias("type"),
                               F.array(F.col("t.lon"), F.col("t.lat")).alias("coordinates")))
    rows = (wide.join(station, ["nx", "ny"], "left")
            .withColumn("_pty", F.col("PTY").cast("string")).join(pty, "_pty", "left")
            .select(service_record(services, service_name).alias("obs_service"),
                    F.struct(F.col("t.target_id").alias("id"),
                             F.when(F.col("t.lat").isNotNull(), point).alias("geography")).alias("station"),
                    "observed_at", rain.alias("precipitation_mm"), "main_desc", "sub_desc",
                    F.col("T1H").alias("temp_c"), F.col("WSD").alias("wind_speed_ms"),
                    F.col("VEC").alias("wind_dir_deg"),
                    F.when(rain > 0, 1.0).when(rain == 0, 0.0).alias("precipitation_prob"),
                    _null("double").alias("uv_index"),
                    extra_json(F.struct(F.col("REH").alias("humidity_pct"), F.col("UUU").alias("ew_wind_ms"),
                                       F.col("VVV").alias("ns_wind_ms"), F.col("nx"), F.col("ny")))
                    .alias("extra_conditions")))
    return rows.select("station", "obs_service", "observed_at", *MEASURES)
