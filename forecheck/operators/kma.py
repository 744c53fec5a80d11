"""KMA ultra-short forecast: the wide pivot and checks on the raw long table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecheck.functions.text import kma_rainfall_mm
from forecheck.functions.time import lead_hours, plus_hours

WIDE_KEYS = ["baseTimestamp", "fcstTimestamp", "nx", "ny"]
# KMA category codes, the wide column each fills and its type, in output order.
CATEGORIES = [
    ("T1H", "temp_c", "bigint"),
    ("RN1", "precipitation_mm", "string"),
    ("SKY", "sky_code", "bigint"),
    ("UUU", "ew_wind_ms", "double"),
    ("VVV", "ns_wind_ms", "double"),
    ("REH", "humidity_pct", "bigint"),
    ("PTY", "precipitation_code", "bigint"),
    ("LGT", "lightning_code", "bigint"),
    ("VEC", "wind_dir_deg", "bigint"),
    ("WSD", "wind_speed_ms", "bigint"),
]
KNOWN_CATEGORIES = [c for c, _, _ in CATEGORIES]
# A full issue: six target hours times ten categories.
FULL_ISSUE_ITEMS = 60
# Measures that KMA both forecasts and observes as numbers.
GRID_MEASURES = ["T1H", "REH", "UUU", "VVV", "WSD"]
# Value KMA uses for a missing measurement.
MISSING = -999


def typed_value(category: str, dtype: str, strict: bool = True) -> Column:
    """``fcstValue`` cast to ``dtype`` on rows of ``category`` only, else null.

    Strict casting fails the job on a value that is not a number of that type;
    lenient casting gives null instead.
    """
    value = F.col("fcstValue")
    if dtype != "string":
        cast = value.try_cast(dtype)
        if strict:
            bad = cast.isNull() & value.isNotNull()
            msg = F.concat(F.lit(f"{category} value is not a {dtype}: "), value)
            value = F.when(bad, F.raise_error(msg).cast(dtype)).otherwise(cast)
        else:
            value = cast
    return F.when(F.col("category") == category, value)


def kma_wide(long: DataFrame, strict: bool = True) -> DataFrame:
    """One typed row per (issue, target, grid): the maximum of each category after its cast.

    Casting comes before the maximum, so repeats resolve numerically; rainfall
    text compares as text. Unknown categories leave a row of nulls.

    A text maximum would force a sort-based aggregate over the whole table. So rows are first
    hash-aggregated per key and rainfall text, before the shuffle too, and the few rows that
    leaves per key are then reduced to one.
    """
    numeric = [(c, name, t) for c, name, t in CATEGORIES if t != "string"]
    texts = [name for _, name, t in CATEGORIES if t == "string"]
    parts = long.select("*", *[F.when(F.col("category") == c, F.col("fcstValue")).alias(name)
                               for c, name, t in CATEGORIES if t == "string"])
    parts = parts.groupBy(*WIDE_KEYS, *texts).agg(*[F.max(typed_value(c, t, strict)).alias(name) for c, name, t in numeric])
    return parts.groupBy(*WIDE_KEYS).agg(*[F.max(name).alias(name) for _, name, _ in CATEGORIES])


def conflicting_values(long: DataFrame) -> DataFrame:
    """Keys that received at least two distinct non-null values for one category."""
    keys = [*WIDE_KEYS, "category"]
    return (long.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("fcstValue").alias("n_values"),
                 F.min("fcstValue").alias("min_value"), F.max("fcstValue").alias("max_value"))
            .where(F.col("n_values") >= 2))


def incomplete_issues(long: DataFrame) -> DataFrame:
    """Issues (base time, grid) with fewer than sixty distinct (target, known category) items."""
    known = F.col("category").isin(*KNOWN_CATEGORIES)
    items = (long.select("baseTimestamp", "nx", "ny", "fcstTimestamp",
                         F.when(known, F.col("category")).alias("known"))
             .distinct())
    return (items.groupBy("baseTimestamp", "nx", "ny")
            .agg(F.count_distinct("fcstTimestamp").alias("n_targets"),
                 F.count("known").alias("n_items"))
            .where(F.col("n_items") < FULL_ISSUE_ITEMS)
            .withColumn("missing", F.lit(FULL_ISSUE_ITEMS) - F.col("n_items")))


def wind_consistency(wide: DataFrame) -> DataFrame:
    """Wind from u/v components against the forecast's own speed and direction."""
    u, v = F.col("ew_wind_ms"), F.col("ns_wind_ms")
    cols = ["ew_wind_ms", "ns_wind_ms", "wind_speed_ms", "wind_dir_deg"]
    ok = None
    for c in cols:
        cond = F.col(c).isNotNull() & (F.col(c) != MISSING)
        ok = cond if ok is None else ok & cond
    direction = F.pmod(F.lit(270.0) - F.degrees(F.atan2(v, u)), F.lit(360.0))
    direction = F.when((u == 0) & (v == 0), F.lit(0.0)).otherwise(
        F.when(direction >= 360.0, direction - 360.0).otherwise(direction))
    speed = F.sqrt(u * u + v * v)
    return (wide.where(ok)
            .select(*WIDE_KEYS, speed.alias("speed_uv"), direction.alias("dir_uv"), "wind_speed_ms",
                    "wind_dir_deg")
            .select(*WIDE_KEYS, "speed_uv", "dir_uv",
                    (F.col("wind_speed_ms") - F.col("speed_uv")).alias("speed_diff"),
                    F.abs(F.pmod(F.col("wind_dir_deg") - F.col("dir_uv") + 180, F.lit(360.0)) - 180)
                    .alias("angle_diff")))


def grid_errors(forecast_items: DataFrame, observation_items: DataFrame) -> DataFrame:
    """Error and bias of forecast items against observations of the same grid, category and time, per lead hour.

    Text that is no number and missing values are dropped; of several values for one item the greatest counts.
    """
    def numbers(items: DataFrame, value: str, keys: list[str]) -> DataFrame:
        number = F.when(F.col(value).rlike(r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"), F.col(value).try_cast("double"))
        rows = items.where(F.col("category").isin(*GRID_MEASURES)).withColumn("number", number)
        return rows.where(F.col("number") != MISSING).groupBy("category", "nx", "ny", *keys).agg(F.max("number").alias(value))

    observed = numbers(observation_items, "obsrValue", ["observed_at"]).withColumnRenamed("observed_at", "fcstTimestamp")
    pairs = numbers(forecast_items, "fcstValue", ["baseTimestamp", "fcstTimestamp"]).join(
        observed, ["category", "nx", "ny", "fcstTimestamp"])
    error = F.col("fcstValue") - F.col("obsrValue")
    return (pairs.withColumn("forecast_before_hr", lead_hours("fcstTimestamp", "baseTimestamp"))
            .where(F.col("forecast_before_hr") >= 0).groupBy("category", "forecast_before_hr")
            .agg(F.count(F.lit(1)).alias("n_pairs"), F.avg(F.abs(error)).alias("mae"),
                 (F.round(F.avg(error), 6) + 0.0).alias("bias")))


def _issue_order() -> Window:
    return Window.partitionBy("nx", "ny", "fcstTimestamp").orderBy("baseTimestamp")


def temperature_revisions(wide: DataFrame) -> DataFrame:
    """How the temperature forecast for one grid and target hour changed across issues.

    Partitions are (grid, target hour); each holds only that target's few issues.
    """
    prev = F.lag("temp_c").over(_issue_order())
    changed = F.col("temp_c").isNotNull() & prev.isNotNull() & (F.col("temp_c") != prev)
    return (wide.select("nx", "ny", "fcstTimestamp", "baseTimestamp", "temp_c",
                        changed.alias("changed"))
            .groupBy("nx", "ny", "fcstTimestamp")
            .agg(F.count(F.lit(1)).alias("n_issues"),
                 F.min("baseTimestamp").alias("first_issue"), F.max("baseTimestamp").alias("last_issue"),
                 F.min_by("temp_c", "baseTimestamp").alias("temp_first"),
                 F.max_by("temp_c", "baseTimestamp").alias("temp_last"),
                 F.min("temp_c").alias("temp_min"), F.max("temp_c").alias("temp_max"),
                 F.count(F.when(F.col("changed"), F.lit(1))).alias("n_changes")))


def stability_by_lead(wide: DataFrame) -> DataFrame:
    """Mean absolute change of the temperature forecast between consecutive issues, by lead hour."""
    prev = F.lag("temp_c").over(_issue_order())
    pairs = (wide.select("fcstTimestamp", "baseTimestamp", "temp_c", prev.alias("prev"))
             .where(F.col("temp_c").isNotNull() & F.col("prev").isNotNull()))
    return (pairs.groupBy(lead_hours("fcstTimestamp", "baseTimestamp").alias("lead_hr"))
            .agg(F.count(F.lit(1)).alias("n_pairs"),
                 F.avg(F.abs(F.col("temp_c") - F.col("prev"))).alias("mean_abs_change")))


def top_grids(long: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` grids with the most raw rows and their share of all rows.

    Counting is a partial aggregation; the top-k is a distributed take-ordered,
    and the total is a scalar subquery, so no partition holds all grids.
    """
    counts = long.groupBy("nx", "ny").agg(F.count(F.lit(1)).alias("n_rows"))
    top = counts.orderBy(F.desc("n_rows"), "nx", "ny").limit(k)
    total = long.select(F.count(F.lit(1))).scalar()
    rank = F.row_number().over(Window.orderBy(F.desc("n_rows"), "nx", "ny"))
    return top.select(rank.cast("int").alias("rank"), "nx", "ny", "n_rows",
                      (F.col("n_rows") / total).alias("share"))


def standardize(wide: DataFrame, targets: DataFrame, codes: DataFrame) -> DataFrame:
    """Wide KMA rows as standard one-hour forecasts with decoded conditions and rainfall in mm.

    Grid coordinates come from the kma_forecast polling targets (smallest
    target_id per grid); conditions from the precipitation code when it has a
    description, else from the sky code.
    """
    grid = (targets.where(F.col("feed") == "kma_forecast")
            .groupBy(F.col("grid_x").alias("nx"), F.col("grid_y").alias("ny"))
            .agg(F.min_by(F.struct("lat", "lon"), "target_id").alias("pos")))
    kma_codes = codes.where(F.col("provider") == "kma").dropDuplicates(["provider", "field", "code"])
    pty = kma_codes.where(F.col("field") == "PTY").select(
        F.col("code").alias("pty_code"), F.struct("main_desc", "sub_desc").alias("pty"))
    sky = kma_codes.where(F.col("field") == "SKY").select(
        F.col("code").alias("sky_code_text"), F.struct("main_desc", "sub_desc").alias("sky"))
    w = (wide.join(grid, ["nx", "ny"], "left")
         .withColumn("pty_code", F.col("precipitation_code").cast("string"))
         .withColumn("sky_code_text", F.col("sky_code").cast("string"))
         .join(pty, "pty_code", "left").join(sky, "sky_code_text", "left"))
    desc = F.when(F.col("pty.main_desc").isNotNull(), F.col("pty")).otherwise(F.col("sky"))
    # Adding 0.0 turns a negative zero into 0.0, so the text does not depend on how -0.0 is printed.
    extra = F.to_json(F.struct(
        F.col("precipitation_mm").alias("rainfall_text"), "sky_code",
        (F.col("ew_wind_ms") + 0.0).alias("ew_wind_ms"), (F.col("ns_wind_ms") + 0.0).alias("ns_wind_ms"),
        "humidity_pct", "precipitation_code", "lightning_code"), {"ignoreNullFields": "false"})
    return w.select(
        F.lit("kma").alias("service"),
        F.concat(F.coalesce(F.col("nx").cast("string"), F.lit("")), F.lit(","),
                 F.coalesce(F.col("ny").cast("string"), F.lit(""))).alias("location"),
        F.col("pos.lat").alias("lat"), F.col("pos.lon").alias("lon"),
        F.col("baseTimestamp").alias("issued_at"), F.col("fcstTimestamp").alias("target_start"),
        plus_hours("fcstTimestamp", 1).alias("target_finish"),
        kma_rainfall_mm("precipitation_mm").alias("precipitation_mm"),
        desc["main_desc"].alias("main_desc"), desc["sub_desc"].alias("sub_desc"),
        F.col("temp_c").cast("double").alias("temp_c"),
        F.col("wind_speed_ms").cast("double").alias("wind_speed_ms"),
        F.col("wind_dir_deg").cast("double").alias("wind_dir_deg"),
        F.lit(None).cast("double").alias("precipitation_prob"),
        F.lit(None).cast("double").alias("uv_index"),
        extra.alias("extra_conditions"))
