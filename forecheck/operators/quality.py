"""Accuracy scores per service, flat and in the declared nested quality tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecheck.functions.metrics import DEFAULT_METRICS, Metric, pair_count, share_text
from forecheck.functions.time import period_end, period_start
from forecheck.operators.zones import zone_dimension
from forecheck.schemas import (PERFORMANCE, QUALITY_BY_LEAD, QUALITY_BY_PERIOD, QUALITY_BY_REGION,
                               WEATHER_SERVICE, ddl)

SERVICE_SCORE_COLUMNS = {
    "temp_mae": "temp_c", "wind_speed_mae": "wind_speed_ms", "precipitation_mae": "precipitation_mm",
    "uv_mae": "uv_index", "wind_dir_mae": "wind_dir_deg", "precipitation_brier": "precipitation_prob",
    "main_desc_match": "main_desc", "sub_desc_match": "sub_desc",
}
# Size of quantile sketches: ranks are right within about 0.7%, in few kilobytes.
SKETCH_K = 400
MATCH_MEASURES = {"main_desc", "sub_desc"}
SCORED_MEASURES = ["precipitation_mm", "main_desc", "sub_desc", "temp_c", "wind_speed_ms",
                   "wind_dir_deg", "precipitation_prob", "uv_index"]


def score(pairs: DataFrame, by: list[str], metrics: dict[str, Metric] | None = None) -> DataFrame:
    """One row per group of ``by`` with ``n_pairs`` and one score per measure.

    ``metrics`` maps a measure to ``(forecast, observed) -> aggregate``; the
    defaults are MAE, angular error, Brier score and match share.
    """
    metrics = {**DEFAULT_METRICS, **(metrics or {})}
    aggs = [F.count(F.lit(1)).alias("n_pairs")]
    for m, fn in metrics.items():
        f, o = F.col(f"f_{m}"), F.col(f"o_{m}")
        aggs += [fn(f, o).alias(m), pair_count(f, o).alias(f"n_{m}")]
    return pairs.groupBy(*by).agg(*aggs)


def service_scores(pairs: DataFrame, metrics: dict[str, Metric] | None = None, by: list[str] | None = None) -> DataFrame:
    """Flat accuracy per service, or per group of ``by``, over all pairs."""
    by = by or ["service"]
    s = score(pairs, by, metrics)
    return s.select(*by, "n_pairs", *[F.col(m).alias(name) for name, m in SERVICE_SCORE_COLUMNS.items()])


def _performance_entry(scores: DataFrame, services: DataFrame) -> DataFrame:
    """Scores shaped as a performance entry with the service record attached."""
    svc = services.select(F.col("name").alias("service"),
                          F.struct(F.col("service_id").alias("id"), "name", "website", "is_closed",
                                   "not_changed_since").cast(WEATHER_SERVICE).alias("weather_service"))
    counts = F.to_json(F.struct(F.col("n_pairs"), *[F.col(f"n_{m}").alias(m) for m in SCORED_MEASURES]))
    measures = [share_text(F.col(m)).alias(m) if m in MATCH_MEASURES else F.col(m).cast("double").alias(m)
                for m in SCORED_MEASURES]
    return scores.join(svc, "service", "left").select("*", *[c.alias(f"_p_{i}") for i, c in enumerate(measures)],
                                                      counts.alias("extra_conditions"))


def _flat(entries: DataFrame, keys: list[str]) -> DataFrame:
    return entries.select(*keys, "service", "weather_service",
                          *[F.col(f"_p_{i}").alias(m) for i, m in enumerate(SCORED_MEASURES)],
                          "extra_conditions")


def _nest(flat: DataFrame, keys: list[str], schema: str, extra: list | None = None) -> DataFrame:
    """Collect flat rows into ``performance`` sorted by service name (bounded by #services)."""
    entry = F.struct(F.col("service"),
                     F.struct("weather_service", *SCORED_MEASURES, "extra_conditions").alias("perf"))
    nested = flat.groupBy(*keys, *(extra or [])).agg(F.sort_array(F.collect_list(entry)).alias("_perf"))
    nested = nested.withColumn("performance", F.transform("_perf", lambda e: e["perf"]).cast(PERFORMANCE))
    return nested.drop("_perf").to(ddl(schema))


def with_period(pairs: DataFrame, period: str = "day") -> DataFrame:
    """Tumbling [period_start, period_end) of the target start; one UTC day by default."""
    return (pairs.withColumn("period_start", period_start("target_start", period))
            .withColumn("period_end", period_end(F.col("period_start"), period)))


def quality_by_period(pairs: DataFrame, services: DataFrame, metrics=None, period: str = "day",
                      flat: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Scores per period of the target (UTC day by default) and service: (flat rows, nested table).

    Pass already computed (e.g. written) ``flat`` rows to nest them without rescoring.
    """
    keys = ["period_start", "period_end"]
    if flat is None:
        flat = _flat(_performance_entry(score(with_period(pairs, period), [*keys, "service"], metrics), services), keys)
    return flat, _nest(flat, keys, QUALITY_BY_PERIOD)


def quality_by_lead(pairs: DataFrame, services: DataFrame, metrics=None, period: str = "day",
                    flat: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Scores per period, lead hour and service: (flat rows, nested table)."""
    keys = ["period_start", "period_end", "forecast_before_hr"]
    if flat is None:
        flat = _flat(_performance_entry(score(with_period(pairs, period), [*keys, "service"], metrics), services), keys)
    return flat, _nest(flat, keys, QUALITY_BY_LEAD)


def quality_by_region(pairs: DataFrame, zones: DataFrame, services: DataFrame, metrics=None,
                      period: str = "day", flat: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Scores per UTC day, region (a zone's tidy city list) and service.

    Zones sharing a city list are pooled. The region key is the list's JSON
    text, so the grouping is a plain string hash; zones without a list are a region of their own. Returns (flat rows, one per
    zone of the region; nested table, one per region).
    """
    dim = zone_dimension(zones).select("zone_id", F.col("forecast_zone.cities").alias("cities"))
    dim = dim.withColumn("region", F.coalesce(F.to_json("cities"), F.lit("")))
    if flat is None:
        p = with_period(pairs, period).join(dim.select("zone_id", "region"), "zone_id")
        keys = ["period_start", "period_end", "region"]
        region_flat = _flat(_performance_entry(score(p, [*keys, "service"], metrics), services), keys)
        flat = (region_flat.join(dim.select("zone_id", "region"), "region")
                .select("period_start", "period_end", "zone_id", "service", "weather_service",
                        *SCORED_MEASURES, "extra_conditions"))
    # One entry per region: any zone of the region carries the region's scores.
    per_region = (flat.join(dim.select("zone_id", "region"), "zone_id")
                  .dropDuplicates(["period_start", "period_end", "region", "service"]).drop("zone_id"))
    regions = dim.groupBy("region").agg(F.first("cities").alias("cities"))
    nested = _nest(per_region.join(regions, "region"), ["period_start", "period_end"], QUALITY_BY_REGION,
                   extra=["cities"])
    return flat, nested


def daily_error_summaries(pairs: DataFrame) -> DataFrame:
    """Each service's temperature errors per UTC day as sums and a quantile sketch, all of which can be added up."""
    error = F.abs(F.col("f_temp_c") - F.col("o_temp_c"))
    rows = pairs.select("service", F.to_date("target_start").alias("day"), error.alias("error")).where("error IS NOT NULL")
    return rows.groupBy("service", "day").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.sum("error").alias("sum_error"), F.sum(F.col("error") * F.col("error")).alias("sum_square"),
        F.kll_sketch_agg_double("error", SKETCH_K).alias("sketch"))


def error_calendar(summaries: DataFrame) -> DataFrame:
    """Temperature errors per UTC day, ISO week and calendar month, made from daily summaries alone.

    ``p50`` and ``p90`` are errors that occurred, within about 1% of the exact rank.
    """
    kinds = F.explode(F.array(*[F.struct(F.lit(k).alias("period_type"), F.date_trunc(k, "day").alias("period_start"))
                                for k in ("day", "week", "month")]))
    rows = summaries.withColumn("period", kinds).select("*", "period.*")
    merged = rows.groupBy("period_type", "period_start", "service").agg(
        F.sum("n_pairs").alias("n_pairs"), F.sum("sum_error").alias("error"), F.sum("sum_square").alias("square"),
        F.kll_merge_agg_double("sketch", SKETCH_K).alias("sketch"))
    return merged.select(
        "period_type", "period_start", "service", "n_pairs", (F.col("error") / F.col("n_pairs")).alias("mae"),
        F.sqrt(F.col("square") / F.col("n_pairs")).alias("rmse"),
        *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(f"p{round(100 * q)}") for q in (0.5, 0.9)])
