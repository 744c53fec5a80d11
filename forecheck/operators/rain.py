"""Rain forecasts in detail: probabilities that mean what they say, and when rain starts and ends."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecheck.functions.time import lead_hours, plus_hours
from forecheck.operators.align import zone_observation_means
from forecheck.operators.zones import ZoneIndex, join_places
from forecheck.session import checkpoint_root

WET_MM = 0.1
# Events of an issue that start at most this many hours apart may be the same rain.
MATCH_HOURS = 3


def probability_counts(pairs: DataFrame, split) -> DataFrame:
    """How often each service gave each probability and how often it then rained, before ``split`` and after."""
    p, mm = F.col("f_precipitation_prob"), F.col("o_precipitation_mm")
    early, wet = F.col("target_start") < F.lit(split).cast("timestamp"), mm >= WET_MM
    return (pairs.where(p.isNotNull() & mm.isNotNull()).groupBy("service", p.alias("probability"))
            .agg(F.count_if(early).alias("n_train"), F.count_if(early & wet).alias("wet_train"),
                 F.count_if(~early).alias("n_test"), F.count_if(~early & wet).alias("wet_test")))


def calibration_curves(pairs: DataFrame, split) -> DataFrame:
    """Each service's ``calibrated`` value of every probability it gave, beside the counts behind it.

    The curve is the non-decreasing function with the least squared error before ``split``, linear between the
    probabilities given then and constant outside them. A service without earlier pairs keeps its probabilities.
    Pairs are read once: the fits see only the counts per distinct probability.
    """
    checkpoint_root(pairs.sparkSession)
    counts = probability_counts(pairs, split).checkpoint()
    services = counts.groupBy("service").agg(F.sum("n_train").alias("n")).collect()
    curves = [counts.where("false").withColumn("calibrated", F.col("probability"))]
    for service, n in services:
        own = counts.where(F.col("service").eqNullSafe(F.lit(service)))
        if n:
            seen = own.where("n_train > 0").select("probability", (F.col("wet_train") / F.col("n_train")).alias("rate"),
                                                   F.col("n_train").cast("double").alias("weight"))
            model = IsotonicRegression(featuresCol="probability", labelCol="rate", weightCol="weight",
                                       predictionCol="calibrated").fit(seen)
            curves.append(model.transform(own))
        else:
            curves.append(own.withColumn("calibrated", F.col("probability")))
    return reduce(DataFrame.unionByName, curves)


def calibration_scores(curves: DataFrame) -> DataFrame:
    """Brier score of each service's later forecasts as given and as calibrated."""
    def brier(p: str):
        missed, false = F.pow(1 - F.col(p), 2) * F.col("wet_test"), F.pow(p, 2) * (F.col("n_test") - F.col("wet_test"))
        return F.sum(missed + false) / F.sum("n_test")
    return (curves.groupBy("service").agg(
        F.sum("n_train").alias("n_train"), F.sum("n_test").alias("n_test"),
        brier("probability").alias("brier_raw"), brier("calibrated").alias("brier_calibrated")).where("n_test > 0"))


def hours_of_issues(fc: DataFrame, obs: DataFrame, index: ZoneIndex) -> DataFrame:
    """Forecast and observed rain of every hour that an issue (service, location, issued_at) covers, by its lead.

    Only hours with both values count. Of several forecasts of an issue for an hour the wettest holds.
    """
    rows = fc.where((F.col("target_finish") == plus_hours("target_start", 1)) & F.col("precipitation_mm").isNotNull())
    rows = rows.withColumn("lead", lead_hours("target_start", "issued_at")).where("lead >= 0")
    places = index.assign(fc.select("lat", "lon").distinct()).where(F.col("zone_id").isNotNull())
    truth = zone_observation_means(obs, index).where(F.col("precipitation_mm").isNotNull()).select(
        "zone_id", F.col("window_start").alias("target_start"), F.col("precipitation_mm").alias("observed"))
    return (join_places(rows, places, ["lat", "lon"]).join(truth, ["zone_id", "target_start"])
            .groupBy("service", "location", "issued_at", "lead")
            .agg(F.max("precipitation_mm").alias("forecast"), F.max("observed").alias("observed")))


def _events(leads: str) -> str:
    """SQL: unbroken runs in a sorted array of distinct hours, as structs of the first hour and the length."""
    starts, ends = (f"filter({leads}, x -> NOT array_contains({leads}, x {way} 1))" for way in "-+")
    return f"zip_with({starts}, {ends}, (a, b) -> struct(a AS start, b - a + 1 AS hours))"


def event_outcomes(hours: DataFrame) -> DataFrame:
    """One row per rain event: (service, forecast_before_hr, kind, onset, duration), kind being hit, miss or false.

    Forecast and observed events of an issue are matched once each, those with the closest starts first, then the
    earlier observed and the earlier forecast one. An issue's hours are as many as it reaches ahead, so they fit
    in one row; all steps are array expressions.
    """
    wet = [F.sort_array(F.collect_list(F.when(F.col(c) >= WET_MM, F.col("lead")))).alias(f"{c}_hours") for c in ("forecast", "observed")]
    issues = hours.groupBy("service", "location", "issued_at").agg(*wet)
    events = issues.select("service", F.expr(_events("forecast_hours")).alias("f"), F.expr(_events("observed_hours")).alias("o"))
    near = f"""array_sort(flatten(transform(o, a -> transform(
        filter(f, b -> abs(b.start - a.start) <= {MATCH_HOURS}),
        b -> struct(abs(b.start - a.start) AS apart, a.start AS observed, b.start AS forecast, b.hours - a.hours AS longer)))))"""
    chosen = """aggregate(near, filter(near, x -> false), (done, x) ->
        IF(exists(done, d -> d.observed = x.observed OR d.forecast = x.forecast), done, array_append(done, x)))"""
    outcomes = """concat(
        transform(hits, x -> struct(x.observed AS forecast_before_hr, 'hit' AS kind, x.forecast - x.observed AS onset, x.longer AS duration)),
        transform(filter(o, a -> NOT exists(hits, x -> x.observed = a.start)),
                  a -> struct(a.start AS forecast_before_hr, 'miss' AS kind, CAST(NULL AS BIGINT) AS onset, CAST(NULL AS BIGINT) AS duration)),
        transform(filter(f, b -> NOT exists(hits, x -> x.forecast = b.start)),
                  b -> struct(b.start AS forecast_before_hr, 'false' AS kind, CAST(NULL AS BIGINT) AS onset, CAST(NULL AS BIGINT) AS duration)))"""
    return (events.withColumn("near", F.expr(near)).withColumn("hits", F.expr(chosen))
            .select("service", F.inline(F.expr(outcomes))))


def event_timing(fc: DataFrame, obs: DataFrame, index: ZoneIndex) -> DataFrame:
    """Hits, misses and false alarms of rain events per service and lead, with the mean errors of onset and duration."""
    kind = F.col("kind")
    return (event_outcomes(hours_of_issues(fc, obs, index)).groupBy("service", "forecast_before_hr").agg(
        F.count_if(kind == "hit").alias("hits"), F.count_if(kind == "miss").alias("misses"),
        F.count_if(kind == "false").alias("false_alarms"),
        F.avg("onset").alias("onset_error_hr"), F.avg("duration").alias("duration_error_hr")))
