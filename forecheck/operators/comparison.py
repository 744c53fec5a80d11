"""Comparing and blending services on the cases that they share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecheck.operators.align import PAIR_MEASURES

CASE = ["zone_id", "target_start", "forecast_before_hr"]
# Errors closer than this, in °C, are a tie.
TIE_C = 1e-6
RESAMPLES = 4000


def _cases(pairs: DataFrame) -> DataFrame:
    """One row per case with every service's forecast; a case has no more entries than there are services."""
    rows = pairs.where(F.col("f_temp_c").isNotNull() & F.col("o_temp_c").isNotNull())
    return rows.groupBy(*CASE).agg(F.max("o_temp_c").alias("observed"), F.array_sort(
        F.collect_list(F.struct("service", F.col("f_temp_c").alias("forecast")))).alias("forecasts"))


def _shared_errors(pairs: DataFrame) -> DataFrame:
    """Every case with every two services that both forecast it, and their absolute temperature errors."""
    two = (_cases(pairs).select("*", F.explode("forecasts").alias("a"))
           .select("*", F.explode(F.filter("forecasts", lambda s: s["service"] > F.col("a.service"))).alias("b")))
    error = [F.abs(F.col(f"{s}.forecast") - F.col("observed")).alias(f"error_{s}") for s in "ab"]
    return two.select(*CASE, F.col("a.service").alias("service_a"), F.col("b.service").alias("service_b"), *error)


def head_to_head(pairs: DataFrame) -> DataFrame:
    """Temperature errors of every two services per lead, over the cases that both forecast."""
    closer = F.col("error_b") - F.col("error_a")
    return _shared_errors(pairs).groupBy("service_a", "service_b", "forecast_before_hr").agg(
        F.count(F.lit(1)).alias("n_cases"), F.avg("error_a").alias("mae_a"), F.avg("error_b").alias("mae_b"),
        F.count_if(closer > TIE_C).alias("a_closer"), F.count_if(closer < -TIE_C).alias("b_closer"))


def difference_intervals(pairs: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """How much every two services differ in mean absolute temperature error, and how sure that is.

    Errors of one day go together, so whole days are drawn at random with replacement, as many as there are, and the
    mean difference of each such resample is taken. ``low`` and ``high`` bound the middle 95% of these means, and
    ``p_a_better`` is the share of them below zero. Draws come from hashes, so a rerun gives the same rows. Each
    resample works on daily sums alone, which are as many as the days.
    """
    two = ["service_a", "service_b"]
    daily = _shared_errors(pairs).groupBy(*two, F.to_date("target_start").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("error_a") - F.col("error_b")).alias("difference"))
    days = daily.groupBy(*two).agg(
        F.sum("n").alias("n_cases"), F.count(F.lit(1)).alias("n_days"), F.sum("difference").alias("total"),
        F.array_sort(F.collect_list(F.struct("day", "n", "difference"))).alias("days"))
    runs = days.select("*", F.explode(F.sequence(F.lit(1), F.lit(resamples))).alias("resample")).repartition(*two, "resample")
    draws = F.transform(F.sequence(F.lit(1), F.col("n_days").cast("int")), lambda d: F.get(
        "days", F.pmod(F.xxhash64("resample", d), F.col("n_days")).cast("int")))
    sums = F.aggregate(draws, F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("difference")), lambda a, d: F.struct(
        (a["n"] + d["n"]).alias("n"), (a["difference"] + d["difference"]).alias("difference")))
    means = runs.withColumn("sums", sums).withColumn("mean", F.col("sums.difference") / F.col("sums.n"))
    return means.groupBy(*two, "n_cases", "n_days", F.round(F.col("total") / F.col("n_cases"), 6).alias("mae_diff")).agg(
        F.percentile("mean", 0.025).alias("low"), F.percentile("mean", 0.975).alias("high"),
        F.avg((F.col("mean") < 0).cast("double")).alias("p_a_better"))


def best_recent(pairs: DataFrame, forecasts: DataFrame) -> DataFrame:
    """For every zone, hour and lead, the forecast of the service that was the most accurate there lately.

    A service's record is its mean absolute temperature error in the same zone and at the same lead, over the seven
    days that end two days before the forecast's target day, when all observations are in. Equal records go to the
    first name. Services without a record aren't considered.
    """
    group = ["service", "zone_id", "forecast_before_hr"]
    known = pairs.where(F.col("f_temp_c").isNotNull() & F.col("o_temp_c").isNotNull())
    daily = known.groupBy(*group, F.to_date("target_start").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.abs(F.col("f_temp_c") - F.col("o_temp_c"))).alias("error"))
    counts_for = F.explode(F.sequence(F.date_add("day", 2), F.date_add("day", 8))).alias("target_day")
    records = daily.select(*group, counts_for, "n", "error").groupBy(*group, "target_day").agg(
        F.round(F.sum("error") / F.sum("n"), 6).alias("record_mae"))
    rows = forecasts.where(F.col("temp_c").isNotNull()).withColumn("target_day", F.to_date("target_start"))
    best = rows.join(records, [*group, "target_day"]).groupBy(*CASE).agg(F.min(F.struct(
        "record_mae", "service", F.struct(*PAIR_MEASURES).alias("measures"))).alias("best"))
    return best.select(*CASE, "best.service", "best.record_mae", "best.measures.*")


def blend_weights(pairs: DataFrame) -> DataFrame:
    """Per lead and set of services, each one's weight in the blend of temperatures with the least squared error.

    A case counts for the set of all services that forecast it, two at least: services cover different
    regions, so few cases have them all. Products are summed on the cluster, so the driver sees one number
    per lead, set and two services.
    """
    group = ["forecast_before_hr", "services"]
    cases = _cases(pairs).withColumn("services", F.col("forecasts.service")).where(F.size("services") > 1)
    both = cases.select(*group, "observed", "forecasts", F.explode("forecasts").alias("a")) \
        .select("*", F.explode("forecasts").alias("b"))
    sums = both.groupBy(*group, F.col("a.service").alias("a"), F.col("b.service").alias("b")).agg(
        F.sum(F.col("a.forecast") * F.col("b.forecast")).alias("ab"),
        F.sum(F.col("a.forecast") * F.col("observed")).alias("ao"), F.count(F.lit(1)).alias("n")).collect()
    groups: dict[tuple, list] = {}
    for r in sums:
        groups.setdefault((r["forecast_before_hr"], tuple(r["services"])), []).append(r)
    rows = []
    for (lead, names), own in sorted(groups.items()):
        products, target = np.zeros((len(names),) * 2), np.zeros(len(names))
        for r in own:
            products[names.index(r["a"]), names.index(r["b"])] = r["ab"]
            target[names.index(r["a"])] = r["ao"]
        weights = np.linalg.lstsq(products, target, rcond=None)[0]
        rows += [(lead, list(names), s, float(w), own[0]["n"]) for s, w in zip(names, weights)]
    return pairs.sparkSession.createDataFrame(
        rows, "forecast_before_hr bigint, services array<string>, service string, weight double, n_cases bigint")


def status_board(pairs: DataFrame, forecasts: DataFrame, services: DataFrame) -> DataFrame:
    """Each service's latest issue, and its temperature error in the last seven days and in the seven before.

    The last day is that of the latest pair of any service. Services without forecasts are listed too.
    """
    rows = pairs.where(F.col("f_temp_c").isNotNull() & F.col("o_temp_c").isNotNull())
    daily = rows.groupBy("service", F.to_date("target_start").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.abs(F.col("f_temp_c") - F.col("o_temp_c"))).alias("error"))
    # One row per service and day, so a single task finds the last day.
    week = F.floor(F.date_diff(F.max("day").over(Window.partitionBy()), "day") / 7)
    weeks = daily.withColumn("week", week)

    def of(k: int, column: str):
        return F.sum(F.when(F.col("week") == k, F.col(column)))
    errors = weeks.groupBy("service").agg(
        of(0, "n").alias("n_pairs"), (of(0, "error") / of(0, "n")).alias("temp_mae"),
        of(1, "n").alias("prev_n_pairs"), (of(1, "error") / of(1, "n")).alias("prev_temp_mae"))
    issued = forecasts.groupBy("service").agg(F.max("issued_at").alias("last_issued_at"))
    board = services.withColumn("service", F.col("name")).join(issued, "service", "left").join(errors, "service", "left")
    return board.select("service_id", "name", "is_closed", "last_issued_at", F.coalesce("n_pairs", F.lit(0)).alias("n_pairs"),
                        "temp_mae", F.coalesce("prev_n_pairs", F.lit(0)).alias("prev_n_pairs"), "prev_temp_mae")
