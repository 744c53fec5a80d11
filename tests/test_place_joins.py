"""Reports on pairs hold places in memory and never all forecasts or observations; the rows are made up."""

import json

import pytest
from pyspark.sql import functions as F

from forecheck.operators import align, comparison, quality, rain
from forecheck.operators.standardize import MEASURES
from forecheck.operators.zones import ZoneIndex



def forecasts_of(pairs):
    return pairs.select("service", "zone_id", "target_start", "forecast_before_hr", F.col("target_start").alias("issued_at"),
                        *[F.col(f"f_{m}").alias(m) for m in align.PAIR_MEASURES])


def services_of(pairs):
    return pairs.selectExpr("1 AS service_id", "service AS name", "false AS is_closed").distinct()


REPORTS = {
    "accuracy_confidence": comparison.difference_intervals,
    "best_service_forecast": lambda pairs: comparison.best_recent(pairs, forecasts_of(pairs)),
    "rain_probability_calibration": lambda pairs: rain.probability_counts(pairs, "2026-01-02"),
    "service_blend_weights": comparison._cases,
    "service_head_to_head": comparison.head_to_head,
    "service_status_board": lambda pairs: comparison.status_board(pairs, forecasts_of(pairs), services_of(pairs)),
    "temperature_error_calendar": quality.daily_error_summaries,
}


@pytest.mark.parametrize("report", REPORTS)
def test_rows_are_not_sent_to_every_task(spark, report):
    square = json.dumps({"type": "Polygon", "coordinates": [[[0, 0], [2, 0], [2, 2], [0, 2], [0, 0]]]})
    zones = spark.createDataFrame([(1, square)], "id bigint, geography_bq string")
    weather = [f"CAST(id AS {'STRING' if m.endswith(('desc', 'conditions')) else 'DOUBLE'}) AS {m}" for m in MEASURES]
    hours = spark.range(50).selectExpr("*", "timestamp_seconds(1767225600 + 3600 * id) AS at", *weather)
    forecasts = hours.selectExpr("'a' AS service", "concat('p', id % 2) AS location", "1D AS lat", "1D AS lon", "at AS issued_at",
                                 "at AS target_start", "at + INTERVAL 1 HOUR AS target_finish", *MEASURES)
    observations = hours.selectExpr("""struct(id % 2 AS id, concat('{"type": "Point", "coordinates": [1, ', id % 2, ']}') AS geography) AS station""",
                                    "at AS observed_at", *MEASURES)
    pairs = align.forecast_observation_pairs(forecasts, observations, zones, ZoneIndex(zones))
    assert pairs.count() == 50
    plan = REPORTS[report](pairs)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join [" in line and ("location#" in line or "geography#" in line)]
    assert joins and all("ShuffledHashJoin" in j and "BuildRight" in j for j in joins)
