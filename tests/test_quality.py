"""Scores and the nested tables: declared shapes, round trips and hand-checked values."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from forecheck.operators import align as A, quality as Q
from forecheck.operators.zones import ZoneIndex
from forecheck.schemas import FORECAST_V_OBS, QUALITY_BY_LEAD, QUALITY_BY_PERIOD, QUALITY_BY_REGION, ddl

T0 = dt.datetime(2026, 1, 1, 5)
MEASURES = ["precipitation_mm", "main_desc", "sub_desc", "temp_c", "wind_speed_ms", "wind_dir_deg",
            "precipitation_prob", "uv_index"]
PAIR = ("service string, zone_id bigint, target_start timestamp, forecast_before_hr bigint, "
        + ", ".join(f"f_{m} {'string' if 'desc' in m else 'double'}" for m in MEASURES) + ", "
        + ", ".join(f"o_{m} {'string' if 'desc' in m else 'double'}" for m in MEASURES))
SERVICES = "service_id bigint, name string, website string, is_closed boolean, not_changed_since timestamp_ntz"


def _pairs(spark):
    def row(svc, lead, f, o):
        return (svc, 1, T0, lead, *f, *o)
    rows = [
        row("a", 1, (1.0, "Rain", "rain", 10.0, 2.0, 350.0, 0.8, 1.0), (0.0, "Rain", "drizzle", 12.0, 2.0, 10.0, 1.0, None)),
        row("a", 1, (0.0, "Clear", "sky", 8.0, None, 90.0, 0.2, 2.0), (0.5, "Rain", "sky", 8.0, 1.0, 80.0, 0.0, 3.0)),
        row("b", 3, (None, None, None, 5.0, 1.0, None, None, None), (0.0, "Clear", "sky", 6.0, 1.5, 200.0, 0.0, 1.0)),
    ]
    return spark.createDataFrame(rows, PAIR)


def _services(spark):
    return spark.createDataFrame([(1, "a", "w", False, None), (2, "b", "v", True, dt.datetime(2024, 1, 1))], SERVICES)


def test_scores_by_hand(spark):
    s = {r.service: r for r in Q.service_scores(_pairs(spark)).collect()}
    a = s["a"]
    assert a.n_pairs == 2 and a.temp_mae == 1.0 and a.precipitation_mae == 0.75 and a.wind_speed_mae == 0.0
    assert a.wind_dir_mae == 15.0 and abs(a.precipitation_brier - 0.04) < 1e-12 and a.uv_mae == 1.0
    assert a.main_desc_match == 0.5 and a.sub_desc_match == 0.5
    b = s["b"]
    assert b.main_desc_match is None and b.wind_dir_mae is None and b.temp_mae == 1.0


def test_quality_tables_shapes_and_round_trip(spark):
    pairs, services = _pairs(spark), _services(spark)
    flat, nested = Q.quality_by_lead(pairs, services)
    assert nested.schema.simpleString() == ddl(QUALITY_BY_LEAD).simpleString()
    back = nested.select("period_start", "forecast_before_hr", F.explode("performance").alias("p"))
    assert sorted((r.period_start, r.forecast_before_hr, r.p.weather_service.name, r.p.main_desc) for r in back.collect()) \
        == sorted((r.period_start, r.forecast_before_hr, r.service, r.main_desc) for r in flat.collect())
    fa = {r.service: r for r in flat.collect()}
    assert fa["a"].main_desc == "0.5000" and fa["a"].weather_service.id == 1
    assert fa["a"].period_start == dt.datetime(2026, 1, 1) and fa["a"].period_end == dt.datetime(2026, 1, 2)
    assert json.loads(fa["a"].extra_conditions)["n_pairs"] == 2
    flat_p, nested_p = Q.quality_by_period(pairs, services)
    assert nested_p.schema.simpleString() == ddl(QUALITY_BY_PERIOD).simpleString()
    perf = nested_p.collect()[0].performance
    assert [p.weather_service.name for p in perf] == ["a", "b"]


def test_quality_by_region_pools_zones_with_equal_city_lists(spark):
    zones = spark.createDataFrame(
        [(1, "Asia", "X", [("A", "B ", None, None)], "{}"), (2, "Asia", "X", [("A", "B", None, None)], "{}"),
         (3, "Asia", "X", [("C", None, None, None)], "{}")],
        "id bigint, continent string, country string, "
        "cities array<struct<level1:string,level2:string,level3:string,extra_levels:string>>, geography_bq string")
    pairs = _pairs(spark).union(_pairs(spark).withColumn("zone_id", F.lit(2).cast("bigint")))
    flat, nested = Q.quality_by_region(pairs, zones, _services(spark))
    assert nested.schema.simpleString() == ddl(QUALITY_BY_REGION).simpleString()
    rows = {(r.zone_id, r.service): r for r in flat.collect()}
    assert set(rows) == {(1, "a"), (2, "a"), (1, "b"), (2, "b")}
    assert rows[(1, "a")].temp_c == rows[(2, "a")].temp_c == 1.0
    n = nested.collect()
    assert len(n) == 1 and [c.level2 for c in n[0].cities] == ["B"]


def test_forecast_v_obs_round_trip(spark, data_root):
    path = str(data_root / "sf0.01")
    def read(t):
        return spark.read.parquet(f"{path}/{t}.parquet")
    idx = ZoneIndex(read("forecast_zones"))
    means = A.zone_observation_means(read("station_obs"), idx)
    pairs = A.pair_forecasts(A.hourly_forecasts_in_zones(read("point_forecasts"), idx), means)
    nested = A.forecast_v_obs(pairs, means, read("forecast_zones"))
    assert nested.schema.simpleString() == ddl(FORECAST_V_OBS).simpleString()
    flat = A.flatten_forecast_v_obs(nested)
    assert flat.count() == pairs.count()
    assert flat.where(F.col("observation_mean").isNull() | F.col("forecast.extra_conditions").isNotNull()).count() == 0
    one = nested.collect()[0]
    names = [f.forecast_service for f in one.forecasts]
    assert names == sorted(names)
    for f in one.forecasts:
        leads = [d.forecast_before_hr for d in f.forecast_data]
        assert leads == sorted(leads)


def test_a_zone_without_a_city_list_is_a_region(spark):
    zones = spark.createDataFrame([(1, "Asia", "KR", None, None)], "id bigint, continent string, country string, "
                                  "cities array<struct<level1:string,level2:string,level3:string,extra_levels:string>>, geography_bq string")
    flat, nested = Q.quality_by_region(_pairs(spark), zones, _services(spark))
    assert {r.service for r in flat.collect()} == {"a", "b"} and nested.count() == 1
