"""Conformance report, KMA observations, base hours, periods and the learned models."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from forecheck.functions.time import kst_base_hour, period_end, period_start
from forecheck.operators.conformance import schema_report
from forecheck.operators.standardize import kma_observations
from forecheck.plans import verification_jobs

T0 = dt.datetime(2026, 1, 1)
OBS = ("station struct<id:bigint,geography:string>, obs_service struct<service_id:bigint,name:string,website:string,"
       "is_closed:boolean,not_changed_since:timestamp_ntz>, observed_at timestamp, precipitation_mm double, "
       "main_desc string, sub_desc string, temp_c double, wind_speed_ms double, wind_dir_deg double, "
       "precipitation_prob double, uv_index double, extra_conditions string")


def test_conformance_report(spark):
    # Made-up documents for the test, each with one kind of problem.
    docs = [
        ("owm-x/a.json", json.dumps({"lat": 1.0, "lon": 2.0, "timezone": "Z", "timezone_offset": 0,
                                     "current": {"dt": 1, "rain": 5, "temp": "warm"},
                                     "hourly": [{"dt": 2, "rain": {"3h": 1.0}}], "extra": 1})),
        ("b/kma/ultrashort/k.json", json.dumps({"response": {"body": {"items": {"item": [
            {"baseDate": "20260101", "baseTime": "0030", "fcstDate": "20260101", "fcstHour": "0100",
             "category": "T1H", "fcstValue": "1", "nx": "sixty", "ny": 127}]}}}})),
        ("b/nws/hourly/n.json", json.dumps({"type": "Feature", "geometry": None, "properties": {
            "updateTime": "not a time", "periods": [{"temperature": 1.5, "isDaytime": "yes"}]}})),
        ("b/nws/hourly/bad.json", "<xml/>"),
        ("b/nws/hourly/ok.json", json.dumps({"geometry": None, "properties": {"periods": []}})),
    ]
    landed = spark.createDataFrame([(p, b, T0) for p, b in docs], "path string, body string, modified_at timestamp")
    obs = spark.createDataFrame([((1, None), None, T0, *[None] * 9)], OBS)
    r = {x.document: x for x in schema_report(landed, obs).collect()}
    owm = r["owm-x/a.json"]
    assert set(owm.wrong_types) == {"current.rain", "current.temp"}
    assert set(owm.undeclared_fields) == {"extra", "hourly[].rain.3h"}
    kma = r["b/kma/ultrashort/k.json"]
    assert kma.wrong_types == ["item[].nx"] and kma.undeclared_fields == ["item[].fcstHour"]
    assert kma.missing_required == ["item[].fcstTime"]
    nws = r["b/nws/hourly/n.json"]
    assert set(nws.wrong_types) == {"properties.updateTime", "properties.periods[].temperature",
                                    "properties.periods[].isDaytime"}
    assert r["b/nws/hourly/bad.json"].parsed is False and r["b/nws/hourly/bad.json"].wrong_types is None
    assert r["b/nws/hourly/ok.json"].n_issues == 0
    station = [x for x in r.values() if x.source == "station_obs"][0]
    assert station.missing_required == ["obs_service"]


def test_kst_base_hour_and_periods(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 12, 31, 15, 40),)], "ts timestamp")
    r = df.select(kst_base_hour("ts").alias("b"), period_start("ts", "week").alias("w"),
                  period_end(period_start("ts", "month"), "month").alias("m_end"),
                  period_start("ts", "6 hours").alias("h6")).collect()[0]
    assert (r.b.base_date, r.b.base_time) == ("20260101", "0000")
    assert r.w == dt.datetime(2025, 12, 29) and r.m_end == dt.datetime(2026, 1, 1)
    assert r.h6 == dt.datetime(2025, 12, 31, 12)


def test_kma_observations_standard_rows(spark):
    long = spark.createDataFrame(
        [("T1H", "4", 7, 9, T0), ("RN1", "6.3mm", 7, 9, T0), ("PTY", "1", 7, 9, T0), ("WSD", "x", 7, 9, T0),
         ("VEC", "298", 7, 9, T0)], "category string, obsrValue string, nx bigint, ny bigint, observed_at timestamp")
    targets = spark.createDataFrame([(5, "kma_observation", 7, 9, 37.5, 129.8)],
                                    "target_id bigint, feed string, grid_x bigint, grid_y bigint, lat double, lon double")
    services = spark.createDataFrame([(106, "kma_obs", "w", False, None)],
                                     "service_id bigint, name string, website string, is_closed boolean, "
                                     "not_changed_since timestamp_ntz")
    codes = spark.createDataFrame([("kma", "PTY", "1", "Rain", "rain")],
                                  "provider string, field string, code string, main_desc string, sub_desc string")
    r = kma_observations(long, targets, services, codes).collect()[0]
    assert r.station.id == 5 and json.loads(r.station.geography) == {"type": "Point", "coordinates": [129.8, 37.5]}
    assert r.obs_service.service_id == 106
    assert (r.temp_c, r.precipitation_mm, r.main_desc, r.wind_speed_ms, r.wind_dir_deg, r.precipitation_prob) == \
        (4.0, 6.3, "Rain", None, 298.0, 1.0)


def test_rain_model_scores_held_out_days(spark, data_root):
    folder = str(data_root / "sf0.01")
    pairs = verification_jobs.forecast_observation_pairs(spark, folder)
    res = {r.service: r for r in verification_jobs.rain_occurrence_model(spark, folder).collect()}
    counts = {r.service: r["count"] for r in pairs.where(F.col("o_precipitation_mm").isNotNull())
              .groupBy("service").count().collect()}
    assert {s: r.n_train + r.n_test for s, r in res.items()} == counts
    for r in res.values():
        if r.brier_model is not None:
            assert 0.0 <= r.brier_model <= 1.0 and 0.0 <= r.auc <= 1.0


def test_station_clusters_cover_zoned_stations(spark, data_root):
    folder = str(data_root / "sf0.1")
    clusters = verification_jobs.station_error_clusters(spark, folder)
    assigned = spark.read.parquet(f"{folder}/station_obs.parquet").select("station.id").distinct().count()
    rows = clusters.collect()
    assert 0 < len(rows) <= assigned
    assert all(len(r.profile) == 24 and r.cluster is not None for r in rows)
