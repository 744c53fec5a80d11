"""Observed means from the nearest stations against a search through all of them. The weather is made up."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from forecheck.operators import nearest
from forecheck.operators.align import PAIR_MEASURES, zone_observation_means
from forecheck.operators.zones import ZoneIndex
from forecheck.plans import verification_jobs

OBS = ("station struct<id:bigint,geography:string>, observed_at timestamp, precipitation_mm double, main_desc string, "
       "sub_desc string, temp_c double, wind_speed_ms double, wind_dir_deg double, precipitation_prob double, "
       "uv_index double")
START = dt.datetime(2026, 1, 1)


def km(a, b):
    (x1, y1), (x2, y2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def square(i, lon, lat, r=0.05):
    ring = [[lon - r, lat - r], [lon + r, lat - r], [lon + r, lat + r], [lon - r, lat + r], [lon - r, lat - r]]
    return i, f'{{"type":"Polygon","coordinates":[{ring}]}}'


def estimate(case, centres, weather):
    """Brute force over every station's hours: {(lon, lat, hour): (temp, direction, text)}, one row each."""
    near = sorted((km(centres[case[0]], p[:2]), *p[:2]) for p in weather if p[2] == case[1])
    near = [n for n in near if n[0] <= 100][:3]
    rows = [(1 / max(d, 1) ** 2, weather[lon, lat, case[1]]) for d, lon, lat in near]
    mean = lambda values: (sum(w * v for w, v in values) / sum(w for w, _ in values)) if values else None
    temp = mean([(w, r[0]) for w, r in rows if r[0] is not None])
    sides = [mean([(w, f(math.radians(r[1]))) for w, r in rows if r[1] is not None]) for f in (math.sin, math.cos)]
    direction = None if None in sides or math.hypot(*sides) < 1e-9 else math.degrees(math.atan2(*sides)) % 360
    return len(near), temp, direction, next((r[2] for _, r in rows if r[2] is not None), None)


def test_zones_without_stations_get_the_nearest_ones(spark):
    rng = random.Random(5)
    centres = {1: (10.0, 50.0), 2: (179.97, -16.0), 3: (25.0, 89.5), 4: (-60.0, 0.0), 5: (10.3, 50.2), 6: (100.0, 10.0)}
    weather = {}
    for lon, lat in centres.values():
        for _ in range(0 if lon == 100 else 40):
            away = rng.choice([0.1, 0.3, 1.0])
            x = (lon + rng.uniform(-1, 1) * away / max(0.02, math.cos(math.radians(lat))) + 180) % 360 - 180
            point = round(x, 4), round(min(90, lat + rng.uniform(-1, 1) * away), 4)
            for hour in rng.sample(range(6), rng.choice([1, 2, 5])):
                weather[*point, START + dt.timedelta(hours=hour)] = (
                    rng.choice([None, rng.uniform(-9, 9)]), rng.choice([None, 10.0, 190.0, 350.0]), rng.choice([None, "Rain", "Clear"]))
    weather[10.0, 50.0, START] = (1.5, 90.0, "Clear")  # the only station inside a zone of its own hour
    rows = [((k, f'{{"type":"Point","coordinates":[{x},{y}]}}'), t, None, r[2], None, r[0], None, r[1], None, None)
            for k, ((x, y, t), r) in enumerate(weather.items())]
    rows += [rows[0], ((9, None), START, None, "Snow", None, 99.0, None, None, None, None)]
    obs = spark.createDataFrame(rows, OBS)
    zones = spark.createDataFrame([square(i, *c) for i, c in centres.items()], "id bigint, geography_bq string")
    cases = [(i, START + dt.timedelta(hours=h)) for i in centres for h in range(6)]
    index = ZoneIndex(zones)
    got = {(r.zone_id, r.target_start): r for r in nearest.complete_means(
        spark.createDataFrame(cases * 2, "zone_id bigint, target_start timestamp"), obs, zones, index).collect()}
    own = {(r.zone_id, r.window_start): r for r in zone_observation_means(obs, index).collect()}
    counts, estimated = defaultdict(int), 0
    for case in cases:
        n, temp, direction, text = estimate(case, centres, weather)
        if case in own:
            assert not got[case].estimated and [got[case][m] for m in PAIR_MEASURES] == [own[case][m] for m in PAIR_MEASURES]
        elif not n:
            assert case not in got
        else:
            row, estimated = got[case], estimated + 1
            assert row.estimated and row.n_stations == n and row.main_desc == text
            assert (row.temp_c, row.wind_dir_deg) == (pytest.approx(temp), pytest.approx(direction, abs=1e-6))
        counts[case[0]] += case in got
    assert estimated > 10 and own and not counts[6] and all(counts[i] for i in range(1, 6))


def test_every_forecast_of_the_tables_is_paired_in_the_nested_table(spark, data_root):
    means = verification_jobs.complete_observation_means(spark, str(data_root / "sf0.001"))
    assert means.groupBy("zone_id", "target_start").count().where("count > 1").isEmpty()
    assert means.where(F.col("estimated") & (F.col("n_stations") > 3)).isEmpty()
