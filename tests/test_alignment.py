"""Zone means, window matching and forecast-observation pairs against pandas brute force."""

from __future__ import annotations

import datetime as dt
import json
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from forecheck.functions.metrics import angular_error, circular_mean, mean_absolute_error, match_share
from forecheck.operators import align as A
from forecheck.operators.quality import service_scores
from forecheck.operators.zones import ZoneIndex
from tests.pyref import first_zone

MEASURES = ["precipitation_mm", "main_desc", "sub_desc", "temp_c", "wind_speed_ms", "wind_dir_deg",
            "precipitation_prob", "uv_index"]


def _circ(vals):
    vals = [v for v in vals if v is not None and not (isinstance(v, float) and math.isnan(v))]
    if not vals:
        return None
    s = sum(math.sin(math.radians(v)) for v in vals) / len(vals)
    c = sum(math.cos(math.radians(v)) for v in vals) / len(vals)
    if math.hypot(s, c) < 1e-9:
        return None
    d = math.degrees(math.atan2(s, c)) % 360.0
    return d - 360.0 if d >= 360.0 else d


def _mode(vals):
    vals = [v for v in vals if v is not None]
    if not vals:
        return None
    counts = pd.Series(vals).value_counts()
    top = counts.max()
    return min(v for v, n in counts.items() if n == top)


def _mean(vals):
    vals = [v for v in vals if v is not None and not (isinstance(v, float) and math.isnan(v))]
    return sum(vals) / len(vals) if vals else None


def _reduce(group):
    out = {m: _mean(list(group[m])) for m in ["temp_c", "wind_speed_ms", "precipitation_mm", "precipitation_prob", "uv_index"]}
    out["wind_dir_deg"] = _circ(list(group["wind_dir_deg"]))
    out["main_desc"], out["sub_desc"] = _mode(list(group["main_desc"])), _mode(list(group["sub_desc"]))
    return out


def brute_pairs(folder):
    zones = pd.read_parquet(f"{folder}/forecast_zones.parquet")
    zl = list(zip(zones["id"], zones["geography_bq"]))
    obs = pd.read_parquet(f"{folder}/station_obs.parquet")
    obs["station_id"] = obs["station"].map(lambda s: s["id"])
    obs["geo"] = obs["station"].map(lambda s: s["geography"])
    obs["zone_id"] = obs["geo"].map(lambda g: first_zone(zl, *json.loads(g)["coordinates"][:2]))
    key_cols = ["station_id", "geo", "observed_at", *MEASURES, "extra_conditions"]
    obs["_svc"] = obs["obs_service"].map(lambda s: None if s is None else json.dumps(s, default=str, sort_keys=True))
    obs = obs.drop_duplicates(subset=key_cols + ["_svc"])
    obs = obs[obs["zone_id"].notna()]
    obs["window_start"] = obs["observed_at"].dt.floor("h")
    means = {}
    for (z, w), g in obs.groupby(["zone_id", "window_start"]):
        means[(int(z), w)] = _reduce(g)
    fc = pd.read_parquet(f"{folder}/point_forecasts.parquet")
    fc["lead"] = ((fc["target_start"] - fc["issued_at"]).dt.total_seconds() // 3600).astype("int64")
    fc = fc[fc["lead"] >= 0]
    order = []
    for m in MEASURES + ["extra_conditions"]:
        fc[f"_n_{m}"] = fc[m].isna()
        order += [f"_n_{m}", m]
    fc = fc.sort_values(["issued_at", *order], ascending=[False] + [True] * len(order), na_position="last",
                        kind="mergesort")
    fc = fc.drop_duplicates(["service", "location", "target_start", "target_finish", "lead"], keep="first")
    fc = fc[fc["target_finish"] - fc["target_start"] == pd.Timedelta(hours=1)]
    fc["zone_id"] = [first_zone(zl, lon, lat) for lon, lat in zip(fc["lon"], fc["lat"])]
    fc = fc[fc["zone_id"].notna()]
    pairs = {}
    for (s, z, t, lead), g in fc.groupby(["service", "zone_id", "target_start", "lead"]):
        if (int(z), t) in means:
            pairs[(s, int(z), t.to_pydatetime().replace(tzinfo=None), int(lead))] = (_reduce(g), means[(int(z), t)])
    return pairs


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, str) or isinstance(b, str):
        return a == b
    return abs(a - b) <= 1e-6 * max(1.0, abs(b))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pairs_match_brute_force(spark, data_root, folder):
    path = str(data_root / folder)
    def read(t):
        return spark.read.parquet(f"{path}/{t}.parquet")
    got = {(r.service, r.zone_id, r.target_start, r.forecast_before_hr): r
           for r in A.forecast_observation_pairs(read("point_forecasts"), read("station_obs"),
                                                 read("forecast_zones")).collect()}
    want = brute_pairs(path)
    assert set(got) == set(want)
    for k, (f, o) in want.items():
        for m in MEASURES:
            assert _close(got[k][f"f_{m}"], f[m]), (k, m)
            assert _close(got[k][f"o_{m}"], o[m]), (k, m)


def test_circular_mean_cases(spark):
    df = spark.createDataFrame([(1, 350.0), (1, 10.0), (2, 90.0), (2, 270.0), (3, None)], "g int, d double")
    r = {x.g: x.m for x in df.groupBy("g").agg(
        circular_mean(F.avg(F.sin(F.radians("d"))), F.avg(F.cos(F.radians("d")))).alias("m")).collect()}
    assert abs(r[1]) < 1e-9 and r[2] is None and r[3] is None


def test_observation_at_finish_belongs_to_next_window(spark):
    t0 = dt.datetime(2026, 1, 1, 0, 0)
    obs = spark.createDataFrame([(1, 7, t0 + dt.timedelta(hours=1), 1.0)], "zone_id bigint, station_id bigint, observed_at timestamp, temp_c double")
    win = spark.createDataFrame([(1, t0, t0 + dt.timedelta(hours=1)), (1, t0 + dt.timedelta(hours=1), t0 + dt.timedelta(hours=2)),
                                 (1, t0, t0 + dt.timedelta(days=1))], "zone_id bigint, target_start timestamp, target_finish timestamp")
    got = sorted((r.target_start, r.target_finish) for r in A.match_windows(obs, win).collect())
    assert got == [(t0, t0 + dt.timedelta(days=1)), (t0 + dt.timedelta(hours=1), t0 + dt.timedelta(hours=2))]


def test_metric_properties(spark):
    rows = [("a", 350.0, 10.0, 1.0, 1.0, "x", "x"), ("a", 10.0, 350.0, 2.0, 2.0, "x", "y")]
    df = spark.createDataFrame(rows, "service string, f double, o double, ft double, ot double, fs string, os string")
    r = df.groupBy("service").agg(angular_error(F.col("f"), F.col("o")).alias("ang"),
                                  mean_absolute_error(F.col("ft"), F.col("ot")).alias("mae"),
                                  match_share(F.col("fs"), F.col("os")).alias("share")).collect()[0]
    assert r.ang == 20.0 and r.mae == 0.0 and r.share == 0.5
    rot = df.select("service", ((F.col("f") + 123) % 360).alias("f"), ((F.col("o") + 123) % 360).alias("o"))
    assert abs(rot.groupBy("service").agg(angular_error(F.col("f"), F.col("o")).alias("a")).collect()[0].a - 20.0) < 1e-9


def test_perfect_forecast_scores_zero(spark, data_root):
    path = str(data_root / "sf0.01")
    def read(t):
        return spark.read.parquet(f"{path}/{t}.parquet")
    idx = ZoneIndex(read("forecast_zones"))
    pairs = A.forecast_observation_pairs(read("point_forecasts"), read("station_obs"), read("forecast_zones"), idx)
    perfect = pairs.select("service", "zone_id", "target_start", "forecast_before_hr",
                           *[F.col(f"o_{m}").alias(f"f_{m}") for m in MEASURES], *[f"o_{m}" for m in MEASURES])
    for r in service_scores(perfect).collect():
        for c in ["temp_mae", "wind_speed_mae", "precipitation_mae", "uv_mae", "wind_dir_mae", "precipitation_brier"]:
            assert r[c] in (None, 0.0)
        assert r.main_desc_match in (None, 1.0)
