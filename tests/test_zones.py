"""Zone dimension tidying, station activity, outliers and window matching against brute force."""

from __future__ import annotations

import json
import statistics

import pandas as pd

from forecheck.operators import zones as Z
from forecheck.operators.verification import station_outliers, zone_station_activity
from forecheck.plans import verification_jobs
from tests.pyref import first_zone

CITIES = "array<struct<level1:string,level2:string,level3:string,extra_levels:string>>"


def test_zone_dimension_tidies_cities(spark):
    rows = [(1, "Asia", "X", [(" Seoul ", "Gangnam　", None, None), ("Seoul", "Gangnam", None, None),
                              ("Busan", " ", "x", '{"a": 1}'), (None, "b", None, None)], "{}"),
            (2, "Asia", "X", [], "{}"), (3, "Asia", "X", None, "{}")]
    z = spark.createDataFrame(rows, f"id bigint, continent string, country string, cities {CITIES}, geography_bq string")
    flat = Z.flatten_zone_dimension(Z.zone_dimension(z)).orderBy("zone_id", "city_pos").collect()
    one = [(r.city_pos, r.level1, r.level2, r.level3, r.extra_levels) for r in flat if r.zone_id == 1]
    assert one == [(0, None, "b", None, None), (1, "Busan", None, "x", '{"a": 1}'), (2, "Seoul", "Gangnam", None, None)]
    for zid in (2, 3):
        r = [x for x in flat if x.zone_id == zid]
        assert len(r) == 1 and r[0].city_pos is None and r[0].level1 is None


def _zoned_obs(folder):
    zones = pd.read_parquet(f"{folder}/forecast_zones.parquet")
    zl = list(zip(zones["id"], zones["geography_bq"]))
    obs = pd.read_parquet(f"{folder}/station_obs.parquet")
    obs["station_id"] = obs["station"].map(lambda s: s["id"])
    obs["geo"] = obs["station"].map(lambda s: s["geography"])
    obs["_svc"] = obs["obs_service"].map(lambda s: None if s is None else json.dumps(s, default=str, sort_keys=True))
    obs = obs.drop(columns=["station", "obs_service"]).drop_duplicates()
    obs["zone_id"] = obs["geo"].map(lambda g: first_zone(zl, *json.loads(g)["coordinates"][:2]))
    return obs


def test_station_activity_and_outliers(spark, data_root):
    folder = str(data_root / "odd")
    obs = _zoned_obs(folder)
    def read(t):
        return spark.read.parquet(f"{folder}/{t}.parquet")
    idx = Z.ZoneIndex(read("forecast_zones"))
    zoned = obs[obs.zone_id.notna()].copy()
    zoned["day"] = zoned.observed_at.dt.floor("D")
    want = {(int(z), d.to_pydatetime().replace(tzinfo=None)): (g.station_id.nunique(), len(g), int(g.temp_c.notna().sum()))
            for (z, d), g in zoned.groupby(["zone_id", "day"])}
    got = {(r.zone_id, r.day_start): (r.n_stations, r.n_obs, r.n_temp)
           for r in zone_station_activity(read("station_obs"), idx).collect()}
    assert got == want
    t = obs[obs.temp_c.notna()].copy()
    t["hour"] = t.observed_at.dt.floor("h")
    expected = []
    groups = {k: list(g.temp_c) for k, g in t[t.zone_id.notna()].groupby(["zone_id", "hour"])}
    for _, r in t.iterrows():
        zone = None if pd.isna(r.zone_id) else int(r.zone_id)
        vals = groups.get((r.zone_id, r.hour), []) if zone is not None else []
        med = statistics.median(vals) if vals else None
        if r.temp_c < -80 or r.temp_c > 60:
            expected.append((r.station_id, r.temp_c, zone, med if zone is not None else None, "implausible"))
        elif zone is not None and len(vals) >= 3 and abs(r.temp_c - med) > 10:
            expected.append((r.station_id, r.temp_c, zone, med, "neighbour"))
    got = [(r.station_id, r.temp_c, r.zone_id, r.zone_median, r.reason)
           for r in station_outliers(read("station_obs"), idx).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_observation_window_match_counts(spark, data_root):
    folder = str(data_root / "sf0.01")
    got = verification_jobs.observation_window_match(spark, folder).toPandas()
    obs = _zoned_obs(folder)
    zoned = obs[obs.zone_id.notna()]
    fc = pd.read_parquet(f"{folder}/point_forecasts.parquet")
    zones = pd.read_parquet(f"{folder}/forecast_zones.parquet")
    zl = list(zip(zones["id"], zones["geography_bq"]))
    loc = fc[["service", "location", "lat", "lon"]].drop_duplicates()
    loc["zone_id"] = [first_zone(zl, lo, la) for lo, la in zip(loc.lon, loc.lat)]
    win = fc.merge(loc, on=["service", "location", "lat", "lon"])
    win = win[win.zone_id.notna()][["zone_id", "target_start", "target_finish"]].drop_duplicates()
    m = win.merge(zoned, on="zone_id")
    m = m[(m.target_start <= m.observed_at) & (m.observed_at < m.target_finish)]
    assert len(got) == len(m)
    assert sorted(zip(got.zone_id, got.station_id, got.temp_c.fillna(-1e9))) == \
        sorted(zip(m.zone_id.astype(int), m.station_id, m.temp_c.fillna(-1e9)))


def test_stations_without_id_keep_their_observations(spark, data_root):
    from pyspark.sql import functions as F

    from forecheck.operators.align import zone_observation_means
    from forecheck.operators.zones import ZoneIndex
    obs = spark.read.parquet(str(data_root / "sf0.01" / "station_obs.parquet"))
    index = ZoneIndex(spark.read.parquet(str(data_root / "sf0.01" / "forecast_zones.parquet")))
    bare = obs.withColumn("station", F.col("station").withField("id", F.lit(None).cast("bigint")))
    with_id, without = (zone_observation_means(o, index).count() for o in (obs, bare))
    assert without == with_id > 0
