"""NWS and OpenWeather standardisation against plain-Python restatements of the field rules."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pandas as pd
import pytest

from forecheck.plans import standard_jobs as S

COMPASS = ["N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE", "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW"]


def _wind(text):
    m = re.fullmatch(r"(-?\d+(?:\.\d+)?)(?:\s+to\s+(-?\d+(?:\.\d+)?))?\s*(\S+)", (text or "").strip())
    if not m:
        return None
    lo = float(m.group(1))
    v = lo if m.group(2) is None else (lo + float(m.group(2))) / 2
    return {"km/h": v / 3.6, "mph": v * 0.44704, "m/s": v}.get(m.group(3).lower())


def _close(a, b):
    if a is None or b is None or (isinstance(b, float) and math.isnan(b)):
        return a is None and (b is None or (isinstance(b, float) and math.isnan(b)))
    return abs(a - b) <= 1e-9 * max(1.0, abs(b))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nws_rows(spark, data_root, folder):
    path = str(data_root / folder)
    got = S.nws_forecast_standardize(spark, path).collect()
    raw = pd.read_parquet(f"{path}/nws_hourly.parquet")
    codes = pd.read_parquet(f"{path}/condition_codes.parquet")
    lookup = {}
    for _, c in codes[(codes.provider == "nws") & (codes.field == "shortForecast")].iterrows():
        lookup.setdefault(c.code.strip().lower(), c.main_desc)
    want = []
    for _, d in raw.iterrows():
        lon = lat = None
        if d.geometry is not None:
            ring = json.loads(d.geometry)["coordinates"][0]
            pts = list(dict.fromkeys(tuple(p) for p in ring))
            lon, lat = sum(p[0] for p in pts) / len(pts), sum(p[1] for p in pts) / len(pts)
        issued = next((t for t in (d.updateTime, d.updated, d.generatedAt) if t is not None and not pd.isna(t)), None)
        for p in (d.periods if d.periods is not None else []):
            t = None if p["temperature"] is None else float(p["temperature"])
            if t is not None and (p["temperatureUnit"] or "").strip().upper() == "F":
                t = (t - 32) * 5 / 9
            wd = (p["windDirection"] or "").strip().upper()
            short = p["shortForecast"].strip() if p["shortForecast"] is not None else None
            want.append((lat, lon, issued, t, _wind(p["windSpeed"]), COMPASS.index(wd) * 22.5 if wd in COMPASS else None,
                         short, lookup.get(short.lower()) if short is not None else None))
    assert len(got) == len(want)
    def key(r):
        return (str(r[2]), repr(r[3]), repr(r[4]), repr(r[6]))
    g = sorted(((r.lat, r.lon, r.issued_at, r.temp_c, r.wind_speed_ms, r.wind_dir_deg, r.sub_desc, r.main_desc)
                for r in got), key=key)
    w = sorted(((a, b, None if c is None else c.to_pydatetime().astimezone(dt.timezone.utc).replace(tzinfo=None),
                 *rest) for a, b, c, *rest in want), key=key)
    for x, y in zip(g, w):
        assert all(_close(a, b) if isinstance(b, float) or b is None else a == b for a, b in zip(x, y)), (x, y)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_owm_daily_rows(spark, data_root, folder):
    path = str(data_root / folder)
    got = S.owm_daily_standardize(spark, path).collect()
    raw = pd.read_parquet(f"{path}/owm_onecall.parquet")
    want = []
    for _, d in raw.iterrows():
        for e in (d.daily if d.daily is not None else []):
            local = e["dt"] + d.timezone_offset
            start = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=(local // 86400) * 86400 - d.timezone_offset)
            temps = [e["temp"][k] for k in ("morn", "day", "eve", "night")] if e["temp"] is not None else []
            temps = [x for x in temps if x is not None and not math.isnan(x)]
            rain = sum(x for x in (e["rain"], e["snow"]) if x is not None and not math.isnan(x))
            want.append((d.lat, d.lon, start, start + dt.timedelta(days=1),
                         sum(temps) / len(temps) - 273.15 if temps else None, rain))
    g = sorted((r.lat, r.lon, r.target_start, r.target_finish, r.temp_c, r.precipitation_mm) for r in got)
    w = sorted(want, key=lambda r: (r[0], r[1], r[2], r[3], -1e9 if r[4] is None else r[4], r[5]))
    g = sorted(g, key=lambda r: (r[0], r[1], r[2], r[3], -1e9 if r[4] is None else r[4], r[5]))
    assert len(g) == len(w)
    for x, y in zip(g, w):
        assert x[:4] == y[:4] and _close(x[4], y[4]) and _close(x[5], y[5])
