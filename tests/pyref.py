"""Plain-Python restatements of the rules, used as brute-force references in tests."""

from __future__ import annotations

import datetime as dt
import json
import re


def on_segment(px, py, x1, y1, x2, y2) -> bool:
    cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
    return (abs(cross) <= 1e-12 and min(x1, x2) <= px <= max(x1, x2)
            and min(y1, y2) <= py <= max(y1, y2))


def ring_state(px, py, ring) -> str:
    """'edge', 'in' or 'out' for a point and a ring of [x, y] vertices."""
    n = len(ring)
    inside = False
    for i in range(n):
        x1, y1 = ring[i][0], ring[i][1]
        x2, y2 = ring[(i + 1) % n][0], ring[(i + 1) % n][1]
        if on_segment(px, py, x1, y1, x2, y2):
            return "edge"
        if (y1 > py) != (y2 > py) and px < (x2 - x1) * (py - y1) / (y2 - y1) + x1:
            inside = not inside
    return "in" if inside else "out"


def zone_contains(geojson: str, px: float, py: float) -> bool:
    g = json.loads(geojson)
    parts = [g["coordinates"]] if g["type"] == "Polygon" else g["coordinates"]
    for rings in parts:
        if not rings or ring_state(px, py, rings[0]) == "out":
            continue
        if any(ring_state(px, py, h) == "in" for h in rings[1:]):
            continue
        return True
    return False


def first_zone(zones, px, py):
    hits = [zid for zid, g in zones if zone_contains(g, px, py)]
    return min(hits) if hits else None


def _kst_ok(d, t) -> bool:
    if not isinstance(d, str) or not isinstance(t, str):
        return False
    if not re.fullmatch(r"[0-9]{8}", d) or not re.fullmatch(r"[0-9]{4}", t):
        return False
    try:
        dt.datetime.strptime(d + t, "%Y%m%d%H%M")
    except ValueError:
        return False
    return True


def _dig(v, *keys):
    for k in keys:
        if not isinstance(v, dict) or k not in v:
            return None
        v = v[k]
    return v


def is_valid(feed: str, body: str) -> bool:
    """The body rules of each feed."""
    try:
        v = json.loads(body)
    except ValueError:
        return False
    if not isinstance(v, dict):
        return False
    if feed in ("kma_forecast", "kma_observation"):
        items = _dig(v, "response", "body", "items", "item")
        if not isinstance(items, list):
            return False
        pairs = [("baseDate", "baseTime")] + ([("fcstDate", "fcstTime")] if feed == "kma_forecast" else [])
        return all(isinstance(i, dict) and all(_kst_ok(i.get(d), i.get(t)) for d, t in pairs) for i in items)
    if feed == "nws_forecast":
        return v.get("properties") is not None and "geometry" in v
    if feed == "owm_onecall":
        cur, hourly = v.get("current"), v.get("hourly")
        if not isinstance(cur, dict) or not isinstance(hourly, list):
            return False
        for x in [cur, *hourly]:
            for k in ("rain", "snow"):
                if isinstance(x, dict) and k in x and not isinstance(x[k], dict):
                    return False
        return True
    if feed == "metno_forecast":
        return isinstance(_dig(v, "properties", "timeseries"), list)
    return True


PENDING = [
    ("kma_forecast", r"[^/]+/kma/ultrashort/[^/]+"), ("kma_observation", r"[^/]+/kma/current/[^/]+"),
    ("nws_forecast", r"[^/]+/nws/hourly/[^/]+"), ("metno_forecast", r"[^/]+/metno/hourly/[^/]+"),
    ("owm_onecall", r"owm-[^/]*/[^/]+"),
]


def pending_feed(path: str):
    for feed, pat in PENDING:
        if re.fullmatch(pat, path):
            return feed
    return None


_T = r"(\d{4}-\d{2}-\d{2}_\d{2}-\d{2})"
_D = r"(-?\d+(?:\.\d+)?)"
LAYOUTS = [
    ("kma_forecast", rf"kma_usfc_(-?\d+)_(-?\d+)_{_T}_KST\.json", "%Y-%m-%d_%H-%M", 9),
    ("kma_observation", rf"kma_obs_{_T}_KST\.json", "%Y-%m-%d_%H-%M", 9),
    ("nws_forecast", rf"nws_hr_fc_(-?\d+)_(-?\d+)_{_T}\.json", "%Y-%m-%d_%H-%M", 0),
    ("metno_forecast", rf"metno_hr_fc_{_D}_{_D}_{_T}\.json", "%Y-%m-%d_%H-%M", 0),
    ("owm_onecall", rf"(\d{{2}}-\d{{2}}-\d{{4}}_\d{{2}}-\d{{2}}-\d{{2}})_{_D}_{_D}\.json", "%m-%d-%Y_%H-%M-%S", 0),
]


def catalog_row(path: str):
    """(feed, folder, grid_x, grid_y, lat, lon, fetched_at) of a file name."""
    parts = path.split("/")
    name, parent = parts[-1], parts[-2] if len(parts) > 1 else ""
    folder = parent if parent in ("done", "invalid") else "pending"
    for feed, pat, fmt, offset in LAYOUTS:
        m = re.fullmatch(pat, name)
        if not m:
            continue
        g = m.groups()
        stamp = g[0] if feed == "owm_onecall" else g[-1]
        try:
            t = dt.datetime.strptime(stamp, fmt) - dt.timedelta(hours=offset)
        except ValueError:
            break
        gx = gy = lat = lon = None
        if feed in ("kma_forecast", "nws_forecast"):
            gx, gy = int(g[0]), int(g[1])
        elif feed == "metno_forecast":
            lat, lon = g[0], g[1]
        elif feed == "owm_onecall":
            lat, lon = g[1], g[2]
        return feed, folder, gx, gy, lat, lon, t
    return "unknown", folder, None, None, None, None, None
