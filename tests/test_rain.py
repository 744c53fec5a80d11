"""Calibrated rain probabilities and rain events against brute force; forecasts and weather are made up."""

import datetime as dt
import json
import random
from collections import defaultdict
from statistics import mean

import numpy as np
import pytest

from forecheck.operators import rain
from forecheck.operators.zones import ZoneIndex

START = dt.datetime(2026, 1, 1)
SPLIT = START + dt.timedelta(days=5)
PAIRS = "service string, target_start timestamp, f_precipitation_prob double, o_precipitation_mm double"


def best_non_decreasing(events):
    """Least-squares non-decreasing fit by its closed form: the greatest, over earlier starts, of the least mean."""
    keys = sorted(events)
    return {p: max(min(mean(e for k in keys[a:b + 1] for e in events[k]) for b in range(i, len(keys))) for a in range(i + 1))
            for i, p in enumerate(keys)}


def test_calibration_is_the_best_non_decreasing_curve(spark):
    rng, rows = random.Random(2), []
    for service, given in (("a", [0.0, 0.1, 0.3, 0.35, 0.6, 0.9]), (None, [0.2, 0.5, 0.8])):
        for n in range(300):
            p, early = rng.choice(given), n % 3 > 0
            if not early and rng.random() < 0.5:
                p = rng.choice([0.0, 0.05, 0.25, 0.7, 1.0])
            at = START + dt.timedelta(hours=rng.randrange(100) if early else 120 + rng.randrange(50))
            rows.append((service, at, p, 0.1 if rng.random() < p * p + 0.1 else 0.0))
    rows += [("late", SPLIT, 0.4, 1.0), ("early", START, 0.4, 1.0), ("a", START, None, 1.0), ("a", START, 0.9, None)]
    curves = rain.calibration_curves(spark.createDataFrame(rows, PAIRS), SPLIT).collect()
    scores = {r.service: r for r in rain.calibration_scores(spark.createDataFrame(
        curves, "service string, probability double, n_train bigint, wet_train bigint, n_test bigint, wet_test bigint, calibrated double")).collect()}
    assert set(scores) == {"a", None, "late"} and scores["late"].brier_raw == scores["late"].brier_calibrated == pytest.approx(0.36)
    for service in ("a", None):
        own = [r for r in rows if r[0] == service and None not in r[2:]]
        events = defaultdict(list)
        for _, at, p, mm in own:
            if at < SPLIT:
                events[p].append(float(mm >= 0.1))
        curve = best_non_decreasing(events)
        test = [(p, mm >= 0.1) for _, at, p, mm in own if at >= SPLIT]
        calibrated = np.interp([p for p, _ in test], sorted(curve), [curve[p] for p in sorted(curve)])
        got = scores[service]
        assert (got.n_train, got.n_test) == (len(own) - len(test), len(test))
        assert got.brier_raw == pytest.approx(mean((p - e) ** 2 for p, e in test))
        assert got.brier_calibrated == pytest.approx(mean((c - e) ** 2 for c, (_, e) in zip(calibrated, test)))


def runs(hours):
    """Unbroken runs of a set of hours as {first hour: length}."""
    found = {}
    for h in sorted(hours):
        if h - 1 not in hours:
            found[h] = next(n for n in range(1, 1000) if h + n not in hours)
    return found


def test_events_match_brute_force(spark):
    rng = random.Random(3)
    hours = [(service, place, START, lead, rng.choice([0.0, 0.09, 0.1, 2.0]), rng.choice([0.0, 0.1]))
             for service in ("a", "b", None) for place in ("x", "y", None) for lead in range(60) if rng.random() < 0.9]
    got = rain.event_outcomes(spark.createDataFrame(
        hours, "service string, location string, issued_at timestamp, lead bigint, forecast double, observed double"))
    issues, want = defaultdict(lambda: (set(), set())), []
    for service, place, _, lead, f, o in hours:
        for kind, mm in enumerate((f, o)):
            if mm >= 0.1:
                issues[service, place][kind].add(lead)
    for (service, _), wet in issues.items():
        forecast, observed = map(runs, wet)
        for _, o, f in sorted((abs(f - o), o, f) for o in observed for f in forecast if abs(f - o) <= 3):
            if o in observed and f in forecast:
                want.append((service, o, "hit", f - o, forecast.pop(f) - observed.pop(o)))
        want += [(service, o, "miss", None, None) for o in observed] + [(service, f, "false", None, None) for f in forecast]
    assert {w[2] for w in want} == {"hit", "miss", "false"}
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_only_hours_with_both_values_are_covered(spark):
    square = json.dumps({"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]]})
    zones = spark.createDataFrame([(1, square)], "id bigint, geography_bq string")
    at = lambda hour: START + dt.timedelta(hours=hour)
    # Rain is forecast for hours 1 to 4 and falls in hours 2 and 3; hour 5 has no observation.
    fc = [("a", "x", 0.5, 0.5, START, at(h), at(h + 1), mm) for h, mm in [(0, 0.0), (1, 1.0), (1, 0.0), (2, 1.0), (3, 1.0), (4, 1.0), (5, 1.0), (6, None)]]
    fc += [("a", "x", 0.5, 0.5, START, at(7), at(9), 5.0), ("a", "x", 0.5, 0.5, at(3), at(2), at(3), 5.0), ("a", "far", 9.0, 9.0, START, at(1), at(2), 5.0)]
    fc = spark.createDataFrame(fc, "service string, location string, lat double, lon double, issued_at timestamp, "
                                   "target_start timestamp, target_finish timestamp, precipitation_mm double")
    obs = spark.createDataFrame([(h, 0.5 if h in (2, 3) else 0.0) for h in (0, 1, 2, 3, 4, 6, 7, 8)], "h int, precipitation_mm double").selectExpr(
        "struct(1L AS id, '{\"type\": \"Point\", \"coordinates\": [0.5, 0.5]}' AS geography) AS station",
        "timestamp'2026-01-01 00:10:00' + make_interval(0, 0, 0, 0, h) AS observed_at", "precipitation_mm", "0D AS temp_c",
        "0D AS wind_speed_ms", "0D AS wind_dir_deg", "0D AS precipitation_prob", "0D AS uv_index", "'' AS main_desc", "'' AS sub_desc")
    (row,) = rain.event_timing(fc, obs, ZoneIndex(zones)).collect()
    assert tuple(row) == ("a", 2, 1, 0, 0, -1.0, 2.0)
