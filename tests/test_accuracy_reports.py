"""Intervals, recent records and error calendars against plain Python; forecasts and weather are made up."""

import datetime as dt
import random
from collections import defaultdict
from statistics import mean

import numpy as np
import pytest

from forecheck.operators.align import PAIR_MEASURES
from forecheck.operators.comparison import best_recent, difference_intervals
from forecheck.operators.quality import daily_error_summaries, error_calendar

PAIRS = "service string, zone_id bigint, target_start timestamp, forecast_before_hr bigint, f_temp_c double, o_temp_c double"
START = dt.datetime(2025, 12, 25)


def made_up_pairs(days, services=("a", "b", "c"), seed=1, hours=(3, 15)):
    rng, rows = random.Random(seed), []
    for day in range(days):
        bad_day = rng.uniform(0, 3)
        for hour in hours:
            for zone in (1, 2):
                rows += [(s, zone, START + dt.timedelta(days=day, hours=hour), rng.choice([1, 2]), round(rng.gauss(0, 1 + k + bad_day), 3), 0.0)
                         for k, s in enumerate(services) if rng.random() < 0.9]
    return rows


def test_intervals_match_resampled_days(spark):
    rows = made_up_pairs(20, ("a", "b"))
    got = difference_intervals(spark.createDataFrame([*rows, ("a", 1, START, 9, None, 0.0)], PAIRS)).collect()
    cases = defaultdict(dict)
    for s, zone, at, lead, f, o in rows:
        cases[zone, at, lead][s] = abs(f - o)
    days = defaultdict(list)
    for (_, at, _), errors in cases.items():
        if len(errors) == 2:
            days[at.date()].append(errors["a"] - errors["b"])
    sums = np.array([(len(d), sum(d)) for d in days.values()])
    draws = np.random.default_rng(3).integers(0, len(sums), (200_000, len(sums)))
    means = sums[draws, 1].sum(1) / sums[draws, 0].sum(1)
    (row,) = got
    assert (row.service_a, row.service_b, row.n_cases, row.n_days) == ("a", "b", int(sums[:, 0].sum()), len(sums))
    assert row.mae_diff == pytest.approx(sums[:, 1].sum() / sums[:, 0].sum(), abs=1e-6)
    assert np.quantile(means, 0.01) < row.low < np.quantile(means, 0.04)
    assert np.quantile(means, 0.96) < row.high < np.quantile(means, 0.99)
    assert row.p_a_better == pytest.approx((means < 0).mean(), abs=0.05)


def test_intervals_cover_the_true_difference(spark):
    """Forty worlds with a true difference of zero: about 95 in 100 intervals hold it."""
    rng, rows = random.Random(8), []
    for world in range(40):
        for day in range(25):
            for hour in range(3):
                rows += [(f"{world:02d}{s}", world, START + dt.timedelta(days=day, hours=hour), 1, rng.gauss(0, 2), 0.0) for s in "ab"]
    got = difference_intervals(spark.createDataFrame(rows, PAIRS), 1000).collect()
    assert len(got) == 40 and sum(r.low <= 0 <= r.high for r in got) >= 34


def test_the_lately_best_service_is_chosen(spark):
    rows = made_up_pairs(16, seed=4)
    forecasts = [(s, z, at, lead, f) for s, z, at, lead, f, _ in rows] + [("a", 1, START + dt.timedelta(days=17), 1, 5.0)]
    schema = "service string, zone_id bigint, target_start timestamp, forecast_before_hr bigint, temp_c double"
    table = spark.createDataFrame(forecasts, schema)
    table = table.selectExpr("*", *[f"CAST(NULL AS STRING) AS {m}" for m in PAIR_MEASURES if m != "temp_c"])
    got = {(r.zone_id, r.target_start, r.forecast_before_hr): (r.record_mae, r.service, r.temp_c)
           for r in best_recent(spark.createDataFrame(rows, PAIRS), table).collect()}
    want = {}
    for s, zone, at, lead, f in forecasts:
        errors = [abs(x[4]) for x in rows if (x[0], x[1], x[3]) == (s, zone, lead) and 2 <= (at.date() - x[2].date()).days <= 8]
        if errors:
            key = zone, at, lead
            want[key] = min(want.get(key, (99.0, "", 0.0)), (round(mean(errors), 6), s, f))
    assert want and got == {k: (pytest.approx(v[0], abs=2e-6), *v[1:]) for k, v in want.items()}


def test_calendar_comes_from_daily_summaries(spark, tmp_path):
    rows = made_up_pairs(40, hours=range(24))
    daily_error_summaries(spark.createDataFrame([*rows, ("a", 1, START, 9, None, 0.0)], PAIRS)).write.parquet(str(tmp_path / "d"))
    stored = spark.read.parquet(str(tmp_path / "d"))
    assert stored.count() == 40 * 3
    errors = defaultdict(list)
    for s, _, at, _, f, o in rows:
        day = at.date()
        for kind, start in (("day", day), ("week", day - dt.timedelta(day.weekday())), ("month", day.replace(day=1))):
            errors[kind, start, s].append(abs(f - o))
    got = {(r.period_type, r.period_start.date(), r.service): r for r in error_calendar(stored).collect()}
    assert got.keys() == errors.keys()
    for key, own in errors.items():
        row, own = got[key], np.sort(own)
        assert row.n_pairs == len(own) and row.mae == pytest.approx(own.mean()) and row.rmse == pytest.approx((own ** 2).mean() ** 0.5)
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            first, last = np.searchsorted(own, value) + 1, np.searchsorted(own, value, "right")
            room = max(1, 0.03 * len(own))
            assert last >= first and first <= q * len(own) + room and last >= q * len(own) - room
