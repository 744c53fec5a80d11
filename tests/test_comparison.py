"""Services compared and blended on shared cases; the numbers are made up for the test."""

import datetime as dt

import pytest

from forecheck.operators.comparison import blend_weights, head_to_head

SCHEMA = "service string, zone_id bigint, target_start timestamp, forecast_before_hr bigint, f_temp_c double, o_temp_c double"


def _pairs(spark, rows):
    t0 = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(s, 1, t0 + dt.timedelta(hours=h), 3, f, o) for s, h, f, o in rows], SCHEMA)


def test_only_shared_cases_count(spark):
    rows = [("a", 0, 10.0, 11.0), ("b", 0, 13.0, 11.0), ("a", 1, 5.0, 5.0), ("b", 1, 5.0, 5.0), ("a", 2, 99.0, 0.0),
            ("b", 3, None, 0.0), ("a", 3, 1.0, 0.0)]
    got = [tuple(r) for r in head_to_head(_pairs(spark, rows)).collect()]
    assert got == [("a", "b", 3, 2, 0.5, 1.0, 1, 0)]


def test_blend_recovers_known_weights(spark):
    first, second = [1.0, 4.0, -2.0, 7.0, 3.5], [2.0, -1.0, 5.0, 0.5, 9.0]
    rows = [(s, h, f, 0.3 * a + 0.7 * b) for h, (a, b) in enumerate(zip(first, second)) for s, f in (("a", a), ("b", b))]
    got = {r.service: r.weight for r in blend_weights(_pairs(spark, rows)).collect()}
    assert got == pytest.approx({"a": 0.3, "b": 0.7})


def test_each_set_of_services_has_its_blend(spark):
    first, second = [1.0, 4.0, -2.0, 7.0], [2.0, -1.0, 5.0, 0.5]
    rows = [(s, h + at, f, w * a + (1 - w) * b) for at, other, w in ((0, "b", 0.3), (10, "c", 0.6))
            for h, (a, b) in enumerate(zip(first, second)) for s, f in (("a", a), (other, b))]
    got = {(*r.services, r.service): (round(r.weight, 6), r.n_cases) for r in blend_weights(_pairs(spark, rows)).collect()}
    assert got == {("a", "b", "a"): (0.3, 4), ("a", "b", "b"): (0.7, 4), ("a", "c", "a"): (0.6, 4), ("a", "c", "c"): (0.4, 4)}


def test_no_blend_without_shared_hours(spark):
    assert blend_weights(_pairs(spark, [("a", 0, 1.0, 1.0), ("b", 1, 1.0, 1.0)])).count() == 0
