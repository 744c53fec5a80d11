"""Jobs that start from landed documents. The documents and values built here are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from forecheck.operators.comparison import status_board
from forecheck.operators.kma import grid_errors
from forecheck.tables import read_table

from tests.conftest import rows_of

T0 = dt.datetime(2026, 1, 5, 12)
HOUR = dt.timedelta(hours=1)


def test_grid_errors_take_the_greatest_number(spark):
    fc = [("T1H", v, 1, 2, T0 - lead * HOUR, T0) for v, lead in (("9", 1), ("10", 1), ("-999", 1), ("text", 1), ("7", 3), ("1", -1))]
    fc += [("t1h", "50", 1, 2, T0 - HOUR, T0), ("T1H", "50", None, 2, T0 - HOUR, T0)]
    obs = [("T1H", "8.5", 1, 2, T0), ("T1H", "8.5", 1, 2, T0), ("T1H", None, 1, 2, T0), ("SKY", "1", 1, 2, T0)]
    got = grid_errors(
        spark.createDataFrame(fc, "category string, fcstValue string, nx bigint, ny bigint, baseTimestamp timestamp, fcstTimestamp timestamp"),
        spark.createDataFrame(obs, "category string, obsrValue string, nx bigint, ny bigint, observed_at timestamp"))
    assert rows_of(got) == [("T1H", 1, 1, 1.5, 1.5), ("T1H", 3, 1, 1.5, -1.5)]


def test_status_board_compares_two_weeks(spark):
    days = [("a", 0, 3.0), ("a", 6, 1.0), ("a", 7, 5.0), ("a", 14, 90.0), ("b", 13, 2.0), ("b", 1, None)]
    pairs = spark.createDataFrame([(s, T0 - 24 * d * HOUR, f, 0.0) for s, d, f in days],
                                  "service string, target_start timestamp, f_temp_c double, o_temp_c double")
    forecasts = spark.createDataFrame([("a", T0), ("a", T0 + HOUR), ("A", T0 + 9 * HOUR)], "service string, issued_at timestamp")
    services = spark.createDataFrame([(1, "a", False), (2, "b", False), (3, "closed", True)],
                                     "service_id bigint, name string, is_closed boolean")
    got = {r.name: tuple(r)[4:] for r in status_board(pairs, forecasts, services).collect()}
    assert got == {"a": (2, 2.0, 1, 5.0), "b": (0, None, 1, 2.0), "closed": (0, None, 0, None)}
    latest = status_board(pairs, forecasts, services).where("name = 'a'").select(F.col("last_issued_at") == F.lit(T0 + HOUR))
    assert latest.first()[0]


def _onecall(at, temp, ahead):
    hour = {"dt": int((at + HOUR).replace(tzinfo=dt.timezone.utc).timestamp()), "temp": ahead, "wind_speed": 2.0, "pop": 0.5}
    now = {"dt": hour["dt"] - 3600, "temp": temp, "wind_speed": 3.0}
    return json.dumps({"lat": 0.5, "lon": 0.5, "timezone": "UTC", "timezone_offset": 0, "current": now, "hourly": [hour], "daily": []})
