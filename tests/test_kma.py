"""KMA documents and the wide pivot: casts before the maximum, text maximum for rainfall, strictness."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from forecheck.operators.kma import kma_wide, standardize

LONG = "category string, fcstValue string, nx bigint, ny bigint, baseTimestamp timestamp, fcstTimestamp timestamp"
B, T = dt.datetime(2021, 7, 25, 5, 30), dt.datetime(2021, 7, 25, 6, 0)


def _item(cat, val, base="1430", fdate="20210725", ftime="1500"):
    return {"baseDate": "20210725", "baseTime": base, "fcstDate": fdate, "fcstTime": ftime,
            "category": cat, "fcstValue": val, "nx": 60, "ny": 127}


def _doc(items):
    # Made-up KMA response envelope for the test.
    return json.dumps({"response": {"body": {"items": {"item": items}}}})


def test_strict_and_lenient_casts(spark):
    rows = [("WSD", "1.5", 1, 1, B, T), ("T1H", "3", 1, 1, B, T)]
    df = spark.createDataFrame(rows, LONG)
    with pytest.raises(Exception, match="is not a bigint"):
        kma_wide(df).collect()
    r = kma_wide(df, strict=False).collect()[0]
    assert r.wind_speed_ms is None and r.temp_c == 3


def test_unknown_categories_give_a_row_of_nulls_and_case_matters(spark):
    rows = [("SNO", "1", 1, 1, B, T), ("t1h", "5", 1, 1, B, T), ("POP", "20", 1, 1, B, T)]
    r = kma_wide(spark.createDataFrame(rows, LONG)).collect()
    assert len(r) == 1 and all(r[0][c] is None for c in r[0].asDict() if c not in ("baseTimestamp", "fcstTimestamp", "nx", "ny"))


def test_numeric_maximum_and_insensitivity_to_repeats(spark):
    rows = [("T1H", "9", 1, 1, B, T), ("T1H", "10", 1, 1, B, T), ("T1H", None, 1, 1, B, T),
            ("UUU", "-1.5", 1, 1, B, T), ("UUU", "-10.5", 1, 1, B, T)]
    df = spark.createDataFrame(rows, LONG)
    once = kma_wide(df).collect()
    twice = kma_wide(df.union(df).orderBy(F.rand(3))).collect()
    assert once == twice
    assert once[0].temp_c == 10 and once[0].ew_wind_ms == -1.5


def test_standardize_rainfall_and_conditions(spark):
    rows = [("RN1", t, 1, 1, B + dt.timedelta(hours=i), T) for i, t in
            enumerate(["강수없음", "1mm 미만", "2.3mm", "30.0~50.0mm", "50.0mm 이상", "none"])]
    rows += [("PTY", "0", 1, 1, B, T), ("SKY", "3", 1, 1, B, T), ("PTY", "1", 1, 1, B + dt.timedelta(hours=1), T)]
    codes = spark.createDataFrame([("kma", "PTY", "0", None, None), ("kma", "PTY", "1", "Rain", "rain"),
                                   ("kma", "SKY", "3", "Clouds", "mostly cloudy"),
                                   ("kma", "SKY", "3", "Clouds", "mostly cloudy")],
                                  "provider string, field string, code string, main_desc string, sub_desc string")
    targets = spark.createDataFrame([(2, "kma_forecast", 1, 1, 30.0, 120.0), (1, "kma_forecast", 1, 1, 31.0, 121.0)],
                                    "target_id bigint, feed string, grid_x bigint, grid_y bigint, lat double, lon double")
    out = {r.issued_at: r for r in standardize(kma_wide(spark.createDataFrame(rows, LONG)), targets, codes).collect()}
    assert [out[B + dt.timedelta(hours=i)].precipitation_mm for i in range(6)] == [0.0, 1.0, 2.3, 40.0, 50.0, None]
    assert (out[B].main_desc, out[B].sub_desc) == ("Clouds", "mostly cloudy")
    assert out[B + dt.timedelta(hours=1)].main_desc == "Rain"
    assert (out[B].lat, out[B].lon, out[B].location) == (31.0, 121.0, "1,1")
    assert out[B].target_finish == T + dt.timedelta(hours=1)


def test_null_grid_keys_keep_their_text(spark):
    rows = [("RN1", "2.3mm", None, None, B, T), ("T1H", "4", None, None, B, T), ("RN1", "1.0mm", 1, None, B, T)]
    got = {r.nx: (r.temp_c, r.precipitation_mm) for r in kma_wide(spark.createDataFrame(rows, LONG)).collect()}
    assert got == {None: (4, "2.3mm"), 1: (None, "1.0mm")}


def test_wide_matches_plain_python(spark, data_root):
    """Every key's maxima, numbers compared as numbers and rainfall as text."""
    from forecheck.operators.kma import CATEGORIES, WIDE_KEYS
    long = spark.read.parquet(str(data_root / "sf0.001" / "kma_fc_long.parquet"))
    kinds = {c: (name, {"bigint": int, "double": float, "string": str}[t]) for c, name, t in CATEGORIES}
    want = {}
    for r in long.collect():
        row = want.setdefault(tuple(r[k] for k in WIDE_KEYS), {})
        if r.category in kinds and r.fcstValue is not None:
            name, kind = kinds[r.category]
            row[name] = max(row.get(name, kind(r.fcstValue)), kind(r.fcstValue))
    got = {tuple(r[k] for k in WIDE_KEYS): {n: r[n] for _, n, _ in CATEGORIES if r[n] is not None}
           for r in kma_wide(long).collect()}
    assert got == want
    assert kma_wide(long)._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1
