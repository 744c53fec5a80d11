"""The wide KMA table kept by increments against rebuilding it after every load. The documents are made up."""

import datetime as dt
import json
import random

from forecheck.operators.kma import CATEGORIES, WIDE_KEYS
from forecheck.plans import wide_runs
from forecheck.schemas import LANDED

FIRST = dt.datetime(2025, 12, 30, 4)
CASTS = {"bigint": int, "double": float, "string": str}


def document(rng, n):
    items = [{"baseDate": "20251231", "baseTime": f"0{rng.randrange(3)}30", "category": rng.choice(CATEGORIES)[0],
              "fcstDate": rng.choice(["20251231", "20260101"]), "fcstTime": "0900",
              "fcstValue": rng.choice(["1", "2", "3.5", "no number", None]), "nx": rng.randrange(3), "ny": 1}
             for _ in range(n)]
    return items, json.dumps({"response": {"body": {"items": {"item": items}}}})


def measure(items):
    """The wide rows of all items: the greatest value of each category that fits its type."""
    wide = {}
    for i in items:
        key = (i["baseDate"], i["baseTime"], i["fcstDate"], i["nx"])
        row = wide.setdefault(key, dict.fromkeys(wide_runs.MEASURES))
        for category, name, kind in CATEGORIES:
            if i["category"] == category and i["fcstValue"] is not None:
                try:
                    value = CASTS[kind](i["fcstValue"])
                except ValueError:
                    continue
                row[name] = value if row[name] is None else max(row[name], value)
    return wide


def key_of(row):
    base, target = (row[c] + dt.timedelta(hours=9) for c in WIDE_KEYS[:2])
    return base.strftime("%Y%m%d"), base.strftime("%H%M"), target.strftime("%Y%m%d"), row.nx


def utc(spark, df):
    """Rows with times as UTC text turned back into naive times, whatever the machine's time zone."""
    cols = [f"date_format({c}, 'yyyy-MM-dd HH:mm:ss') AS {c}" if t == "timestamp" else c for c, t in df.dtypes]
    rows = df.selectExpr(*cols).toPandas().to_dict("records")
    return [type("Row", (), {"nx": r["nx"], "values": r, "__getitem__": lambda s, c: dt.datetime.fromisoformat(s.values[c])})()
            for r in rows]


def test_runs_equal_rebuilding_after_every_load(spark, tmp_path):
    rng, landed, per_day = random.Random(2), [], {}
    for n in range(24):
        items, body = document(rng, rng.randint(1, 12))
        day = rng.randrange(4)
        landed.append((f"b/kma/ultrashort/kma_{n}.json", body if n % 7 else "<error>", FIRST + dt.timedelta(days=day)))
        per_day.setdefault(day, []).extend(items if n % 7 else [])
    docs = spark.createDataFrame([(p, b, t.strftime("%Y-%m-%d %H:%M:%S")) for p, b, t in landed],
                                 LANDED.replace("timestamp", "string")).selectExpr("path", "body", "timestamp(modified_at) modified_at")
    out = str(tmp_path / "wide")
    # The first two days come in one call, the rest in another, and a third has nothing to do.
    wide_runs.load_days(docs.where("modified_at < '2026-01-01'"), out)
    wide_runs.load_days(docs, out)
    wide_runs.load_days(docs, out)

    got = {(r["load_day"].day, *key_of(r)): r.values for r in utc(spark, wide_runs.read_runs(spark, out))}
    loaded, before, expected = [], {}, 0
    for day in sorted(per_day):
        loaded += per_day[day]
        after = measure(loaded)
        for key, row in after.items():
            change = "added" if key not in before else "changed" if before[key] != row else None
            found = got.get(((FIRST + dt.timedelta(days=day)).day, *key))
            assert (found["change"] if found else None) == change
            if change:
                expected += 1
                assert {m: None if found[m] != found[m] else found[m] for m in wide_runs.MEASURES} == row
        before = after
    assert len(got) == expected and len({c["change"] for c in got.values()}) == 2
    final = {key_of(r): {m: None if r.values[m] != r.values[m] else r.values[m] for m in wide_runs.MEASURES}
             for r in utc(spark, wide_runs.read_wide(spark, out))}
    assert final == before
    assert spark.read.parquet(f"{out}/quarantine").count() == sum(n % 7 == 0 for n in range(24))


def test_a_run_that_was_not_recorded_is_written_again(spark, tmp_path, monkeypatch):
    _, body = document(random.Random(4), 10)
    docs = spark.createDataFrame([("b/kma/ultrashort/kma_1.json", body, FIRST)], LANDED)
    out = str(tmp_path / "wide")
    def breaks(*args):
        raise RuntimeError("lost")
    with monkeypatch.context() as broken:
        broken.setattr(wide_runs, "add_run", breaks)
        try:
            wide_runs.load_days(docs, out)
        except RuntimeError:
            pass
    assert wide_runs.read_wide(spark, out).isEmpty()
    wide_runs.load_days(docs, out)
    assert not wide_runs.read_wide(spark, out).isEmpty()
