"""Schema conformance of landed documents and standard observations.

Each document is checked against its feed's declared schema: fields whose JSON
type does not fit the declared type, keys the schema does not declare, and
required keys that are missing. Checks run on the parsed VARIANT with array
expressions, so the report is one pass over the archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecheck.sources.landing import catalog, parsed, pending_feed

# Declared fields per object level of each feed: {level path: {key: kind}}.
_KMA_ITEM = {"baseDate": "string", "baseTime": "string", "category": "string", "fcstDate": "string",
             "fcstTime": "string", "fcstValue": "string", "nx": "bigint", "ny": "bigint"}
_KMA_OBS_ITEM = {"baseDate": "string", "baseTime": "string", "category": "string", "obsrValue": "string",
                 "nx": "bigint", "ny": "bigint"}
_NWS_PROPS = {"periods": "array", "updateTime": "timestamp", "validTimes": "string", "forecastGenerator": "string",
              "updated": "timestamp", "generatedAt": "timestamp", "units": "string", "elevation": "object"}
_NWS_PERIOD = {"detailedForecast": "string", "shortForecast": "string", "windDirection": "string",
               "temperatureUnit": "string", "icon": "string", "temperatureTrend": "string", "endTime": "timestamp",
               "temperature": "bigint", "isDaytime": "boolean", "startTime": "timestamp", "name": "string",
               "windSpeed": "string", "number": "bigint"}
_OWM_TOP = {"lat": "double", "lon": "double", "timezone": "string", "timezone_offset": "bigint",
            "current": "object", "hourly": "array", "daily": "array", "alerts": "array", "minutely": "array"}
_OWM_CURRENT = {"dt": "bigint", "sunrise": "bigint", "sunset": "bigint", "temp": "double", "feels_like": "double",
                "pressure": "double", "humidity": "double", "dew_point": "double", "uvi": "double",
                "clouds": "double", "visibility": "double", "wind_speed": "double", "wind_deg": "double",
                "wind_gust": "double", "weather": "array", "rain": "object", "snow": "object"}
_OWM_HOURLY = {**{k: v for k, v in _OWM_CURRENT.items() if k not in ("sunrise", "sunset")}, "pop": "double"}
_OWM_DAILY = {"dt": "bigint", "sunrise": "bigint", "sunset": "bigint", "moonrise": "bigint", "moonset": "bigint",
              "moon_phase": "double", "temp": "object", "feels_like": "object", "pressure": "double",
              "humidity": "double", "dew_point": "double", "wind_speed": "double", "wind_deg": "double",
              "wind_gust": "double", "weather": "array", "clouds": "double", "pop": "double", "rain": "double",
              "snow": "double", "uvi": "double"}
_OWM_ALERT = {"sender_name": "string", "event": "string", "start": "bigint", "end": "bigint",
              "description": "string", "tags": "array"}
_PRECIP = {"1h": "double"}

# feed -> list of (label, json path of an object or array of objects, is_array, declared fields)
LEVELS = {
    "kma_forecast": [("item[]", "$.response.body.items.item", True, _KMA_ITEM)],
    "kma_observation": [("item[]", "$.response.body.items.item", True, _KMA_OBS_ITEM)],
    "nws_forecast": [("", "$", False, {"type": "string", "geometry": "object", "properties": "object"}),
                     ("properties", "$.properties", False, _NWS_PROPS),
                     ("properties.periods[]", "$.properties.periods", True, _NWS_PERIOD)],
    "owm_onecall": [("", "$", False, _OWM_TOP), ("current", "$.current", False, _OWM_CURRENT),
                    ("current.rain", "$.current.rain", False, _PRECIP),
                    ("current.snow", "$.current.snow", False, _PRECIP),
                    ("hourly[]", "$.hourly", True, _OWM_HOURLY),
                    ("hourly[].rain", "$.hourly[*].rain", True, _PRECIP),
                    ("hourly[].snow", "$.hourly[*].snow", True, _PRECIP),
                    ("daily[]", "$.daily", True, _OWM_DAILY),
                    ("alerts[]", "$.alerts", True, _OWM_ALERT)],
    "metno_forecast": [],
}
REQUIRED = {
    "kma_forecast": [("item[]", "$.response.body.items.item", True, ["baseDate", "baseTime", "fcstDate", "fcstTime"])],
    "kma_observation": [("item[]", "$.response.body.items.item", True, ["baseDate", "baseTime"])],
    "nws_forecast": [("", "$", False, ["properties", "geometry"])],
    "owm_onecall": [("", "$", False, ["current", "hourly", "lat", "lon"])],
    "metno_forecast": [("properties.meta", "$.properties.meta", False, ["updated_at"]),
                       ("properties", "$.properties", False, ["timeseries"])],
}


def _scalar_ok(t: Column, kind: str) -> Column:
    """Whether a scalar's variant type name ``t`` fits the declared kind."""
    if kind == "string" or kind == "timestamp":
        return t == "STRING"
    if kind == "boolean":
        return t == "BOOLEAN"
    integral = (t == "BIGINT") | t.rlike(r"^DECIMAL\(\d+,0\)$")
    if kind == "bigint":
        return integral
    return integral | t.startswith("DECIMAL") | (t == "DOUBLE")


def _bad_type(x: Column, kind: str) -> Column:
    """A present, non-null value whose JSON type does not fit ``kind``."""
    if kind == "object":
        ok = F.try_variant_get(x, "$", "map<string,variant>").isNotNull()
    elif kind == "array":
        ok = F.try_variant_get(x, "$", "array<variant>").isNotNull()
    else:
        # The type name is computed once and reused through a one-element lambda.
        ok = F.get(F.transform(F.array(F.schema_of_variant(x)), lambda t: _scalar_ok(t, kind)), 0)
        if kind == "timestamp":
            ok = ok & F.try_variant_get(x, "$", "timestamp").isNotNull()
    return x.isNotNull() & ~F.is_variant_null(x) & ~ok


def _label(level: str, key: str) -> str:
    return f"{level}.{key}" if level else key


def _objects(v: Column, path: str, is_array: bool):
    """The objects at ``path`` as an array (empty when absent)."""
    if is_array and "[*]." in path:
        outer, inner = path.split("[*].", 1)
        arr = F.coalesce(F.try_variant_get(v, outer, "array<variant>"), F.array().cast("array<variant>"))
        inner_objs = F.transform(arr, lambda e: F.try_variant_get(e, f"$.{inner}", "variant"))
        return F.filter(inner_objs, lambda x: x.isNotNull() & ~F.is_variant_null(x))
    if is_array:
        return F.coalesce(F.try_variant_get(v, path, "array<variant>"), F.array().cast("array<variant>"))
    x = F.try_variant_get(v, path, "variant")
    return F.when(x.isNull() | F.is_variant_null(x), F.array().cast("array<variant>")).otherwise(F.array(x))


def _keys(o: Column) -> Column:
    return F.coalesce(F.map_keys(F.try_variant_get(o, "$", "map<string,variant>")), F.array().cast("array<string>"))


def _compact(cols: list[Column]) -> Column:
    if not cols:
        return F.array().cast("array<string>")
    return F.filter(F.array(*cols), lambda c: c.isNotNull())


def _wrong(key: str, kind: str):
    return lambda o: _bad_type(F.try_variant_get(o, f"$.{key}", "variant"), kind)


def _extra(fields: dict):
    return lambda o: F.array_except(_keys(o), F.array(*[F.lit(k) for k in fields]))


def _prefixed(level: str):
    return lambda k: F.concat(F.lit(f"{level}." if level else ""), k)


def _gone(key: str):
    return lambda o: F.try_variant_get(o, f"$.{key}", "variant").isNull()


def _levels(feed: str) -> list[tuple[str, str, bool, dict, list]]:
    """(label, path, is_array, declared fields, required keys) per object level of a feed."""
    out = {(lv, path, arr): [fields, []] for lv, path, arr, fields in LEVELS[feed]}
    for lv, path, arr, keys in REQUIRED[feed]:
        out.setdefault((lv, path, arr), [None, []])[1] = keys
    return [(lv, path, arr, f, r) for (lv, path, arr), (f, r) in out.items()]


def conformance_issues(feed: str, level_cols: list[Column]) -> tuple[Column, Column, Column]:
    """(wrong_types, undeclared_fields, missing_required) arrays over a feed's object-level columns."""
    wrong, undeclared, missing = [], [], []
    for (level, _, is_array, fields, required), objs in zip(_levels(feed), level_cols):
        for key, kind in (fields or {}).items():
            wrong.append(F.when(F.exists(objs, _wrong(key, kind)), F.lit(_label(level, key))))
        if fields is not None:
            extra = F.array_distinct(F.flatten(F.transform(objs, _extra(fields))))
            undeclared.append(F.transform(extra, _prefixed(level)))
        for key in required:
            gone = F.exists(objs, _gone(key))
            if not is_array:
                gone = gone | (F.size(objs) == 0)
            missing.append(F.when(gone, F.lit(_label(level, key))))
    und = F.array_sort(F.array_distinct(F.flatten(F.array(*undeclared)))) if undeclared else F.array().cast("array<string>")
    return _compact(wrong), und, _compact(missing)


def document_report(docs: DataFrame) -> DataFrame:
    """One row per landed document of a known feed with its conformance issues.

    Each object level (items, periods, hourly elements, ...) is extracted once
    per document into its own column; the field checks then read those columns.
    """
    c = catalog(docs)
    feed = F.coalesce(pending_feed(), F.when(F.col("feed") != "unknown", F.col("feed")))
    d = (c.withColumn("doc_feed", feed).where(F.col("doc_feed").isNotNull())
         .select("path", "doc_feed", parsed().alias("v")))
    level_names = {}
    cols = []
    for name in LEVELS:
        level_names[name] = []
        for i, (_, path, is_array, _, _) in enumerate(_levels(name)):
            col = f"_{name}_{i}"
            level_names[name].append(col)
            cols.append(F.when(F.col("doc_feed") == name, _objects(F.col("v"), path, is_array)).alias(col))
    d = d.select("path", "doc_feed", F.col("v").isNotNull().alias("parsed"), *cols)
    pick = F.lit(None)
    for name in LEVELS:
        w, u, m = conformance_issues(name, [F.col(c) for c in level_names[name]])
        pick = F.when(F.col("doc_feed") == name, F.struct(w.alias("w"), u.alias("u"), m.alias("m"))).otherwise(pick)
    out = d.select(F.lit("landed_files").alias("source"), F.col("path").alias("document"),
                   F.col("doc_feed").alias("feed"), "parsed", pick.alias("i"))
    return out.select("source", "document", "feed", "parsed",
                      F.when(F.col("parsed"), F.col("i.w")).alias("wrong_types"),
                      F.when(F.col("parsed"), F.col("i.u")).alias("undeclared_fields"),
                      F.when(F.col("parsed"), F.col("i.m")).alias("missing_required"))


def observation_report(obs: DataFrame) -> DataFrame:
    """Standard observation rows missing a required field (obs_service, observed_at)."""
    missing = _compact([F.when(F.col("obs_service").isNull(), F.lit("obs_service")),
                        F.when(F.col("observed_at").isNull(), F.lit("observed_at"))])
    doc = F.concat_ws("/", F.lit("station_obs"), F.col("station.id").cast("string"),
                      F.date_format("observed_at", "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    return obs.select(F.lit("station_obs").alias("source"), doc.alias("document"), F.lit(None).cast("string").alias("feed"),
                      F.lit(True).alias("parsed"), F.array().cast("array<string>").alias("wrong_types"),
                      F.array().cast("array<string>").alias("undeclared_fields"), missing.alias("missing_required"))


def schema_report(docs: DataFrame, obs: DataFrame) -> DataFrame:
    """One row per landed document of a known feed and per standard observation row.

    Conforming rows carry empty lists; ``n_issues`` counts the entries (an
    unparseable body has null lists). No filter sits above the checks, so they
    are evaluated once per row rather than again inside a pushed-down filter.
    """
    rows = document_report(docs).unionByName(observation_report(obs))
    n = (F.coalesce(F.size("wrong_types"), F.lit(0)) + F.coalesce(F.size("undeclared_fields"), F.lit(0))
         + F.coalesce(F.size("missing_required"), F.lit(0)))
    return rows.withColumn("n_issues", n)
