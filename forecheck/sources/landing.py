"""The landing archive: which files are pending, what their names say, which bodies are valid.

A landed document is a row ``(path, body, modified_at)`` where ``path`` is
``bucket/prefix/name``. Rows come from the archive table or from a folder of
files (:func:`scan_folder`); both give the same columns, in batch or as a stream.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecheck.functions.time import kst_timestamp

FEEDS = ["kma_forecast", "kma_observation", "nws_forecast", "metno_forecast", "owm_onecall"]

# Pending files sit directly under a feed prefix; OpenWeather buckets (owm-*) use their root.
PENDING_PATTERNS = {
    "kma_forecast": r"^[^/]+/kma/ultrashort/[^/]+$",
    "kma_observation": r"^[^/]+/kma/current/[^/]+$",
    "nws_forecast": r"^[^/]+/nws/hourly/[^/]+$",
    "metno_forecast": r"^[^/]+/metno/hourly/[^/]+$",
    "owm_onecall": r"^owm-[^/]*/[^/]+$",
}

_T = r"([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2})"
_INT = r"(-?[0-9]+)"
_DEC = r"(-?[0-9]+(?:\.[0-9]+)?)"
# File-name layouts of each feed: (pattern, time group, time format, x/lat group, y/lon group, zone).
NAME_LAYOUTS = {
    "kma_forecast": (rf"^kma_usfc_{_INT}_{_INT}_{_T}_KST\.json$", 3, "yyyy-MM-dd_HH-mm", 1, 2, "+09:00"),
    "kma_observation": (rf"^kma_obs_{_T}_KST\.json$", 1, "yyyy-MM-dd_HH-mm", None, None, "+09:00"),
    "nws_forecast": (rf"^nws_hr_fc_{_INT}_{_INT}_{_T}\.json$", 3, "yyyy-MM-dd_HH-mm", 1, 2, "+00:00"),
    "metno_forecast": (rf"^metno_hr_fc_{_DEC}_{_DEC}_{_T}\.json$", 3, "yyyy-MM-dd_HH-mm", 1, 2, "+00:00"),
    "owm_onecall": (r"^([0-9]{2}-[0-9]{2}-[0-9]{4}_[0-9]{2}-[0-9]{2}-[0-9]{2})_" + _DEC + "_" + _DEC + r"\.json$",
                    1, "MM-dd-yyyy_HH-mm-ss", 2, 3, "+00:00"),
}
GRID_FEEDS = {"kma_forecast", "nws_forecast"}
POINT_FEEDS = {"metno_forecast", "owm_onecall"}


def file_name(path="path") -> Column:
    return F.regexp_extract(F.col(path) if isinstance(path, str) else path, r"[^/]+$", 0)


def in_state_folder(path="path") -> Column:
    """State files (provider Last-Modified values) live in last_modified/ folders."""
    return F.col(path).contains("/last_modified/")


def pending_feed(path="path") -> Column:
    """Feed of a pending file by its prefix, or null when the file is not pending."""
    p = F.col(path)
    out = F.lit(None).cast("string")
    for feed, pattern in reversed(list(PENDING_PATTERNS.items())):
        out = F.when(p.rlike(pattern), F.lit(feed)).otherwise(out)
    return out


def pending(docs: DataFrame) -> DataFrame:
    """Pending documents with their ``feed``: directly under a feed prefix, not in a subfolder."""
    return docs.withColumn("feed", pending_feed()).where(F.col("feed").isNotNull())


def not_in_ledger(docs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Documents whose path the load ledger has not recorded (any outcome)."""
    return docs.join(ledger.select("path"), "path", "left_anti")


def folder_of(path="path") -> Column:
    parent = F.regexp_extract(F.col(path), r"([^/]+)/[^/]+$", 1)
    return F.when(parent.isin("done", "invalid"), parent).otherwise(F.lit("pending"))


def catalog(docs: DataFrame) -> DataFrame:
    """Feed, folder, location and fetch time recovered from each file name.

    Names matching no layout, or with an impossible time, give feed 'unknown'
    and null fields. Files in last_modified/ folders are left out.
    """
    name = file_name()
    feed = F.lit("unknown")
    gx = gy = lat = lon = ts = F.lit(None)
    for f, (pat, tg, fmt, a, b, zone) in reversed(list(NAME_LAYOUTS.items())):
        hit = name.rlike(pat)
        t = F.try_to_timestamp(F.concat(F.regexp_extract(name, pat, tg), F.lit(zone)),
                               F.lit(fmt + "XXX"))
        feed = F.when(hit & t.isNotNull(), F.lit(f)).otherwise(feed)
        ts = F.when(hit, t).otherwise(ts)
        if f in GRID_FEEDS:
            gx = F.when(hit, F.regexp_extract(name, pat, a).cast("bigint")).otherwise(gx)
            gy = F.when(hit, F.regexp_extract(name, pat, b).cast("bigint")).otherwise(gy)
        if f in POINT_FEEDS:
            lat = F.when(hit, F.regexp_extract(name, pat, a)).otherwise(lat)
            lon = F.when(hit, F.regexp_extract(name, pat, b)).otherwise(lon)
    known = F.col("feed") != "unknown"
    return (docs.where(~in_state_folder())
            .withColumn("feed", feed)
            .select("*", folder_of().alias("folder"),
                    F.when(known, gx).cast("bigint").alias("grid_x"),
                    F.when(known, gy).cast("bigint").alias("grid_y"),
                    F.when(known, lat).cast("string").alias("lat"),
                    F.when(known, lon).cast("string").alias("lon"),
                    F.when(known, ts).cast("timestamp").alias("fetched_at")))


def location_key(feed="feed") -> Column:
    """'nx,ny' or 'x,y' for grid feeds, 'lat,lon' name text for point feeds, '' for KMA observations."""
    f = F.col(feed)
    grid = F.concat_ws(",", F.col("grid_x").cast("string"), F.col("grid_y").cast("string"))
    point = F.concat_ws(",", F.col("lat"), F.col("lon"))
    return (F.when(f.isin(*GRID_FEEDS), grid).when(f.isin(*POINT_FEEDS), point)
            .when(f == "kma_observation", F.lit("")))


# ---------------------------------------------------------------- validation


def parsed(body="body") -> Column:
    """Body parsed once into a VARIANT; null for text that is not JSON."""
    return F.try_parse_json(F.col(body) if isinstance(body, str) else body)


def _get(v: Column, path: str, typ: str | None = None) -> Column:
    return F.try_variant_get(v, path, typ or "variant")


def _present_not_null(v: Column, path: str) -> Column:
    x = F.try_variant_get(v, path, "variant")
    return x.isNotNull() & ~F.is_variant_null(x)


def _object_or_absent(x: Column) -> Column:
    return x.isNull() | F.try_variant_get(x, "$", "map<string,variant>").isNotNull()


def kma_items_valid(v: Column, keys: list[tuple[str, str]]) -> Column:
    """Every item has each (date, time) pair forming a real Korean time; an empty list passes."""
    def ok(item: Column) -> Column:
        cond = F.lit(True)
        for d, t in keys:
            ts = kst_timestamp(_get(item, f"$.{d}", "string"), _get(item, f"$.{t}", "string"))
            cond = cond & ts.isNotNull()
        return cond
    return F.forall(_get(v, "$.response.body.items.item", "array<variant>"), ok)


def invalid_reason(feed="feed", body="body", v: Column | None = None) -> Column:
    """Why a body is invalid for its feed, or null when it is valid."""
    v = parsed(body) if v is None else v
    f = F.col(feed) if isinstance(feed, str) else feed
    b = F.col(body) if isinstance(body, str) else body
    is_object = v.isNotNull() & b.rlike(r"^\s*\{")
    kma_items = _get(v, "$.response.body.items.item", "array<variant>")
    owm_hourly = _get(v, "$.hourly", "array<variant>")
    owm_precip_ok = (
        _object_or_absent(_get(v, "$.current.rain")) & _object_or_absent(_get(v, "$.current.snow"))
        & F.forall(owm_hourly, lambda h: _object_or_absent(_get(h, "$.rain"))
                   & _object_or_absent(_get(h, "$.snow"))))
    return (
        F.when(~is_object, F.lit("body is not a JSON object"))
        .when(f.isin("kma_forecast", "kma_observation") & kma_items.isNull(),
              F.lit("response.body.items.item is not an array"))
        .when((f == "kma_forecast")
              & ~kma_items_valid(v, [("baseDate", "baseTime"), ("fcstDate", "fcstTime")]),
              F.lit("an item lacks a real base or forecast date and time"))
        .when((f == "kma_observation") & ~kma_items_valid(v, [("baseDate", "baseTime")]),
              F.lit("an item lacks a real base date and time"))
        .when((f == "nws_forecast") & ~_present_not_null(v, "$.properties"),
              F.lit("properties missing or null"))
        .when((f == "nws_forecast") & _get(v, "$.geometry", "variant").isNull(),
              F.lit("geometry key missing"))
        .when((f == "owm_onecall") & ~_present_not_null(v, "$.current"),
              F.lit("current missing or null"))
        .when((f == "owm_onecall") & ~_present_not_null(v, "$.hourly"),
              F.lit("hourly missing or null"))
        .when((f == "owm_onecall") & (owm_hourly.isNull()
                                      | _get(v, "$.current", "map<string,variant>").isNull()),
              F.lit("current is not an object or hourly is not an array"))
        .when((f == "owm_onecall") & ~owm_precip_ok,
              F.lit("rain or snow is null or not an object"))
        .when((f == "metno_forecast") & _get(v, "$.properties.timeseries", "array<variant>").isNull(),
              F.lit("properties.timeseries is not an array"))
    )


def with_parsed(docs: DataFrame, out: str = "doc") -> DataFrame:
    """Add the parsed body as ``out``, computed once even when later filters read it (see classify)."""
    return docs.select("*", F.inline(F.array(F.struct(parsed().alias(out)))))


def classify(docs: DataFrame, feed="feed") -> DataFrame:
    """Add ``doc`` (parsed body), ``reason`` and ``valid``; one parse per document.

    The parse is produced by a one-element generator: Spark pushes a filter on
    ``valid`` through plain projections by inlining them, which would parse the
    body again for the filter, but it cannot push the filter beneath a generator.
    """
    with_doc = with_parsed(docs)
    return (with_doc.withColumn("reason", invalid_reason(feed, "body", F.col("doc")))
            .withColumn("valid", F.col("reason").isNull()))


def validation(docs: DataFrame) -> DataFrame:
    """Pending documents split into valid and invalid, with a reason for each invalid one."""
    return classify(pending(docs)).select("path", "feed", "valid", "reason")


def payload_bytes(body="body") -> Column:
    """Body length in UTF-8 bytes (not characters)."""
    return F.octet_length(F.col(body)).cast("bigint")


# ---------------------------------------------------------------- scanning files


def scan_folder(spark: SparkSession, root: str, stream: bool = False, archive_dir: str | None = None,
                max_files: int | None = None) -> DataFrame:
    """Landed files under ``root`` as ``(path, body, modified_at)``; ``path`` is relative to root.

    Each file is read whole. Works as a batch scan or a file stream. A stream can
    move each file it has committed to ``archive_dir`` (``cleanSource=archive``),
    which keeps the listing of a long-lived landing folder short; ``max_files``
    caps the files per micro-batch.
    """
    reader = spark.readStream if stream else spark.read
    opts = {"recursiveFileLookup": "true"}
    if stream and archive_dir:
        opts.update({"cleanSource": "archive", "sourceArchiveDir": archive_dir})
    if stream and max_files:
        opts["maxFilesPerTrigger"] = str(max_files)
    df = reader.options(**opts).text(root, wholetext=True)
    base = root.rstrip("/").split(":", 1)[-1].lstrip("/") + "/"
    # Spark gives the path percent-encoded; a plus sign stands for itself there.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    rel = F.regexp_replace(path, "^.*?" + re.escape(base), "")
    return df.select(rel.alias("path"), F.col("value").alias("body"),
                     F.col("_metadata.file_modification_time").alias("modified_at"))


def landed_table_stream(spark: SparkSession, folder: str, name: str = "landed_files",
                        max_files: int | None = None) -> DataFrame:
    """The landing archive table read as a stream of new Parquet files."""
    from forecheck.schemas import LANDED
    return table_stream(spark, folder, name, LANDED, max_files)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def table_stream(spark: SparkSession, folder: str, name: str, schema: str,
                 max_files: int | None = None) -> DataFrame:
    """New Parquet files of table ``name`` in ``folder`` as a stream.

    The table may be a folder (``name/`` or ``name.parquet/``) that new files
    are added to, or single files ``name*.parquet`` placed directly in ``folder``.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    base = folder.rstrip("/")
    for candidate in (f"{base}/{name}", f"{base}/{name}.parquet"):
        if _is_dir(spark, candidate):
            return reader.parquet(candidate)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(base)
