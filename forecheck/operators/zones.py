"""The zone dimension and placing stations and forecast locations in zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecheck.functions.geo import assign_zone, geojson_point, zone_boxes, zone_cells
from forecheck.functions.text import tidy_text

CITY_FIELDS = ["level1", "level2", "level3", "extra_levels"]


def tidy_cities(cities: str = "cities"):
    """Levels trimmed (blank to null), duplicate entries removed, entries sorted nulls first."""
    tidy = F.transform(F.col(cities), lambda c: F.struct(*[tidy_text(c[f]).alias(f) for f in CITY_FIELDS]))
    return F.sort_array(F.array_distinct(tidy))


def zone_dimension(zones: DataFrame) -> DataFrame:
    """One ``forecast_zone`` record per zone id with a tidy, ordered city list."""
    return zones.select(F.col("id").alias("zone_id"), F.struct(
        "id", "continent", "country", tidy_cities().alias("cities"), "geography_bq").alias("forecast_zone"))


def flatten_zone_dimension(dim: DataFrame) -> DataFrame:
    """One row per city entry with ``city_pos``; a zone without entries gives one row of nulls."""
    z = dim.select("zone_id", "forecast_zone.*")
    return (z.select("zone_id", "continent", "country", "geography_bq",
                     F.posexplode_outer("cities").alias("city_pos", "city"))
            .select("zone_id", "continent", "country", "geography_bq",
                    F.col("city_pos").cast("bigint"), *[F.col(f"city.{f}").alias(f) for f in CITY_FIELDS]))


class ZoneIndex:
    """Zones covered with cells for point-in-zone lookups (fixed dimension, built once)."""

    def __init__(self, zones: DataFrame, vertices_a_split: int = 16):
        self.cells = zone_cells(zones, vertices_a_split)
        self.shapes = zone_boxes(zones).select("zone_id", "parts")

    def assign(self, points: DataFrame, lon: str = "lon", lat: str = "lat", out: str = "zone_id") -> DataFrame:
        return assign_zone(points, lon, lat, self.cells, self.shapes, out)


def station_zones(obs: DataFrame, index: ZoneIndex) -> DataFrame:
    """Each distinct (station id, geography) with its lon, lat and containing zone."""
    st = (obs.select(F.col("station.id").alias("station_id"), F.col("station.geography").alias("geography"))
          .distinct()
          .withColumn("pt", geojson_point("geography"))
          .select("station_id", "geography", F.col("pt.lon").alias("lon"), F.col("pt.lat").alias("lat")))
    return index.assign(st)


def location_zones(fc: DataFrame, index: ZoneIndex) -> DataFrame:
    """Each distinct (service, location, lat, lon) of a forecast table with its zone."""
    return index.assign(fc.select("service", "location", "lat", "lon").distinct())


def geography_zones(obs: DataFrame, index: ZoneIndex) -> DataFrame:
    """Each distinct station geography that lies in a zone, with that zone. Station ids may be missing."""
    points = (obs.select(F.col("station.geography").alias("geography")).distinct()
              .withColumn("pt", geojson_point("geography"))
              .select("geography", F.col("pt.lon").alias("lon"), F.col("pt.lat").alias("lat")))
    return index.assign(points).where(F.col("zone_id").isNotNull()).select("geography", "zone_id")


def join_places(rows: DataFrame, places: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` joined with ``places`` (one row per ``keys``), of which memory holds the places and never the rows.

    Spark estimates rows by the size of their files, which compress so well that it would otherwise send millions of
    them to every task.
    """
    return rows.join(places.hint("shuffle_hash"), keys)


def observations_in_zones(obs: DataFrame, index: ZoneIndex) -> DataFrame:
    """Distinct observation rows of stations inside a zone, with ``zone_id`` and ``station_id``.

    Rows are placed first (a join with the small geography-to-zone table) and
    de-duplicated after, so rows of unzoned stations never enter the shuffle of
    the row-level ``distinct``. The zone is a function of the geography, so the
    distinct rows are the same, and stations without an id keep theirs.
    """
    rows = obs.withColumn("station_id", F.col("station.id")).withColumn("geography", F.col("station.geography"))
    return join_places(rows, geography_zones(obs, index), ["geography"]).drop("geography").distinct()
