"""Observed weather for zones without a station of their own, estimated from the nearest reporting ones.

Stations are looked for in rings around a zone's centre that grow until enough of them have reported in the hour,
so a dense network costs no more than a sparse one. Each ring is an equi-join on cells of three-dimensional space,
which has no seam at the date line and no crowding at the poles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecheck.functions.geo import geojson_point, zone_boxes
from forecheck.functions.metrics import circular_mean
from forecheck.functions.time import hour_start
from forecheck.operators.align import MEAN_MEASURES, PAIR_MEASURES, reduce_rows, zone_observation_means
from forecheck.operators.zones import ZoneIndex
from forecheck.session import checkpoint_root

EARTH_KM = 6371.0
# Outer radius of each ring in which stations are looked for; the last one is the greatest distance allowed.
RINGS_KM = (12.5, 25.0, 50.0, 100.0)
STATIONS = 3
# Nearer stations weigh as if they were this far away.
LEAST_KM = 1.0
TEXTS = ["main_desc", "sub_desc"]


def distance_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance of two points given in degrees."""
    half = [F.pow(F.sin(F.radians(b - a) / 2), 2) for a, b in ((lat1, lat2), (lon1, lon2))]
    part = half[0] + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half[1]
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def space_cell(lon: Column, lat: Column, size_km: float) -> list[Column]:
    """The cube of ``size_km`` that holds a point of the globe; points no farther apart lie in touching cubes."""
    lon, lat = F.radians(lon), F.radians(lat)
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    return [F.floor(a * EARTH_KM / size_km) for a in axes]


def in_ring(centres: DataFrame, stations: DataFrame, inner_km: float, outer_km: float) -> DataFrame:
    """Each centre (zone_id, zone_lon, zone_lat) with the stations (lon, lat) in its ring, and their ``km``."""
    cells = ["_x", "_y", "_z"]
    around, placed = centres, stations.select("lon", "lat")
    for name, of_centre, of_station in zip(cells, space_cell(F.col("zone_lon"), F.col("zone_lat"), outer_km),
                                           space_cell(F.col("lon"), F.col("lat"), outer_km)):
        around = around.select("*", F.explode(F.sequence(of_centre - 1, of_centre + 1)).alias(name))
        placed = placed.withColumn(name, of_station)
    km = distance_km(F.col("zone_lon"), F.col("zone_lat"), F.col("lon"), F.col("lat"))
    return (around.join(placed, cells).select("zone_id", "lon", "lat", km.alias("km"))
            .where((F.col("km") > inner_km) & (F.col("km") <= outer_km)))


def station_hours(obs: DataFrame) -> DataFrame:
    """Each located station's distinct rows reduced to its weather per UTC hour, as a zone's are."""
    rows = obs.distinct().withColumn("_point", geojson_point("station.geography"))
    rows = rows.select("*", F.col("_point.lon").alias("lon"), F.col("_point.lat").alias("lat"),
                       hour_start("observed_at").alias("target_start"))
    return reduce_rows(rows.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()), ["lon", "lat", "target_start"])


def nearest_reporting(cases: DataFrame, centres: DataFrame, hours: DataFrame, k: int = STATIONS,
                      rings_km: tuple[float, ...] = RINGS_KM) -> DataFrame:
    """The ``k`` nearest stations with observations for every case (zone_id, target_start) that has any in reach.

    Gives their lon, lat and ``km``; equally near ones go by smaller lon, then lat. Cases that have found enough
    stations take no part in wider rings, so the number of rows follows ``k`` and not the density of the network.
    """
    checkpoint_root(cases.sparkSession)
    case, found = ["zone_id", "target_start"], []
    reports = hours.select("lon", "lat", "target_start")
    stations = reports.select("lon", "lat").distinct()
    rank = F.row_number().over(Window.partitionBy(*case).orderBy("km", "lon", "lat"))
    left = cases.select(*case, F.lit(k).alias("wanted"))
    for inner, outer in zip((-1.0, *rings_km), rings_km):
        near = in_ring(centres.join(left.select("zone_id").distinct(), "zone_id", "left_semi"), stations, inner, outer)
        hits = (left.join(near, "zone_id").join(reports, ["lon", "lat", "target_start"])
                .withColumn("rank", rank).where(F.col("rank") <= F.lit(k)).where("rank <= wanted")
                .select(*case, "lon", "lat", "km").checkpoint())
        found.append(hits)
        got = hits.groupBy(*case).agg(F.count(F.lit(1)).alias("got"))
        left = (left.join(got, case, "left").withColumn("wanted", F.col("wanted") - F.coalesce("got", F.lit(0)))
                .where("wanted > 0").select(*case, "wanted").checkpoint())
    return reduce(DataFrame.unionByName, found)


def weighted_means(chosen: DataFrame, hours: DataFrame) -> DataFrame:
    """One row per case from its stations: numbers weighted by the inverse square of distance, texts of the nearest."""
    rows = chosen.join(hours, ["lon", "lat", "target_start"])
    weight, direction = 1 / F.pow(F.greatest("km", F.lit(LEAST_KM)), 2), F.radians("wind_dir_deg")

    def mean(value: Column) -> Column:
        return F.sum(value * weight) / F.sum(F.when(value.isNotNull(), weight))
    near = F.struct("km", "lon", "lat")
    made = rows.groupBy("zone_id", "target_start").agg(
        F.count(F.lit(1)).alias("n_stations"), *[mean(F.col(m)).alias(m) for m in MEAN_MEASURES],
        mean(F.sin(direction)).alias("_sin"), mean(F.cos(direction)).alias("_cos"),
        *[F.min_by(t, F.when(F.col(t).isNotNull(), near)).alias(t) for t in TEXTS])
    return made.withColumn("wind_dir_deg", circular_mean(F.col("_sin"), F.col("_cos"))).drop("_sin", "_cos")


def complete_means(cases: DataFrame, obs: DataFrame, zones: DataFrame, index: ZoneIndex) -> DataFrame:
    """Observed weather for every case (zone_id, target_start): the zone's own mean, or else an estimate.

    ``estimated`` tells them apart and ``n_stations`` counts the places behind a row. A case without any reporting
    station in reach gives no row.
    """
    checkpoint_root(cases.sparkSession)
    case, hours = ["zone_id", "target_start"], station_hours(obs).checkpoint()
    cases = cases.select(*case).distinct().checkpoint()
    own = zone_observation_means(obs, index).withColumnRenamed("window_start", "target_start")
    placed = index.assign(hours.select("lon", "lat").distinct()).where(F.col("zone_id").isNotNull())
    places = hours.join(placed, ["lon", "lat"]).groupBy(*case).agg(F.count(F.lit(1)).alias("n_stations"))
    given = cases.join(own, case).join(places, case).withColumn("estimated", F.lit(False))
    open_cases = cases.join(places, case, "left_anti")
    estimates = weighted_means(nearest_reporting(open_cases, zone_boxes(zones).select(
        "zone_id", ((F.col("x0") + F.col("x1")) / 2).alias("zone_lon"), ((F.col("y0") + F.col("y1")) / 2).alias("zone_lat")),
        hours), hours).withColumn("estimated", F.lit(True))
    columns = [*case, "estimated", "n_stations", *PAIR_MEASURES]
    return given.select(*columns).unionByName(estimates.select(*columns))
