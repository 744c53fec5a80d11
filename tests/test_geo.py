"""Point-in-zone: hand-built zones with holes, parts and shared edges, and the real zone table."""

from __future__ import annotations

import itertools
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from forecheck.functions.geo import ring_centre
from forecheck.operators.zones import ZoneIndex, location_zones, station_zones
from tests.pyref import first_zone

SQUARE_WITH_HOLE = {"type": "Polygon", "coordinates": [
    [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]], [[1, 1], [1, 2], [2, 2], [2, 1], [1, 1]]]}
TWO_PARTS = {"type": "MultiPolygon", "coordinates": [
    [[[4, 0], [6, 0], [6, 2], [4, 2], [4, 0]]], [[[7, 7], [8, 7], [8, 8], [7, 8], [7, 7]]]]}
TRIANGLE = {"type": "Polygon", "coordinates": [[[0, 4], [4, 4], [2, 7], [0, 4]]]}
OVERLAP = {"type": "Polygon", "coordinates": [[[3, 3], [5, 3], [5, 5], [3, 5], [3, 3]]]}
UNCLOSED = {"type": "Polygon", "coordinates": [[[10, 0], [11, 0], [11, 1], [10, 1]]]}
ZONES = [(5, SQUARE_WITH_HOLE), (7, TWO_PARTS), (9, TRIANGLE), (2, OVERLAP), (11, UNCLOSED)]


def _zones_df(spark):
    return spark.createDataFrame([(i, "Asia", "X", [], json.dumps(g)) for i, g in ZONES],
                                 "id bigint, continent string, country string, "
                                 "cities array<struct<level1:string,level2:string,level3:string,extra_levels:string>>, "
                                 "geography_bq string")


@pytest.mark.parametrize("vertices_a_split", [16, 1, 0.1])
def test_hand_built_zones_match_brute_force(spark, vertices_a_split):
    grid = [x / 4 for x in range(-2, 48)]
    pts = list(itertools.product(grid, grid))
    rnd = random.Random(5)
    pts += [(rnd.uniform(-1, 12), rnd.uniform(-1, 9)) for _ in range(400)]
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(pts)], "pid int, lon double, lat double")
    got = {r.pid: r.zone_id for r in ZoneIndex(_zones_df(spark), vertices_a_split).assign(df).collect()}
    zones = [(i, json.dumps(g)) for i, g in ZONES]
    want = {i: first_zone(zones, x, y) for i, (x, y) in enumerate(pts)}
    assert got == want


def test_boundaries_holes_and_overlaps(spark):
    cases = {
        (0.0, 0.0): 5,      # outer corner counts as inside
        (1.5, 1.5): None,   # strictly inside the hole
        (1.0, 1.5): 5,      # on the hole's edge counts as inside
        (3.5, 3.5): 2,      # two zones contain it: smallest id wins
        (7.5, 7.5): 7,      # second part of a MultiPolygon
        (2.0, 6.0): 9,
        (10.5, 0.5): 11,    # ring without a closing vertex
        (20.0, 20.0): None,
    }
    df = spark.createDataFrame([(x, y) for x, y in cases], "lon double, lat double")
    got = {(r.lon, r.lat): r.zone_id for r in ZoneIndex(_zones_df(spark)).assign(df).collect()}
    assert got == cases


def test_detailed_zones_of_any_size_have_few_cells(spark):
    """A wavy ring of 1000 vertices with a hole, as a town and as a continent that reaches across the date line."""
    def wavy(x, y, size, n=1000):
        turns = [2 * math.pi * k / n for k in range(n)]
        ring = [[x + size * (1 + 0.1 * math.sin(40 * t)) * math.cos(t), y + size * (1 + 0.1 * math.sin(40 * t)) * math.sin(t)] for t in turns]
        hole = [[x + size / 3 * dx, y + size / 3 * dy] for dx, dy in ((-1, -1), (1, -1), (1, 1), (-1, 1))]
        return json.dumps({"type": "Polygon", "coordinates": [[*ring, ring[0]], [*hole, hole[0]]]})
    zones = [(1, wavy(10.2, 50.1, 0.3)), (2, wavy(150.0, 0.0, 60.0))]
    table = spark.createDataFrame(zones, "id bigint, geography_bq string")
    index, rng = ZoneIndex(table), random.Random(4)
    cells = index.cells.groupBy("zone_id").agg(F.count("*").alias("n"), F.count_if("whole").alias("whole")).collect()
    assert len(cells) == 2 and all(20 < r.whole < r.n < 1000 for r in cells)
    points = [(x + rng.uniform(-1.2, 1.2) * s, y + rng.uniform(-1.2, 1.2) * s) for x, y, s in ((10.2, 50.1, 0.3), (150.0, 0.0, 60.0)) for _ in range(300)]
    points += [tuple(v) for _, g in zones for v in json.loads(g)["coordinates"][0][:200:5]]
    got = index.assign(spark.createDataFrame([*points, points[0], (None, 1.0)], "lon double, lat double")).collect()
    assert len(got) == len(points) + 1 and {(r.lon, r.lat): r.zone_id for r in got if r.lon is not None} == {p: first_zone(zones, *p) for p in points}


def test_real_zones_match_brute_force(spark, data_root):
    folder = str(data_root / "sf0.1")
    zones = spark.read.parquet(f"{folder}/forecast_zones.parquet")
    zlist = [(r.id, r.geography_bq) for r in zones.collect()]
    index = ZoneIndex(zones)
    obs = spark.read.parquet(f"{folder}/station_obs.parquet")
    for r in station_zones(obs, index).collect():
        assert r.zone_id == first_zone(zlist, r.lon, r.lat)
    fc = spark.read.parquet(f"{folder}/point_forecasts.parquet")
    for r in location_zones(fc, index).collect():
        assert r.zone_id == first_zone(zlist, r.lon, r.lat)


def test_ring_centre_uses_distinct_vertices(spark):
    g = json.dumps({"type": "Polygon", "coordinates": [[[-75, 40], [-74, 40], [-74, 41], [-75, 41], [-75, 40]]]})
    r = spark.createDataFrame([(g,), (None,)], "g string").select(ring_centre(F.col("g")).alias("c")).collect()
    assert (r[0].c.lon, r[0].c.lat) == (-74.5, 40.5)
    assert r[1].c is None
