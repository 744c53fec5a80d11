"""Planar point-in-zone tests on GeoJSON Polygon and MultiPolygon text.

Zones are read as planar lon/lat. A point is inside when it lies inside the
outer ring of any part and not strictly inside one of that part's holes;
points on any boundary count as inside. The tests are array expressions, so
they run inside whole-stage code generation with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RING = "array<array<double>>"
_POLYGON = f"struct<type:string,coordinates:array<{RING}>>"
_MULTI = f"struct<type:string,coordinates:array<array<{RING}>>>"
_POINT = "struct<type:string,coordinates:array<double>>"


def geojson_parts(text) -> Column:
    """GeoJSON Polygon or MultiPolygon text to ``array<polygon>``, a polygon being its rings."""
    t = F.col(text) if isinstance(text, str) else text
    kind = F.get_json_object(t, "$.type")
    return (F.when(kind == "Polygon", F.array(F.from_json(t, _POLYGON)["coordinates"]))
            .when(kind == "MultiPolygon", F.from_json(t, _MULTI)["coordinates"]))


def geojson_point(text) -> Column:
    """GeoJSON Point text to ``struct<lon, lat>``."""
    c = F.from_json(F.col(text) if isinstance(text, str) else text, _POINT)["coordinates"]
    return F.named_struct(F.lit("lon"), F.get(c, 0), F.lit("lat"), F.get(c, 1))


def ring_centre(text) -> Column:
    """Mean lon and lat of the distinct vertices of a Polygon's outer ring."""
    ring = F.array_distinct(F.get(F.from_json(text, _POLYGON)["coordinates"], 0))
    n = F.size(ring)
    lon = F.aggregate(ring, F.lit(0.0), lambda acc, v: acc + v[0]) / n
    lat = F.aggregate(ring, F.lit(0.0), lambda acc, v: acc + v[1]) / n
    ok = (F.get_json_object(text, "$.type") == "Polygon") & (n > 0)
    return F.when(ok, F.named_struct(F.lit("lon"), lon, F.lit("lat"), lat))


def _edge(r: str, i: str, k: int, axis: int) -> str:
    nxt = f"{r}[({i} + 1) % size({r})]" if k else f"{r}[{i}]"
    return f"{nxt}[{axis}]"


def _on_boundary(r: str, i: str) -> str:
    x1, y1, x2, y2 = _edge(r, i, 0, 0), _edge(r, i, 0, 1), _edge(r, i, 1, 0), _edge(r, i, 1, 1)
    return (f"exists(sequence(0, size({r}) - 1), {i} -> "
            f"abs(({x2} - {x1}) * (py - {y1}) - ({y2} - {y1}) * (px - {x1})) <= 1e-12 "
            f"AND px BETWEEN least({x1}, {x2}) AND greatest({x1}, {x2}) "
            f"AND py BETWEEN least({y1}, {y2}) AND greatest({y1}, {y2}))")


def _odd_crossings(r: str, i: str, acc: str) -> str:
    x1, y1, x2, y2 = _edge(r, i, 0, 0), _edge(r, i, 0, 1), _edge(r, i, 1, 0), _edge(r, i, 1, 1)
    return (f"aggregate(sequence(0, size({r}) - 1), 0, ({acc}, {i}) -> {acc} + "
            f"CASE WHEN ({y1} > py) <> ({y2} > py) "
            f"AND px < ({x2} - {x1}) * (py - {y1}) / ({y2} - {y1}) + {x1} THEN 1 ELSE 0 END) % 2 = 1")


def contains_sql(parts: str = "parts") -> str:
    """SQL predicate: point (px, py) lies in the zone ``parts``."""
    outer = f"({_on_boundary('p[0]', 'i')} OR {_odd_crossings('p[0]', 'j', 'a')})"
    hole = (f"exists(filter(p, (h, hi) -> hi > 0), h -> "
            f"NOT {_on_boundary('h', 'k')} AND {_odd_crossings('h', 'l', 'b')})")
    return f"exists({parts}, p -> size(p) > 0 AND {outer} AND NOT {hole})"


def zone_boxes(zones: DataFrame) -> DataFrame:
    """Each readable zone's ``parts`` and the bounding box of their outer rings, from (x0, y0) to (x1, y1)."""
    z = zones.select(F.col("id").alias("zone_id"), geojson_parts("geography_bq").alias("parts"))
    pts = F.flatten(F.transform("parts", lambda p: F.get(p, 0)))
    return z.where(F.col("parts").isNotNull()).select(
        "zone_id", "parts",
        F.array_min(F.transform(pts, lambda v: v[0])).alias("x0"),
        F.array_max(F.transform(pts, lambda v: v[0])).alias("x1"),
        F.array_min(F.transform(pts, lambda v: v[1])).alias("y0"),
        F.array_max(F.transform(pts, lambda v: v[1])).alias("y1"))


# Cells are squares with sides of 2**-level degrees; one of the first level is wider than the globe.
LEVELS = range(-9, 7)
MOST_SPLITS = 5


def _touches_cell(r: str, i: str) -> str:
    """SQL: edge ``i`` of ring ``r`` comes within ``half`` of (px, py) both ways, or so close that rounding could matter."""
    x1, y1, x2, y2 = _edge(r, i, 0, 0), _edge(r, i, 0, 1), _edge(r, i, 1, 0), _edge(r, i, 1, 1)
    return (f"greatest({x1}, {x2}) >= px - half AND least({x1}, {x2}) <= px + half "
            f"AND greatest({y1}, {y2}) >= py - half AND least({y1}, {y2}) <= py + half "
            f"AND abs(({x2} - {x1}) * (py - {y1}) - ({y2} - {y1}) * (px - {x1})) "
            f"<= (abs({x2} - {x1}) + abs({y2} - {y1})) * half + 1e-9")


def _quarters(cell: str) -> str:
    """SQL: the quarters of a cell that the zone ``parts`` reaches; ``whole`` ones lie inside it, far from any edge."""
    touched = f"exists(parts, p -> exists(p, r -> exists(sequence(0, size(r) - 1), i -> {_touches_cell('r', 'i')})))"
    inside = contains_sql()
    for name in ("px", "py", "half"):
        touched, inside = touched.replace(name, f"q.{name}"), inside.replace(name, f"q.{name}")
    side = f"pow(2D, -{cell}.level - 1)"
    quarters = (f"transform(array(0, 1, 2, 3), n -> struct(2 * {cell}.x + n % 2 AS x, 2 * {cell}.y + n DIV 2 AS y, "
                f"(2 * {cell}.x + n % 2 + 0.5D) * {side} AS px, (2 * {cell}.y + n DIV 2 + 0.5D) * {side} AS py, "
                f"0.500001D * {side} AS half))")
    judged = f"transform({quarters}, q -> struct(q.x AS x, q.y AS y, q.px AS px, q.py AS py, NOT {touched} AS whole))"
    return (f"transform(filter({judged}, q -> NOT q.whole OR {inside}), "
            f"q -> struct({cell}.level + 1 AS level, q.x AS x, q.y AS y, q.whole AS whole))")


def zone_cells(zones: DataFrame, vertices_a_split: int = 16) -> DataFrame:
    """Squares that cover the zones: (level, x, y, zone_id, whole), ``whole`` if the cell lies inside the zone.

    A zone begins with at most four cells as wide as itself. Those on its boundary are quartered again and again, the
    more often the more vertices it has, so that few points near a detailed boundary meet the exact test. The number
    of cells depends on a zone's detail and never on its size. Zones are covered where they lie, without a shuffle;
    they are read once beforehand to see how often the most detailed one is to be quartered.
    """
    z = zone_boxes(zones)
    wide = F.greatest(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0"), F.lit(2.0 ** -LEVELS[-1]))
    n = F.aggregate(F.flatten("parts"), F.lit(0), lambda total, ring: total + F.size(ring))
    z = z.select("zone_id", "parts", "x0", "x1", "y0", "y1",
                 F.greatest(F.floor(-F.log2(wide)), F.lit(LEVELS[0])).cast("int").alias("top"),
                 F.least(F.floor(F.log2(n / vertices_a_split)), F.lit(MOST_SPLITS)).cast("int").alias("splits"))
    span = "sequence(CAST(floor({0}0 * pow(2D, top)) AS BIGINT), CAST(floor({0}1 * pow(2D, top)) AS BIGINT))"
    z = z.withColumn("cells", F.expr(f"flatten(transform({span.format('x')}, x -> transform({span.format('y')}, "
                                     "y -> struct(top AS level, x AS x, y AS y, false AS whole))))"))
    for turn in range(z.agg(F.max("splits")).first()[0] or 0):
        z = z.withColumn("cells", F.expr(
            f"flatten(transform(cells, c -> IF(c.whole OR splits <= {turn} OR c.level >= {LEVELS[-1]}, array(c), {_quarters('c')})))"))
    return z.select("zone_id", F.inline("cells"))


def assign_zone(points: DataFrame, lon: str, lat: str, cells: DataFrame, shapes: DataFrame,
                out: str = "zone_id") -> DataFrame:
    """The distinct rows of ``points`` with ``out``: the smallest id of the zones containing (lon, lat), or null.

    Points meet the cells of all levels that hold them in an equi-join. Only those in cells on a boundary are
    tested against the zone's polygon, which ``shapes`` (zone_id, parts) hold once.
    """
    level = F.explode(F.array(*[F.lit(n) for n in LEVELS])).alias("_level")
    keyed = points.select("*", level).select("*", *[
        F.floor(F.col(c) * F.pow(F.lit(2.0), F.col("_level"))).alias(a) for c, a in ((lon, "_x"), (lat, "_y"))])
    cells = cells.select("whole", F.col("zone_id").alias("_zone"), *[F.col(c).alias(f"_{c}") for c in ("level", "x", "y")])
    shapes = shapes.select(F.col("zone_id").alias("_zone"), "parts")
    test = contains_sql().replace("px", f"`{lon}`").replace("py", f"`{lat}`")
    met = keyed.join(cells, ["_level", "_x", "_y"], "left").join(shapes, "_zone", "left")
    return met.groupBy(*points.columns).agg(F.min(F.expr(f"CASE WHEN whole OR {test} THEN _zone END")).alias(out))
