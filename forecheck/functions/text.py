"""Parsing of provider text fields: rainfall, wind speed, compass points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER = r"-?[0-9]+(?:\.[0-9]+)?"

# KMA rainfall text meaning "no precipitation".
KMA_NO_RAIN = "강수없음"

# 16-point compass names, clockwise from north in 22.5 degree steps.
COMPASS_POINTS = ["N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE",
                  "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW"]

# Wind speed unit suffixes and their factor to metres per second.
WIND_UNITS = {"km/h": 1 / 3.6, "mph": 0.44704, "m/s": 1.0}


def _num(text: Column, pattern: str, group: int) -> Column:
    got = F.regexp_extract(text, pattern, group)
    return F.when(got != "", got.cast("double"))


def kma_rainfall_mm(text) -> Column:
    """KMA rainfall text to millimetres.

    No-rain text gives 0, a range ``a~bmm`` its midpoint, otherwise the first
    number in the text; null when there is no number.
    """
    t = F.col(text) if isinstance(text, str) else text
    rng = rf"({NUMBER})\s*~\s*({NUMBER})"
    return (F.when(F.trim(t) == KMA_NO_RAIN, F.lit(0.0))
            .when(t.rlike(rng), (_num(t, rng, 1) + _num(t, rng, 2)) / 2)
            .otherwise(_num(t, f"({NUMBER})", 1)))


def wind_speed_ms(text) -> Column:
    """NWS wind text (``18 km/h``, ``5 to 15 mph``) to m/s; a range gives its midpoint."""
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    pat = rf"^({NUMBER})(?:\s+to\s+({NUMBER}))?\s*(\S+)$"
    low, high = _num(t, pat, 1), _num(t, pat, 2)
    unit = F.lower(F.regexp_extract(t, pat, 3))
    speed = F.when(high.isNull(), low).otherwise((low + high) / 2)
    factor = F.lit(None).cast("double")
    for name, f in reversed(list(WIND_UNITS.items())):
        factor = F.when(unit == name, F.lit(f)).otherwise(factor)
    return speed * factor


def compass_degrees(text) -> Column:
    """16-point compass name to degrees (N = 0); null when blank or unknown."""
    t = F.upper(F.trim(F.col(text) if isinstance(text, str) else text))
    pos = F.array_position(F.array(*[F.lit(p) for p in COMPASS_POINTS]), t)
    return F.when(pos > 0, (pos - 1) * 22.5)


def strip(col) -> Column:
    """Trim outer white space, Unicode aware (Spark's ``trim`` removes spaces only)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def tidy_text(col) -> Column:
    """Trim outer white space (Unicode aware); blank becomes null."""
    t = strip(col)
    return F.when(t != "", t)
