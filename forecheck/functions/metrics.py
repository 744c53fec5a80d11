"""Replaceable accuracy metrics and the aggregates used for zone means.

A metric is a function ``(forecast: Column, observed: Column) -> aggregate Column``.
Each counts a pair only when both sides are non-null and gives null with no pairs,
so scoring stays a single JVM-side aggregation with no Python per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Metric = Callable[[Column, Column], Column]

# Mean resultant vectors shorter than this have no defined direction.
CALM_VECTOR = 1e-9


def _both(f: Column, o: Column) -> Column:
    return f.isNotNull() & o.isNotNull()


def mean_absolute_error(f: Column, o: Column) -> Column:
    return F.avg(F.when(_both(f, o), F.abs(f - o)))


def bias(f: Column, o: Column) -> Column:
    return F.avg(F.when(_both(f, o), f - o))


def root_mean_squared_error(f: Column, o: Column) -> Column:
    return F.sqrt(F.avg(F.when(_both(f, o), F.pow(f - o, 2))))


def angular_error(f: Column, o: Column) -> Column:
    """Mean smallest angle between two directions in degrees, |((f - o + 180) mod 360) - 180|."""
    return F.avg(F.when(_both(f, o), F.abs(F.pmod(f - o + 180, F.lit(360.0)) - 180)))


def brier_score(f: Column, o: Column) -> Column:
    """Mean squared difference of probabilities (Brier 1950)."""
    return F.avg(F.when(_both(f, o), F.pow(f - o, 2)))


def match_share(f: Column, o: Column) -> Column:
    """Share of pairs whose two texts are equal."""
    return F.avg(F.when(_both(f, o), (f == o).cast("double")))


def within(tolerance: float) -> Metric:
    """Share of pairs within ``tolerance`` of each other."""
    def metric(f: Column, o: Column) -> Column:
        return F.avg(F.when(_both(f, o), (F.abs(f - o) <= tolerance).cast("double")))
    return metric


def pair_count(f: Column, o: Column) -> Column:
    return F.count(F.when(_both(f, o), F.lit(1)))


# Default metric per measure.
DEFAULT_METRICS: dict[str, Metric] = {
    "precipitation_mm": mean_absolute_error,
    "main_desc": match_share,
    "sub_desc": match_share,
    "temp_c": mean_absolute_error,
    "wind_speed_ms": mean_absolute_error,
    "wind_dir_deg": angular_error,
    "precipitation_prob": brier_score,
    "uv_index": mean_absolute_error,
}


def circular_mean_parts(deg: Column, prefix: str) -> list[Column]:
    """Partial sums for a circular mean; combine them with :func:`circular_mean`."""
    r = F.radians(deg)
    return [F.avg(F.sin(r)).alias(f"{prefix}_sin"), F.avg(F.cos(r)).alias(f"{prefix}_cos")]


def circular_mean(sin_mean: Column, cos_mean: Column) -> Column:
    """Direction of the mean unit vector in [0, 360); null when the vectors cancel."""
    deg = F.pmod(F.degrees(F.atan2(sin_mean, cos_mean)), F.lit(360.0))
    deg = F.when(deg >= 360.0, deg - 360.0).otherwise(deg)
    length = F.sqrt(sin_mean * sin_mean + cos_mean * cos_mean)
    return F.when(length >= CALM_VECTOR, deg)


def most_frequent(col: Column) -> Column:
    """Most frequent non-null value; ties go to the smallest."""
    return F.mode(col, deterministic=True)


def share_text(share: Column) -> Column:
    """A share as text with four decimals (half-even rounding)."""
    return F.when(share.isNotNull(), F.format_string("%.4f", F.bround(share, 4)))
