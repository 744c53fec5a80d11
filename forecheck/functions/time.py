"""Time expressions. Calendar buckets assume a UTC session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def kst_timestamp(date, time) -> Column:
    """Instant of a Korean ``YYYYMMDD`` date and ``HHMM`` time (+09:00); null if impossible."""
    d, t = _col(date), _col(time)
    parsed = F.try_to_timestamp(F.concat(d, t, F.lit("+09:00")), F.lit("yyyyMMddHHmmXXX"))
    return F.when(d.rlike(r"^[0-9]{8}$") & t.rlike(r"^[0-9]{4}$"), parsed)


def lead_hours(target, issued) -> Column:
    """Whole hours from release to target start, floored (30 min after the target gives -1)."""
    diff = F.unix_micros(_col(target)) - F.unix_micros(_col(issued))
    return F.floor(diff / F.lit(HOUR_MICROS)).cast("bigint")


def hour_start(ts) -> Column:
    return F.date_trunc("hour", _col(ts))


def day_start(ts) -> Column:
    return F.date_trunc("day", _col(ts))


def week_start(ts) -> Column:
    """Start of the ISO week (Monday 00:00)."""
    return F.date_trunc("week", _col(ts))


def month_start(ts) -> Column:
    return F.date_trunc("month", _col(ts))


def plus_hours(ts, n) -> Column:
    """``ts`` shifted by ``n`` hours; ``n`` may be an int or an integer Column."""
    hours = F.lit(int(n)) if isinstance(n, int) else _col(n)
    return F.timestamp_micros(F.unix_micros(_col(ts)) + hours.cast("bigint") * F.lit(HOUR_MICROS))


def epoch_seconds(col) -> Column:
    """An epoch-seconds integer as an instant."""
    return F.timestamp_seconds(_col(col))


def local_day_start(epoch, offset_seconds) -> Column:
    """Instant of the local midnight that starts the local date of ``epoch + offset``."""
    local = _col(epoch) + _col(offset_seconds)
    return F.timestamp_seconds(F.floor(local / 86400) * 86400 - _col(offset_seconds))


def hour_buckets(start, finish) -> Column:
    """Array of UTC hour starts that overlap the half-open window [start, finish)."""
    first = hour_start(start)
    last = hour_start(_col(finish) - F.expr("INTERVAL 1 MICROSECOND"))
    return F.when(_col(finish) > _col(start),
                  F.sequence(first, last, F.expr("INTERVAL 1 HOUR")))


def kst_base_hour(ts) -> Column:
    """An instant floored to its Korean hour, as the ``base_date`` (yyyyMMdd) and ``base_time`` (HH00)
    a KMA request for that hour carries."""
    local = F.from_utc_timestamp(_col(ts), "+09:00")
    return F.named_struct(F.lit("base_date"), F.date_format(local, "yyyyMMdd"),
                          F.lit("base_time"), F.concat(F.date_format(local, "HH"), F.lit("00")))


def period_start(ts, period: str = "day") -> Column:
    """Start of the tumbling period containing ``ts``: 'hour', 'day', 'week' (ISO, Monday),
    'month', or a fixed duration such as '6 hours' aligned to the epoch."""
    if period in ("hour", "day", "week", "month", "year"):
        return F.date_trunc(period, _col(ts))
    return F.window(_col(ts), period)["start"]


def period_end(start, period: str = "day") -> Column:
    s = _col(start)
    if period == "hour":
        return plus_hours(s, 1)
    if period == "day":
        return plus_hours(s, 24)
    if period == "week":
        return plus_hours(s, 24 * 7)
    if period == "month":
        return F.add_months(s, 1).cast("timestamp")
    if period == "year":
        return F.add_months(s, 12).cast("timestamp")
    return s + F.expr(f"INTERVAL {period}")
