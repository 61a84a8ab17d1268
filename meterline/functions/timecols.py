"""Time expressions that never depend on the session time zone.

Every instant is handled as whole epoch seconds or microseconds, buckets are
epoch-aligned by integer arithmetic, and weekday labels come from the epoch
day number. That keeps the work inside whole-stage codegen and gives the same
answer in every session zone, daylight-saving transitions included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 86400
_MICROS = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c: Column | str, n: int) -> Column:
    """Integer floor division of a long column, exact for negative values too."""
    c = _col(c)
    return F.call_function("div", c - F.pmod(c, F.lit(n)), F.lit(n))


def wall_seconds(c: Column | str) -> Column:
    """Epoch seconds, rounded down, of a wall time read as UTC.

    On ``TIMESTAMP_NTZ`` input ``unix_timestamp`` ignores the session zone, so
    2025-11-01 00:00:00.999 gives 1761955200 everywhere. A ``TIMESTAMP`` input
    is already an instant and gives its own epoch seconds.
    """
    return F.unix_timestamp(_col(c))


def instant_seconds(c: Column | str) -> Column:
    """Epoch seconds, rounded down, of a ``TIMESTAMP`` instant."""
    return F.unix_seconds(_col(c))


def seconds_to_ts(c: Column | str) -> Column:
    """Epoch seconds to a ``TIMESTAMP`` instant, with no daylight-saving shift; null beyond what one can hold."""
    most = (2**63 - 1) // _MICROS
    return F.timestamp_seconds(F.when(_col(c).between(-most, most), _col(c)))


def bucket_start_seconds(seconds: Column | str, width: int) -> Column:
    """Start, in epoch seconds, of the epoch-aligned bucket of ``width`` seconds."""
    seconds = _col(seconds)
    return seconds - F.pmod(seconds, F.lit(width))


def bucket_start(ts: Column | str, width: int) -> Column:
    """Start of the epoch-aligned bucket of ``width`` seconds holding instant ``ts``."""
    micros = F.unix_micros(_col(ts))
    width_us = width * _MICROS
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width_us)))


def epoch_day(ts: Column | str) -> Column:
    """Days since 1970-01-01 of instant ``ts`` in UTC."""
    return floor_div(F.unix_micros(_col(ts)), DAY_SECONDS * _MICROS).cast("int")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of instant ``ts``."""
    return F.date_from_unix_date(epoch_day(ts))


def weekday_num(ts: Column | str) -> Column:
    """Weekday of the UTC day of ``ts``: 1 for Sunday up to 7 for Saturday."""
    return F.dayofweek(utc_date(ts))


def weekday_name(ts: Column | str) -> Column:
    """English weekday name of the UTC day of ``ts``, such as 'Monday'.

    Formatting a ``DATE`` goes through local midnight and back, so the label
    is the same in every session zone.
    """
    return F.date_format(utc_date(ts), "EEEE")


def utc_wall(ts: Column | str) -> Column:
    """The UTC wall time of instant ``ts`` as a ``TIMESTAMP_NTZ``."""
    micros = F.unix_micros(_col(ts))
    day_us = DAY_SECONDS * _MICROS
    midnight = F.date_from_unix_date(floor_div(micros, day_us).cast("int")).cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.pmod(micros, F.lit(day_us)), midnight)


def utc_text(ts: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Instant ``ts`` written with a datetime ``pattern`` in UTC."""
    return F.date_format(utc_wall(ts), pattern)


def slot_of(ts: Column | str, width_seconds: int) -> Column:
    """Index of the ``width_seconds`` slot holding instant ``ts``: floor(epoch / width)."""
    return floor_div(F.unix_micros(_col(ts)), width_seconds * _MICROS)
