"""Elapsed-time arithmetic on zone-less timestamps.

Elapsed days are floored 24-hour periods (60 days 23 hours is 60, not 61), and
minutes keep seconds as fractions. Both work on microsecond differences, which
stay exact where calendar-date differences would round.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000
_EPOCH = _dt.datetime(1970, 1, 1)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_micros(col: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, as bigint."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), _c(col))


def utc_time(col: Column | str) -> Column:
    """The zone-less time in UTC of an instant, whatever the session's time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_c(col)), F.lit(_EPOCH).cast("timestamp_ntz"))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def elapsed_minutes(start: Column | str, end: Column | str) -> Column:
    """Fractional minutes from ``start`` to ``end`` (15 min 30 s is 15.5)."""
    return elapsed_micros(start, end) / F.lit(float(MICROS_PER_MINUTE))


def floor_days_from_micros(micros: Column) -> Column:
    """Whole 24-hour days in a microsecond span, floored."""
    return F.floor(micros / F.lit(float(MICROS_PER_DAY))).cast("bigint")


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour days from ``start`` to ``end``, floored."""
    return floor_days_from_micros(elapsed_micros(start, end))
