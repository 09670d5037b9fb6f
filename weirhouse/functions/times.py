"""Date and time expressions. Dates and intervals use UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    dayofmonth,
    lit,
    month,
    pmod,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
    when,
    year,
)

# Scheduled interval between collector runs.
COLLECTION_INTERVAL = timedelta(minutes=10)

# Default as-of date for age calculations. Fixed so that runs are reproducible.
REPORT_DAY = date(2025, 3, 31)

_DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide, rounding towards negative infinity. Exact for all 64-bit integers."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def slot_number(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the tumbling window containing ``timestamp``, counted from the epoch."""
    return floor_div(unix_micros(timestamp), to_micros(duration))


def slot_start(slot: Column, duration: timedelta) -> Column:
    """Return the start timestamp of the window with the given ``slot_number``."""
    return timestamp_micros(slot * to_micros(duration))


def floor_to(timestamp: Column, duration: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its tumbling window of length ``duration``."""
    return slot_start(slot_number(timestamp, duration), duration)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(slot_number(timestamp, _DAY).cast("int"))


def day_end(day: date) -> Column:
    """Return the exclusive end of a UTC day. Comparisons with it support predicate pushdown."""
    return slot_start(unix_date(lit(day)).cast("long") + 1, _DAY)


def within_days(timestamp: Column, first_day: date, last_day: date) -> Column:
    """Check whether ``timestamp`` falls within an inclusive range of UTC dates."""
    return (timestamp >= day_end(first_day - _DAY)) & (timestamp < day_end(last_day))


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def age(birth_date: Column, as_of: date) -> Column:
    """Return the age in completed years on ``as_of``, or null if ``birth_date`` is later."""
    before_birthday = (
        month(birth_date) * 100 + dayofmonth(birth_date) > as_of.month * 100 + as_of.day
    )
    return when(
        birth_date <= lit(as_of),
        as_of.year - year(birth_date) - before_birthday.cast("int"),
    )
