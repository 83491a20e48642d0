"""Local date conversions and month arithmetic that do not depend on the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    date_from_unix_date,
    explode,
    expr,
    floor,
    from_utc_timestamp,
    get,
    lit,
    month,
    pmod,
    sequence,
    split,
    timestamp_seconds,
    to_unix_timestamp,
    trunc,
    unix_seconds,
    when,
    year,
)

SECONDS_PER_DAY = 86_400


def date_literal(day: date) -> Column:
    """Return a date literal. ``lit`` would convert it through the JVM's default time zone and hybrid calendar."""
    return expr(f"DATE'{day.isoformat()}'")


def local_seconds(utc_ts: Column | str, time_zone: str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to wall-clock time in ``time_zone``, as seconds since 1970.

    ``convert_timezone`` resolves both zones for every row, which costs several times more
    than the rest of a scan. ``from_utc_timestamp`` resolves the zone once, and converting through
    epoch seconds keeps the session time zone from affecting the surrounding casts.
    """
    instant = timestamp_seconds(to_unix_timestamp(utc_ts))
    return unix_seconds(from_utc_timestamp(instant, time_zone))


def local_date(utc_ts: Column | str, time_zone: str) -> Column:
    """Convert a UTC timestamp to the local date in ``time_zone``."""
    return date_from_unix_date(
        floor(local_seconds(utc_ts, time_zone) / SECONDS_PER_DAY).cast("int")
    )


def local_time(utc_ts: Column | str, time_zone: str) -> Column:
    """Format a UTC timestamp as the local time of day in ``time_zone`` (``HH:mm:ss``)."""
    seconds = pmod(local_seconds(utc_ts, time_zone), SECONDS_PER_DAY)
    # A lookup in a constant array is several times faster than formatting a timestamp.
    zero_padded = split(lit(" ".join(f"{number:02d}" for number in range(60))), " ")
    hour, minute, second = (
        get(zero_padded, (seconds / unit % 60).cast("int")) for unit in (3600, 60, 1)
    )
    return concat(hour, lit(":"), minute, lit(":"), second)


def truncate_to_month(day: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(day, "month")


def month_index(day: Column | str) -> Column:
    """Return the number of months since January of year 0; the column equivalent of ``periods.month_number``."""
    return year(day) * 12 + month(day) - 1


def month_from_index(index: Column) -> Column:
    return add_months(date_literal(date(1970, 1, 1)), index - 1970 * 12)


def between_dates(day: Column | str, start_date: date, end_date: date) -> Column:
    day = col(day) if isinstance(day, str) else day
    return day.between(date_literal(start_date), date_literal(end_date))


def within_padded_utc_range(ts_col: str, start_date: date, end_date: date) -> Column:
    """Return a UTC range filter for predicate pushdown, padded to cover the local dates in any time zone."""
    lower_bound = start_date - timedelta(days=1)
    upper_bound = end_date + timedelta(days=2)
    return expr(
        f"{ts_col} >= TIMESTAMP_NTZ'{lower_bound}' AND {ts_col} < TIMESTAMP_NTZ'{upper_bound}'"
    )


def ascending_sequence(start: Column, end: Column) -> Column:
    """Return ``start`` through ``end`` inclusive, or null if ``start > end``, where ``sequence`` would descend."""
    return when(start <= end, sequence(start, end))


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per day in the inclusive date range."""
    return explode(ascending_sequence(date_literal(start_date), date_literal(end_date)))
