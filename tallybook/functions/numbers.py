"""Money and rate expressions. All rounding uses decimal arithmetic, so floating-point error never affects ties."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, lit, try_divide, when

MONEY_TYPE = "decimal(18,2)"
# Common type for counts, money and rates with four decimal places, for reports that mix them in one column.
METRIC_TYPE = "decimal(18,4)"

_INTEGER_DECIMAL_TYPE = "decimal(19,0)"


def round_to_cents(amount: Column) -> Column:
    """Round the amount half up to cents, treating null as 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TYPE)


def sum_money(amount: Column | str, where: Column | None = None) -> Column:
    """Sum the amounts and round to cents, returning 0 if there are no non-null values."""
    return round_to_cents(F.sum(_value_where(amount, where)))


def sum_counts(count: Column | str, where: Column | None = None) -> Column:
    """Sum partial counts, returning 0 if there are no non-null values."""
    return coalesce(F.sum(_value_where(count, where)), lit(0))


def exact_rate(part: Column, whole: Column) -> Column:
    """Return ``part / whole`` as a decimal rounded half to even to four places; null when ``whole`` is 0."""
    return bround(_safe_divide(part, whole), 4)


def rate(part: Column, whole: Column) -> Column:
    """Return ``exact_rate`` as a double."""
    return exact_rate(part, whole).cast("double")


def whole_mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded half to even to an integer; 0 when ``count`` is 0 or either input is null."""
    return coalesce(bround(_safe_divide(total, count), 0).cast("long"), lit(0))


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change relative to ``abs(previous)``, to one decimal place; null when ``previous`` is 0."""
    return bround(try_divide((current - previous) * 100, F.abs(previous)), 1).cast(
        "decimal(18,1)"
    )


def _safe_divide(part: Column, whole: Column) -> Column:
    return try_divide(
        part.cast(_INTEGER_DECIMAL_TYPE), whole.cast(_INTEGER_DECIMAL_TYPE)
    )


def _value_where(value: Column | str, where: Column | None) -> Column:
    value = col(value) if isinstance(value, str) else value
    return value if where is None else when(where, value)
