"""Single-pass aggregation over the six reporting periods, without a join.

Each row is exploded against the periods, which are embedded in the plan as a literal. A *measure* is an
aggregate expression that selects its rows by comparing their dates with the period bounds. The exploded
rows feed the partial aggregation directly, so only a few rows per task are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tallybook.functions.dates import between_dates, month_index
from tallybook.functions.reuse import memoized
from tallybook.operators.constants import constant_table, explode_records
from tallybook.operators.reshape import alias_columns
from tallybook.periods import Calendar, month_number

Measures = Mapping[str, Column]

_PERIOD_FIELDS = (
    "period: string, period_no: int, period_start: date, period_end: date, "
    "first_month: int, last_month: int, averaged: boolean, unbounded: boolean"
)


def explode_periods(calendar: Calendar) -> Column:
    """Return a generator expression with one row per period. ``first_month`` and ``last_month`` are month indexes."""
    records = (
        {
            "period": period.name,
            "period_no": period_no,
            "period_start": period.start,
            "period_end": period.end,
            "first_month": month_number(period.start),
            "last_month": month_number(period.end),
            "averaged": period.averaged,
            "unbounded": period.start == date.min,
        }
        for period_no, period in enumerate(calendar.periods)
    )
    return explode_records(records, _PERIOD_FIELDS)


def in_period(day: str) -> Column:
    """Return whether ``day``, a column name or SQL expression, falls within the current row's period."""
    return expr(f"{day} BETWEEN period_start AND period_end")


@memoized
def in_each_period(day: str, calendar: Calendar) -> list[Column]:
    """Return one boolean column per period, in calendar order, that is true if the period contains ``day``."""
    return [between_dates(day, period.start, period.end) for period in calendar.periods]


def period_mask(flags: Iterable[Column]) -> Column:
    """Pack one flag per period into an integer bitmask, so that ``bit_or`` can aggregate all periods at once."""
    return sum(
        when(flag, 1 << period_no).otherwise(0) for period_no, flag in enumerate(flags)
    )


def mask_includes_period(mask_col: str) -> Column:
    """Return whether the given ``period_mask`` column has the bit set for the current row's period."""
    return expr(f"bit_get({mask_col}, period_no) = 1")


def count_snapshot_days(first_seen: Column) -> Column:
    """Return a measure that counts the snapshot days over which a period's base population is averaged.

    A short period has one snapshot day, and an averaged period has one per month. An unbounded period
    starts in the month of the earliest ``first_seen``.
    """
    first_month = when(col("unbounded"), month_index(first_seen)).otherwise(
        col("first_month")
    )
    return F.max(
        when(col("averaged"), col("last_month") - first_month + 1).otherwise(1)
    )


def tag_periods(df: DataFrame, calendar: Calendar, day: str) -> DataFrame:
    """Return each row once per period that contains its ``day``, with ``period`` as the first column."""
    return (
        df.select("*", explode_periods(calendar))
        .filter(in_period(day))
        .select("period", *df.columns)
    )


def aggregate_by_period(
    df: DataFrame,
    calendar: Calendar,
    measures: Measures,
    *,
    by: Sequence[str] = (),
    groups: Column | None = None,
) -> DataFrame:
    """Aggregate to one row per period and group, with one column per measure.

    A null-filled placeholder row is added for each expected group, so empty groups and periods still appear
    in the result. Measures must therefore count a column or a condition, never ``count('*')``.

    Args:
        by: Grouping columns.
        groups: A generator expression for the groups that must appear. If omitted, groups come from the data.
    """
    if groups is not None or not by:
        placeholder_df = (
            constant_table(df.sparkSession)
            if groups is None
            else constant_table(df.sparkSession, groups)
        )
        df = df.unionByName(placeholder_df, allowMissingColumns=True)
    return (
        df.select("*", explode_periods(calendar))
        .groupBy(*by, "period")
        .agg(*alias_columns(measures))
    )
