"""Backfill of month-to-date KPIs for a range of report dates.

Every ``mtd`` and ``prev_same`` period begins on the first of a month, so each KPI is a running total
from a month start, with a user counted from their first order of that month. The ledger is aggregated
to daily increments once, so the cost does not depend on the number of report dates.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    dayofmonth,
    explode,
    when,
)

from tallybook.functions import billing
from tallybook.functions.dates import between_dates, truncate_to_month
from tallybook.functions.numbers import sum_counts, sum_money
from tallybook.ledger.books import Books
from tallybook.ledger.spells import explode_month_starts
from tallybook.metrics.churn import churn_rate
from tallybook.operators.constants import constant_table, explode_records
from tallybook.operators.reshape import union_all
from tallybook.periods import DAY, Calendar, month_start
from tallybook.rules import PaymentClass

BACKFILLED_PERIODS = ("mtd", "prev_same")

# How far ``prev_same`` can extend into the following month: the longest month's length minus the shortest's.
_MAX_MONTH_OVERFLOW_DAYS = 3


def kpi_history(books: Books, first_report_date: date) -> DataFrame:
    """Return order, user, cash and churn KPIs per report date, from ``first_report_date`` to the current one."""
    calendar = books.calendar
    report_dates = (
        first_report_date + n * DAY
        for n in range((calendar.today - first_report_date).days + 1)
    )
    report_periods = explode_records(
        (
            {
                "report_date": today,
                "period": period.name,
                "month_start": period.start,
                "period_end": period.end,
            }
            for today in report_dates
            for period in map(Calendar(today).period, BACKFILLED_PERIODS)
        ),
        "report_date: date, period: string, month_start: date, period_end: date",
    )
    first_day = month_start(first_report_date, -1)
    increments = union_all(
        [_order_increments(books, first_day), *_churn_increments(books, first_day)]
    )

    is_in_period = col("day") <= col("period_end")
    churn_events = sum_counts("lost", is_in_period)
    churn_base = sum_counts("base")
    return (
        constant_table(books.spark, report_periods)
        .join(increments, "month_start", "left")
        .groupBy("report_date", "period")
        .agg(
            sum_counts("orders", is_in_period).alias("total_transactions"),
            sum_counts("new_users", is_in_period).alias("unique_users"),
            sum_money("cash", is_in_period).alias("cash"),
            churn_events.alias("churn_events"),
            churn_base.alias("churn_base"),
            churn_rate(churn_events, churn_base).cast("double").alias("churn_rate"),
        )
    )


def _order_increments(books: Books, first_day: date) -> DataFrame:
    """Aggregate orders, cash and new users (first order since the month start) per month start and day."""
    settled = books.scoped_between(first_day, books.calendar.yesterday).filter(
        billing.is_settled(books.rules)
    )
    orders = settled.select(
        "user_id",
        "subscribed_date",
        col("subscribed_date").alias("day"),
        when(billing.has_class(PaymentClass.PAID), col("total_amt")).alias("cash"),
    )
    user_keys = ["month_start", "user_id"]
    day_keys = ["month_start", "subscribed_date"]
    totals = (
        _explode_month_starts(orders, first_day, books.calendar)
        .groupingSets(
            [user_keys, day_keys], "month_start", "user_id", "subscribed_date"
        )
        .agg(
            F.min("day").alias("day"),
            count("*").alias("orders"),
            F.sum("cash").alias("cash"),
        )
    )
    is_day_total = col("subscribed_date").isNotNull()
    return totals.groupBy("month_start", "day").agg(
        count("user_id").alias("new_users"),
        sum_counts("orders", is_day_total).alias("orders"),
        sum_money("cash", is_day_total).alias("cash"),
    )


def _churn_increments(books: Books, first_day: date) -> tuple[DataFrame, DataFrame]:
    """Return churned subscription counts per month start and day, and the paying base at each month start."""
    paying = books.standing().filter("ever_paid")
    churned = _explode_month_starts(
        paying.select(col("churn_date").alias("day")), first_day, books.calendar
    )
    base = explode_month_starts(
        paying.filter("active_from IS NOT NULL"), first_day, books.calendar.month_start
    )
    return (
        churned.groupBy("month_start", "day").agg(count("*").alias("lost")),
        base.groupBy("month_start").agg(count("*").alias("base")),
    )


def _explode_month_starts(
    df: DataFrame, first_day: date, calendar: Calendar
) -> DataFrame:
    """Assign each row to its ``day``'s month start, and to the previous one if that month's period can include it."""
    own_month = truncate_to_month("day")
    is_overflow_day = dayofmonth("day") <= _MAX_MONTH_OVERFLOW_DAYS
    starts = when(
        is_overflow_day, array(own_month, add_months(own_month, -1))
    ).otherwise(array(own_month))
    return df.filter(between_dates("day", first_day, calendar.yesterday)).withColumn(
        "month_start", explode(starts)
    )
