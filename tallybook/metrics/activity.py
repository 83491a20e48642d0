"""Current and historical active subscription metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_sub, lit, when

from tallybook.functions import billing
from tallybook.functions.conditions import is_true
from tallybook.functions.dates import date_literal, explode_date_range, local_date
from tallybook.functions.numbers import sum_counts
from tallybook.functions.text import label_to_column_name
from tallybook.ledger.books import Books, SourceBooks
from tallybook.ledger.orders import first_order_times
from tallybook.ledger.spells import explode_month_starts
from tallybook.operators.constants import (
    constant_table,
    explode_dates,
    explode_labels,
    explode_records,
)
from tallybook.operators.periodic import Measures
from tallybook.operators.reshape import explode_rows, alias_columns
from tallybook.periods import DAY, Calendar, month_name, month_start, month_starts
from tallybook.rules import FREE_PLAN, FREE_SEGMENT

TRIALS_BUCKET = "Trials"
ACTIVE_COLUMNS = ("active_now", "active_at_month_start")


def active_conditions(calendar: Calendar) -> dict[str, Column]:
    """Return the predicates over subscription facts that define the two active counts."""
    return {
        "active_now": billing.is_active_now(col("access_end"), calendar),
        "active_at_month_start": col("active_at_month_start"),
    }


def active_measures(calendar: Calendar) -> Measures:
    """Return active-count aggregates over subscription facts, as of the report date regardless of period."""
    return {
        name: count_if(condition)
        for name, condition in active_conditions(calendar).items()
    }


def active_subscribers(books: Books) -> DataFrame:
    """Return one row with the number of subscriptions active now and at the start of the month."""
    return books.subscriptions.agg(*alias_columns(active_measures(books.calendar)))


def active_snapshots(books: Books, first: date | None = None) -> DataFrame:
    """Return one row per month start and subscription active on the previous day.

    Snapshots run from ``first`` (default: January) through the current month.
    """
    calendar = books.calendar
    active = explode_month_starts(
        books.spells,
        first or calendar.year_start,
        calendar.month_start,
        "snapshot_date",
    )
    return active.select(
        "snapshot_date", "subscription_id", "user_id", "plan_segment", "paid_till"
    )


def active_at_month_ends(books: Books) -> DataFrame:
    """Return one row per past month end and active subscription, with its access end and plan as of that date."""
    calendar = books.calendar
    active = explode_month_starts(
        books.spells, month_start(calendar.history_start, 1), calendar.month_start
    )
    return active.select(
        date_sub("month_start", 1).alias("check_date"),
        "subscription_id",
        "access_end",
        "plan_segment",
    )


def active_in_buckets(books: Books, first: date, last: date) -> DataFrame:
    """Return the spells active on the day before each ``month_start`` from ``first`` to ``last``, with a ``bucket``.

    The bucket is the current segment, or 'Trials' for a trial still unpaid at that date. Unpaid trials
    are evaluated on their Trial orders only, which also determine their ``access_end``.
    """
    on_trial = col("has_trial") & ~is_true(col("first_paid_date") < col("month_start"))
    bucket_columns = {
        "bucket": when(on_trial, TRIALS_BUCKET).otherwise(col("current_segment")),
        "access_end": when(on_trial, col("trial_access_end")).otherwise(
            col("access_end")
        ),
    }
    return (
        explode_month_starts(books.spells, first, last)
        .withColumns(bucket_columns)
        .filter("access_end >= month_start")
    )


def active_by_plan(books: Books) -> DataFrame:
    """Count active subscriptions at each month start of the year by current segment, with unpaid trials separate."""
    months = month_starts(
        date(books.calendar.yesterday.year, 1, 1), books.calendar.month_start
    )
    month_spine = constant_table(books.spark, explode_dates("month_start", months))
    active = active_in_buckets(books, months[0], months[-1])
    buckets = (FREE_SEGMENT, TRIALS_BUCKET, *books.rules.paid_segments)
    return (
        active.unionByName(month_spine, allowMissingColumns=True)
        .groupBy("month_start")
        .agg(
            *_count_by_label(col("bucket"), buckets),
            count("bucket").alias("total_active"),
        )
    )


def daily_active_series(books: Books) -> DataFrame:
    """Count active, started and ended subscriptions for each day of history and tracked segment.

    Each spell emits +1 on its start date and -1 on its end date, and a running sum over the daily
    totals gives the active count. This takes two rows per spell regardless of its duration.
    """
    first = books.calendar.history_start
    last = books.calendar.yesterday
    deltas = explode_rows(
        [
            {"day": col("active_from"), "step": lit(1)},
            {"day": col("active_to"), "step": lit(-1)},
        ]
    )
    changes = books.spells.select("subscription_id", "plan_segment", deltas).filter(
        col("day") <= date_literal(last)
    )
    if not books.has_single_spells:
        # Net out back-to-back spells so the transition is not counted as a start or an end.
        changes = changes.groupBy("subscription_id", "plan_segment", "day").agg(
            F.sum("step").alias("step")
        )
    date_spine = constant_table(
        books.spark,
        explode_date_range(first, last).alias("day"),
        explode_labels("plan_segment", books.rules.segments),
    )
    delta = col("step")
    daily = (
        changes.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("day", "plan_segment")
        .agg(
            count_if(delta > 0).alias("started"),
            count_if(delta < 0).alias("ended"),
            sum_counts(delta).alias("net"),
        )
    )
    running_total = F.sum("net").over(Window.partitionBy("plan_segment").orderBy("day"))
    series = daily.select(
        "day", "plan_segment", running_total.alias("active"), "started", "ended"
    )
    return series.filter(col("day") >= date_literal(first))


def recent_check_dates(calendar: Calendar, months: int = 9) -> dict[date, str]:
    """Return labelled check dates: the day before each of the last ``months`` month starts, plus yesterday.

    Each month end is labelled with the month that follows it.
    """
    starts = month_starts(month_start(calendar.today, 1 - months), calendar.today)
    latest = calendar.yesterday
    return {
        **{start - DAY: f"{month_name(start)} {start.year}" for start in starts},
        latest: f"{month_name(latest)} {latest.day} {latest.year}",
    }


def active_by_check_date(
    books: SourceBooks, check_dates: Mapping[date, str]
) -> DataFrame:
    """Count active subscriptions by plan on each labelled date, directly from the source tables.

    This matches the billing system's view: no product, QA or segment filter applies, and a
    subscription counts from its creation date. Dates with no active subscriptions are omitted.
    """
    rules = books.rules
    first_orders = first_order_times(books.source_orders, rules)
    subscriptions = books.joins.by_plan(books.access, books.source_plans).join(
        first_orders, "subscription_id", "left"
    )
    plan_name = col("subscription_name")
    duration = col("duration")
    is_tracked = plan_name.isin(*rules.paid_plans) & duration.isin(
        *rules.billing_cycles
    )
    enriched = subscriptions.select(
        "subscription_name",
        "access_end",
        when(is_tracked, billing.plan_segment(plan_name, duration)).alias(
            "paid_segment"
        ),
        local_date("created_ts", rules.time_zone).alias("created"),
        local_date("first_charge_ts", rules.time_zone).alias("first_paid_date"),
    )
    dates = explode_records(
        (
            {"month_label": label, "check_date": day}
            for day, label in check_dates.items()
        ),
        "month_label: string, check_date: date",
    )
    active = enriched.select("*", dates).filter(
        "created <= check_date AND check_date < access_end"
    )
    has_paid = is_true(col("first_paid_date") <= col("check_date"))
    return active.groupBy("month_label", "check_date").agg(
        count_if(billing.is_free_plan()).alias(label_to_column_name(FREE_SEGMENT)),
        *_count_by_label(when(has_paid, col("paid_segment")), rules.paid_segments),
        count_if(~billing.is_free_plan() & ~has_paid).alias("trial"),
        count_if(~plan_name.isin(FREE_PLAN, *rules.paid_plans)).alias("other"),
        count("*").alias("total_active"),
    )


def _count_by_label(column: Column, labels: Sequence[str]) -> list[Column]:
    return [
        count_if(column == label).alias(label_to_column_name(label)) for label in labels
    ]
