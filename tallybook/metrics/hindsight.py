"""Point-in-time KPIs for past report dates, alongside the values restated from the current tables.

Renewals, upgrades and refunds update rows in place, so history is restated every day. Rerunning the report for
each date and basis would scan and classify the orders dozens of times. Instead, each (report date, basis) pair is
a *view*, and every row carries the range of views it is visible in. All views share a single scan of the orders.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    date_add,
    inline,
    lit,
    when,
)

from tallybook.functions import billing
from tallybook.functions.conditions import is_true
from tallybook.functions.dates import date_literal, local_date, month_index
from tallybook.functions.numbers import round_to_cents, sum_money
from tallybook.ledger.as_known import first_visible_cutoff_index, subscriptions_as_of
from tallybook.ledger.books import SourceBooks
from tallybook.ledger.orders import with_access_status
from tallybook.metrics.churn import churn_rate
from tallybook.operators.constants import nested_literal, constant_table
from tallybook.operators.joins import get_shuffle_partitions
from tallybook.operators.periodic import in_period
from tallybook.operators.reshape import alias_columns, union_all
from tallybook.periods import Calendar, month_start
from tallybook.rules import Rules

BASES = AS_KNOWN, RESTATED = "as_known", "restated"
# Time of day (UTC) at which the daily report takes its extract.
REFRESH_TIME = time(11)

_VIEW_FIELDS = (
    "view int, report_date date, basis string, period_start date, period_end date"
)
_ACCRUAL_MONTHS = 11
# Target number of (subscription, view) pairs that one task aggregates in memory.
_FACTS_PER_TASK = 400_000


def kpis_as_known(
    books: SourceBooks,
    changes: DataFrame,
    renewals: DataFrame,
    report_dates: Iterable[date],
    refresh_time: time = REFRESH_TIME,
) -> DataFrame:
    """Return active subscriptions and month-to-date churn, trial and revenue KPIs per report date, on both ``BASES``.

    The 'as_known' basis uses the tables as of each date's ``refresh_time``, which ``ledger.as_known`` reconstructs
    from the ``changes`` log and the ``renewals`` archive. Order classification and scope filters are reevaluated for
    each view. The result contains no nulls.
    """
    days = sorted(set(report_dates))
    rules = books.rules
    if not days:
        raise ValueError("name at least one report date")
    cutoffs = [datetime.combine(day, refresh_time) for day in days]
    last_view = lit(2 * len(days) - 1)
    views = _views(days)

    current = books.source_subscriptions.withColumns(
        {"since": lit(len(days)), "until": last_view}
    )
    states = union_all([subscriptions_as_of(changes, renewals, cutoffs), current])
    states = with_access_status(states, books.calendar, rules)
    states = states.select(
        "subscription_id", "since", "until", "plan_id", "paid_till", "access_end"
    )
    orders = _aggregate_order_groups(books.source_orders, cutoffs, rules).withColumn(
        "until", last_view
    )
    # Repartition before exploding rows into their views, so the aggregation needs no further shuffle.
    # Set the partition count explicitly: Spark would size it by shuffle bytes, which ignore the fan-out.
    num_tasks = math.ceil(
        books.source_subscriptions.count() * len(BASES) * len(days) / _FACTS_PER_TASK
    )
    visible = union_all([orders, states]).repartition(
        max(num_tasks, get_shuffle_partitions(orders)), "subscription_id"
    )
    visible = visible.select(
        "*", inline(F.slice(views, col("since") + 1, col("until") - col("since") + 1))
    )
    facts = visible.groupBy("subscription_id", "view").agg(
        *alias_columns(_subscription_fact_aggregates())
    )

    scoped = books.joins.by_plan(facts, books.plans).filter(billing.is_in_scope(rules))
    view_facts = scoped.select(
        *scoped.drop("view").columns, inline(F.slice(views, col("view") + 1, 1))
    )
    padded_facts = union_all([view_facts, constant_table(books.spark, inline(views))])
    return padded_facts.groupBy("report_date", "basis").agg(
        *alias_columns(_kpis(rules))
    )


def _views(days: Sequence[date]) -> Column:
    """Build an array literal of views: the as-known view of each report date in order, then the restated ones."""
    view_specs = [
        (day, basis, Calendar(day).period("mtd")) for basis in BASES for day in days
    ]
    records = [
        {
            "view": index,
            "report_date": day,
            "basis": basis,
            "period_start": period.start,
            "period_end": period.end,
        }
        for index, (day, basis, period) in enumerate(view_specs)
    ]
    return nested_literal(records, f"array<struct<{_VIEW_FIELDS}>>")


def _aggregate_order_groups(
    orders: DataFrame, cutoffs: Sequence[datetime], rules: Rules
) -> DataFrame:
    """Pre-aggregate orders that all views treat alike, so rows per subscription are bounded by the date range."""
    first_day = date_literal(month_start(cutoffs[0].date(), -_ACCRUAL_MONTHS))
    order_ts = col("order_ts")

    def local_date_if_recent(utc_column: str) -> Column:
        day = local_date(utc_column, rules.time_zone)
        return when(day >= first_day, day)

    group_keys = {
        "since": first_visible_cutoff_index("order_ts", cutoffs),
        "refund_since": first_visible_cutoff_index("refund_ts", cutoffs),
        "subscribed_date": local_date_if_recent("order_ts"),
        "refund_date": local_date_if_recent("refund_ts"),
        "is_settled": billing.is_settled(rules),
        "is_cancelled": billing.is_cancelled(rules),
    }
    return orders.groupBy("subscription_id", *alias_columns(group_keys)).agg(
        F.min(order_ts).alias("first_settled_ts"),
        F.min(when(billing.is_fully_discounted(), order_ts)).alias("first_waived_ts"),
        F.min(when(billing.is_charged(), order_ts)).alias("first_charge_ts"),
        bool_or(billing.has_qa_mark(rules)).alias("is_qa"),
        sum_money("total_amt", billing.is_charged()).alias("charged"),
        sum_money("refund_amount", col("refund_amount") > 0).alias("refunded"),
    )


def _subscription_fact_aggregates() -> dict[str, Column]:
    """Return the aggregates for one (subscription, view) group: a single state row plus its order groups."""
    is_refund_visible = col("refund_since") <= col("view")
    is_settled = col("is_settled") | (col("is_cancelled") & ~is_refund_visible)
    first_month = month_index("period_start") - _ACCRUAL_MONTHS
    last_month = month_index("period_end")
    first_ts_columns = ("first_settled_ts", "first_waived_ts", "first_charge_ts")
    return {
        **{name: F.max(name) for name in ("plan_id", "paid_till", "access_end")},
        **{name: F.min(when(is_settled, col(name))) for name in first_ts_columns},
        "is_qa": is_true(bool_or(col("is_qa") & is_refund_visible)),
        "charged": sum_money("charged", is_settled & in_period("subscribed_date")),
        "accruing": sum_money(
            "charged",
            is_settled
            & month_index("subscribed_date").between(first_month, last_month),
        ),
        "refunded": sum_money("refunded", is_refund_visible & in_period("refund_date")),
    }


def _kpis(rules: Rules) -> dict[str, Column]:
    """Return the KPI aggregates over one view's in-scope subscription facts."""
    start = col("period_start")
    end = col("period_end")
    report_date = col("report_date")
    first_day = local_date("first_settled_ts", rules.time_zone)
    access_end = col("access_end")
    has_paid = billing.has_ever_paid()
    is_trial = col("first_waived_ts") == col("first_settled_ts")
    first_paid_date = when(has_paid, local_date("first_charge_ts", rules.time_zone))
    trial_end = coalesce(
        first_paid_date, "paid_till", date_add(first_day, rules.default_trial_days)
    )
    churn_events = count_if(has_paid & in_period("access_end"))
    churn_base = count_if(has_paid & (first_day < start) & (access_end >= start))
    yearly = billing.is_yearly()
    return {
        "active": count_if((first_day < report_date) & (access_end >= report_date)),
        "churn_events": churn_events,
        "churn_base": churn_base,
        "churn_rate": churn_rate(churn_events, churn_base).cast("double"),
        "trials_ended": count_if(is_trial & trial_end.between(start, end)),
        "trials_converted": count_if(is_trial & first_paid_date.between(start, end)),
        "cash": sum_money("charged", has_paid),
        "mrr": round_to_cents(
            sum_money("charged", has_paid & ~yearly)
            + sum_money("accruing", has_paid & yearly) / 12
        ),
        "refunds": sum_money("refunded"),
    }
