"""Exact distinct counts of users and subscriptions per period.

Unlike flow metrics, distinct counts are not additive across days. The subscription facts already record the periods
in which each subscription ordered, so subscriptions need only a plain count and users one extra small aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, count_if, expr, isnotnull, lit, when

from tallybook.functions import billing
from tallybook.functions.numbers import sum_counts
from tallybook.ledger.books import Books
from tallybook.operators.constants import explode_labels
from tallybook.operators.periodic import (
    Measures,
    in_each_period,
    mask_includes_period,
    aggregate_by_period,
    period_mask,
)
from tallybook.operators.reshape import explode_rows
from tallybook.periods import PERIOD_NAMES
from tallybook.rules import OrderType

COUNT_COLUMNS = ("unique_users", "unique_subs", "total_transactions")


def ordering_measures() -> Measures:
    """Return measures over subscription facts that count subscriptions with an order, a renewal or a paid renewal."""
    return {
        "unique_subs": count_if(expr("orders_in[period_no] > 0")),
        "renewing_subs": count_if(mask_includes_period("renewed_in")),
        "paid_renewals": count_if(mask_includes_period("paid_renewal_in")),
    }


def unique_users(books: Books, by: Sequence[str] = ()) -> DataFrame:
    """Count distinct users with a clean order per period."""
    order_mask = period_mask(
        expr(f"orders_in[{period_index}] > 0")
        for period_index in range(len(PERIOD_NAMES))
    )
    users = (
        books.subscriptions_by("user_id", *by)
        .groupBy("user_id", *by)
        .agg(bit_or(order_mask).alias("ordered_in"))
    )
    measures = {
        "unique_users": count_if(
            isnotnull("user_id") & mask_includes_period("ordered_in")
        )
    }
    return aggregate_by_period(users, books.calendar, measures, by=by)


def subscription_counts(books: Books) -> DataFrame:
    """Count distinct users, distinct subscriptions and clean orders per period."""
    measures = {
        **ordering_measures(),
        "total_transactions": sum_counts(expr("orders_in[period_no]")),
    }
    counts = aggregate_by_period(books.subscriptions, books.calendar, measures)
    return unique_users(books).join(counts, "period").select("period", *COUNT_COLUMNS)


def paid_renewals(books: Books) -> DataFrame:
    """Count distinct subscriptions with a paid renewal per period."""
    return aggregate_by_period(
        books.subscriptions, books.calendar, ordering_measures()
    ).select("period", "paid_renewals")


def segment_renewals(books: Books) -> DataFrame:
    """Count distinct subscriptions with a paid or unpaid renewal per period and tracked segment."""
    by = ["plan_segment"]
    segments = explode_labels("plan_segment", books.rules.segments)
    counts = aggregate_by_period(
        books.subscriptions_by(*by),
        books.calendar,
        ordering_measures(),
        by=by,
        groups=segments,
    )
    return counts.select(*by, "period", col("renewing_subs").alias("renewals"))


def distinct_subscriptions_by(books: Books) -> DataFrame:
    """Count distinct subscriptions by lifecycle type, and new ones by platform and device, to validate order counts."""
    is_new = billing.has_type(OrderType.NEW)
    dimension_filters = {
        "subscription_type": lit(True),
        "platform": is_new,
        "device_type": is_new,
    }
    dimension_rows = explode_rows(
        {"dimension": lit(name), "dimension_value": when(condition, col(name))}
        for name, condition in dimension_filters.items()
    )
    by = ("dimension", "dimension_value")
    subscriptions = (
        books.clean.select("subscription_id", "subscribed_date", dimension_rows)
        .filter(isnotnull("dimension_value"))
        .groupBy("subscription_id", *by)
        .agg(
            bit_or(
                period_mask(in_each_period("subscribed_date", books.calendar))
            ).alias("ordered_in")
        )
    )
    counts = aggregate_by_period(
        subscriptions,
        books.calendar,
        {"unique_subs": count_if(mask_includes_period("ordered_in"))},
        by=by,
    )
    return counts.filter("unique_subs > 0").select("period", *by, "unique_subs")
