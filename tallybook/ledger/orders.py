"""Order classification.

An order's label depends on its subscription's full history, and orders can be heavily skewed toward
one subscription. History is therefore never computed with a window partitioned by subscription: it is
aggregated to one row, which benefits from map-side partial aggregation, and joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from tallybook.functions import billing, devices
from tallybook.functions.conditions import is_true
from tallybook.functions.dates import local_date, local_time
from tallybook.functions.numbers import round_to_cents
from tallybook.functions.reuse import memoized
from tallybook.operators.joins import lookup
from tallybook.operators.reshape import alias_columns
from tallybook.periods import Calendar
from tallybook.rules import Rules

# Subscription columns joined onto each ledger row.
ACCOUNT_COLUMNS = ("subscription_id", "user_id", "plan_id", "paid_till", "end_date")
# Per-subscription order aggregates used to label each ledger row.
HISTORY_COLUMNS = ("first_settled_ts", "first_charge_ts", "is_qa")


def history_aggregates(
    rules: Rules, condition: Column | None = None
) -> dict[str, Column]:
    """Return ``HISTORY_COLUMNS`` aggregates over a subscription's orders, optionally filtered by ``condition``."""
    is_included = lit(True) if condition is None else condition
    order_ts = col("order_ts")
    is_settled = is_included & billing.is_settled(rules)
    return {
        "first_settled_ts": F.min(when(is_settled, order_ts)),
        "first_charge_ts": F.min(when(is_settled & billing.is_charged(), order_ts)),
        "is_qa": is_true(bool_or(is_included & billing.has_qa_mark(rules))),
    }


def order_histories(orders: DataFrame, rules: Rules) -> DataFrame:
    """Compute the ``HISTORY_COLUMNS`` for every subscription with an order."""
    return orders.groupBy("subscription_id").agg(
        *alias_columns(history_aggregates(rules))
    )


def first_order_times(orders: DataFrame, rules: Rules) -> DataFrame:
    """Return ``first_settled_ts`` and ``first_charge_ts`` for each subscription with a settled order."""
    return (
        orders.filter(billing.is_settled(rules))
        .groupBy("subscription_id")
        .agg(
            F.min("order_ts").alias("first_settled_ts"),
            F.min(when(billing.is_charged(), col("order_ts"))).alias("first_charge_ts"),
        )
    )


def qa_subscriptions(orders: DataFrame, rules: Rules) -> DataFrame:
    """Return the subscriptions that have a QA marker on any order, with ``is_qa`` set to true."""
    return (
        orders.filter(billing.has_qa_mark(rules))
        .groupBy("subscription_id")
        .agg(lit(True).alias("is_qa"))
    )


def label_orders(orders: DataFrame, rules: Rules) -> DataFrame:
    """Add ``subscription_type`` to billing orders, which must include each subscription's full history."""
    joined = lookup(
        orders,
        first_order_times(orders, rules),
        "subscription_id",
        "left",
        spread_by=["order_identifier"],
        max_table_rows=orders.count(),
    )
    return joined.select(
        *orders.columns, billing.order_type().alias("subscription_type")
    )


def label_devices(orders: DataFrame) -> DataFrame:
    """Add ``device_type``, ``platform`` and ``platform_label`` to billing orders."""
    device = col("device_type")
    platform_columns = {
        "platform": devices.platform(device),
        "platform_label": devices.platform_label(device),
    }
    return orders.withColumn("device_type", devices.device_type()).withColumns(
        platform_columns
    )


def with_access_status(
    subscriptions: DataFrame, calendar: Calendar, rules: Rules
) -> DataFrame:
    """Add ``paid_till`` and ``end_date`` as local dates, plus ``access_end`` and ``curr_status``, to subscriptions."""
    date_columns, status_columns = _access_columns(calendar, rules)
    return subscriptions.withColumns(date_columns).withColumns(status_columns)


def reported_plans(plans: DataFrame, rules: Rules) -> DataFrame:
    """Filter plans to the reported product, if one is set, and add ``plan_segment``."""
    if rules.product is not None:
        plans = plans.filter(col("product") == rules.product)
    segment = billing.plan_segment(col("subscription_name"), col("duration"))
    return plans.select(
        "plan_id", "subscription_name", "duration", segment.alias("plan_segment")
    )


def labels(rules: Rules) -> list[Column]:
    """Return ``subscription_type`` and ``scope`` for an order joined to its subscription, plan and history."""
    return [
        billing.order_type().alias("subscription_type"),
        billing.scope(rules).alias("scope"),
    ]


@memoized
def ledger_columns(calendar: Calendar, rules: Rules) -> dict[str, Column]:
    """Return the derived ledger columns for an order joined to its subscription, plan and history."""
    duration = col("duration")
    return {
        "subscription_amt": col("price"),
        "refund_amount": round_to_cents(col("refund_amount")),
        "mrr_amount": billing.monthly_amount(
            yearly=duration == "Yearly", monthly=duration == "Monthly"
        ),
        "trial_check": billing.payment_class(),
        "subscribed_date": local_date("order_ts", rules.time_zone),
        "subscribed_time": local_time("order_ts", rules.time_zone),
        "refund_date": local_date("refund_ts", rules.time_zone),
        "curr_status": billing.current_status(billing.access_end(), calendar),
        "subscription_type": billing.order_type(),
        "device_type": devices.device_type(),
        "platform": devices.platform(devices.device_type()),
        "ever_paid": billing.has_ever_paid(),
    }


@memoized
def _access_columns(
    calendar: Calendar, rules: Rules
) -> tuple[dict[str, Column], dict[str, Column]]:
    time_zone = rules.time_zone
    access_end = billing.access_end()
    return (
        {
            "paid_till": local_date("paid_till_ts", time_zone),
            "end_date": local_date("end_ts", time_zone),
        },
        {
            "access_end": access_end,
            "curr_status": billing.current_status(access_end, calendar),
        },
    )
