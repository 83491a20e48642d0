"""Access spells: the date intervals during which a subscription was active.

A spell is the half-open interval from ``active_from`` (inclusive) to ``active_to`` (exclusive). The spells
of one subscription never overlap, so the number of spells covering a date equals the number of active
subscriptions, and any number of dates can be evaluated in one pass over the ledger.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    greatest,
    last,
    lead,
    least,
    lit,
    struct,
    when,
)

from tallybook.functions import billing
from tallybook.functions.dates import (
    date_literal,
    month_from_index,
    month_index,
    ascending_sequence,
)
from tallybook.periods import month_number
from tallybook.rules import OrderType, PaymentClass, Rules, Status


def single_spell_bounds() -> dict[str, Column]:
    """Return the spell bounds for a subscription with the same access dates on every order, or nulls if it is empty."""
    start = col("first_order_date")
    end = col("access_end")
    return {
        "active_from": when(start < end, start),
        "active_to": when(start < end, end),
    }


def with_single_spell(facts: DataFrame) -> DataFrame:
    """Add ``single_spell_bounds`` to facts, plus the other columns that ``spells_from_ledger`` returns."""
    trial_end = when(col("has_trial"), col("access_end"))
    return facts.withColumns(
        single_spell_bounds()
        | {"current_segment": col("plan_segment"), "trial_access_end": trial_end}
    )


def spells_from_ledger(
    clean_ledger: DataFrame, rules: Rules, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Build point-in-time spells from a ledger whose access dates vary by order.

    Each spell uses only the orders known at its start. ``user_id``, ``plan_segment``, ``paid_till`` and
    ``access_end`` are as of the spell, as is ``trial_access_end``, which uses only Trial rows. ``ever_paid``,
    ``first_paid_date``, ``has_trial`` and ``current_segment`` describe the whole subscription.

    Orders are first aggregated to one row per day, so window partition size is bounded by the number
    of calendar days, regardless of how many orders a subscription has.
    """
    order_date = col("subscribed_date")
    is_trial = billing.has_type(OrderType.TRIAL)
    access_dates = {
        name: when(order_date.isNotNull(), column)
        for name, column in _access_dates(rules).items()
    }
    access_dates |= {
        f"trial_{name}": when(is_trial, column) for name, column in access_dates.items()
    }
    daily_orders = clean_ledger.groupBy(
        "subscription_id", *extra_keys, "subscribed_date"
    ).agg(
        *(F.max(column).alias(name) for name, column in access_dates.items()),
        bool_or(billing.has_class(PaymentClass.PAID)).alias("any_paid"),
        bool_or(is_trial).alias("any_trial"),
        F.max(
            struct("subscribed_time", "order_identifier", "plan_segment", "user_id")
        ).alias("latest"),
    )
    date_window = Window.partitionBy("subscription_id", *extra_keys).orderBy(order_date)
    running_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    daily_state = daily_orders.select(
        "subscription_id",
        "latest.user_id",
        "latest.plan_segment",
        order_date.alias("active_from"),
        lead(order_date).over(date_window).alias("next_order_date"),
        *(F.max(name).over(running_window).alias(name) for name in access_dates),
        F.max("any_paid").over(full_window).alias("ever_paid"),
        F.min(when(col("any_paid"), order_date))
        .over(full_window)
        .alias("first_paid_date"),
        F.max("any_trial").over(full_window).alias("has_trial"),
        last("latest.plan_segment").over(full_window).alias("current_segment"),
    )
    return (
        daily_state.withColumn("access_end", billing.access_end())
        .filter(col("active_from") < col("access_end"))
        .withColumn("active_to", least("access_end", "next_order_date"))
        .withColumn(
            "trial_access_end", billing.access_end("trial_paid_till", "trial_end_date")
        )
        .drop("next_order_date")
    )


def explode_month_starts(
    spells: DataFrame, start: date, end: date, output_column: str = "month_start"
) -> DataFrame:
    """Explode each spell to one row per month start, from ``start`` to ``end``, whose previous day it covers.

    Months are generated from each spell's own bounds, which avoids a range join against all months.
    """
    months = ascending_sequence(
        greatest(month_index("active_from") + 1, lit(month_number(start))),
        least(month_index("active_to"), lit(month_number(end))),
    )
    return spells.withColumn(output_column, explode(months)).withColumn(
        output_column, month_from_index(col(output_column))
    )


def _access_dates(rules: Rules) -> dict[str, Column]:
    """Return an order's access dates or, if the rules ignore them, open-ended access for Active orders."""
    if rules.use_access_dates:
        return {"paid_till": col("paid_till"), "end_date": col("end_date")}
    open_ended_date = when(col("curr_status") == Status.ACTIVE, date_literal(date.max))
    return {"paid_till": open_ended_date, "end_date": open_ended_date}
