"""Business rules that classify an order, plan or subscription.

The expressions reference source table and ledger columns by their standard names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    greatest,
    isnotnull,
    lit,
    when,
)

from tallybook.functions.conditions import is_true
from tallybook.functions.dates import date_literal
from tallybook.functions.numbers import round_to_cents
from tallybook.functions.reuse import memoized
from tallybook.functions.text import contains_ignore_case
from tallybook.periods import Calendar
from tallybook.rules import (
    FREE_PLAN,
    FREE_SEGMENT,
    OrderType,
    PaymentClass,
    Rules,
    Scope,
    Status,
)

MONTHLY_CYCLE_DAYS = 30
YEARLY_CYCLE_DAYS = 365


@memoized
def is_settled(rules: Rules) -> Column:
    return col("order_status").isin(*rules.settled_statuses)


@memoized
def is_cancelled(rules: Rules) -> Column:
    return col("order_status").isin(*rules.cancelled_statuses)


def is_charged() -> Column:
    return col("total_amt") > 0


def is_fully_discounted() -> Column:
    """Return whether a nonzero plan price was discounted in full, which indicates a trial."""
    return expr("price > 0 AND discount = price AND total_amt = 0")


def is_delete() -> Column:
    """Return whether a change feed row deletes its order or subscription."""
    return col("change_type") == "delete"


def is_free_plan() -> Column:
    return col("subscription_name") == FREE_PLAN


@memoized
def is_yearly() -> Column:
    """Return whether a payment covers a year. An unknown duration is treated as monthly."""
    duration = col("duration")
    # Check the two common values first so that nearly every row short-circuits before the regex.
    return is_true(
        (duration == "Yearly")
        | ((duration != "Monthly") & contains_ignore_case(duration, "year"))
    )


def cycle_days() -> Column:
    """Return the number of days from a payment to the next billing attempt."""
    return when(is_yearly(), YEARLY_CYCLE_DAYS).otherwise(MONTHLY_CYCLE_DAYS)


@memoized
def has_qa_mark(rules: Rules) -> Column:
    if rules.qa_marker is None:
        return lit(False)
    return contains_ignore_case(col("refund_reason"), rules.qa_marker)


@memoized
def has_class(payment_class: str) -> Column:
    return col("trial_check") == payment_class


@memoized
def has_type(order_type: str) -> Column:
    return col("subscription_type") == order_type


def payment_class() -> Column:
    """Classify an order as FREE on a free plan, PAID if it was charged, otherwise TRIAL (including gift months)."""
    return (
        when(is_free_plan(), PaymentClass.FREE)
        .when(is_charged(), PaymentClass.PAID)
        .otherwise(PaymentClass.TRIAL)
    )


def plan_segment(plan_name: Column, duration: Column) -> Column:
    """Combine the plan name and billing cycle into a segment label. All free plans share one segment."""
    return when(plan_name == FREE_PLAN, FREE_SEGMENT).otherwise(
        concat(plan_name, lit(" "), duration)
    )


def monthly_amount(*, yearly: Column, monthly: Column) -> Column:
    """Normalize a charge to a monthly amount; 0 if there is no charge or the cycle is neither yearly nor monthly."""
    total = col("total_amt")
    return round_to_cents(
        when(is_charged(), when(yearly, total / 12).when(monthly, total))
    )


@memoized
def order_type(
    first_settled: str = "first_settled_ts", first_charge: str = "first_charge_ts"
) -> Column:
    """Trial, New Subscription or Renewal, given the subscription's first settled and first paid times.

    Times are compared instead of ranking rows, so orders tied on time get the same treatment.
    """
    order_ts = col("order_ts")
    is_first = order_ts == col(first_settled)
    no_earlier_charge = order_ts <= coalesce(first_charge, order_ts)
    return (
        when(is_first & is_fully_discounted(), OrderType.TRIAL)
        .when(is_first | (is_charged() & no_earlier_charge), OrderType.NEW)
        .otherwise(OrderType.RENEWAL)
    )


def has_ever_paid() -> Column:
    """Return whether a subscription has a settled PAID order, based on its plan and ``first_charge_ts``."""
    return ~is_free_plan() & isnotnull("first_charge_ts")


def in_grace_period() -> Column:
    """Return whether ``end_date`` extends access past the paid period; null if either date is null."""
    return col("paid_till") <= col("end_date")


def access_end(
    paid_till: Column | str = "paid_till", end_date: Column | str = "end_date"
) -> Column:
    """Return the first day without access; null if ``paid_till`` is null. Cancelling early keeps the paid period."""
    return when(isnotnull(paid_till), greatest(paid_till, end_date))


def is_active_now(access_end_date: Column, calendar: Calendar) -> Column:
    return access_end_date > date_literal(calendar.yesterday)


def was_active_at_month_start(first_order_date: Column, calendar: Calendar) -> Column:
    """Return whether continuous access from the first order to ``access_end`` covers the previous month's last day."""
    month_start = date_literal(calendar.month_start)
    return is_true(
        (first_order_date < month_start) & (col("access_end") >= month_start)
    )


def current_status(access_end_date: Column, calendar: Calendar) -> Column:
    return when(is_active_now(access_end_date, calendar), Status.ACTIVE).otherwise(
        Status.INACTIVE
    )


def is_tracked(rules: Rules) -> Column:
    return (
        col("plan_segment").isin(*rules.segments) if rules.tracked_only else lit(True)
    )


@memoized
def is_in_scope(rules: Rules) -> Column:
    """Return whether a row's subscription is included in the KPIs. Requires the ``is_qa`` column."""
    return ~col("is_qa") & is_tracked(rules)


@memoized
def scope(rules: Rules) -> Column:
    """Return the first matching reason to exclude a ledger row from the KPIs, or 'clean' if there is none."""
    tracked_scope = when(is_settled(rules), Scope.CLEAN).otherwise(Scope.UNSETTLED)
    return (
        when(col("is_qa"), Scope.QA)
        .when(is_tracked(rules), tracked_scope)
        .otherwise(Scope.UNTRACKED)
    )
