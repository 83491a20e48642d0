"""Roster definitions. Each roster selects from the same rows as its dashboard count, so the two always reconcile.

Rosters contain no personal details and are unsorted; ``rosters.delivery`` adds the details and sorts them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, datediff, isnotnull, when

from tallybook.functions import billing, devices
from tallybook.functions.dates import between_dates, date_literal
from tallybook.functions.text import contains_ignore_case
from tallybook.ledger.books import Books
from tallybook.metrics.activity import (
    ACTIVE_COLUMNS,
    active_conditions,
    active_in_buckets,
)
from tallybook.operators.reshape import tag_matches
from tallybook.rules import OrderType, PaymentClass

ACTIVE_DETAIL_COLUMNS = ("user_id", "plan_segment", "paid_till", "curr_status")


def active_subscriptions(books: Books) -> DataFrame:
    """Return current subscription details, one row per matching ``roster`` ('active_now', 'active_at_month_start')."""
    tagged_df = tag_matches(
        books.subscriptions, "roster", active_conditions(books.calendar)
    )
    return tagged_df.select("roster", "subscription_id", *ACTIVE_DETAIL_COLUMNS)


def active_by_bucket(books: Books) -> DataFrame:
    """Return subscriptions active at month start, bucketed by segment or as 'Trials' if not yet paid.

    ``access_end`` is the value known at month start; the other details are current values.
    """
    base_columns = ("subscription_id", "bucket", "access_end")
    active = active_in_buckets(
        books, books.calendar.month_start, books.calendar.month_start
    )
    if not books.has_single_spells:
        active = active.select(*base_columns).join(
            books.subscriptions.drop("access_end"), "subscription_id"
        )
    return active.select(*base_columns, *ACTIVE_DETAIL_COLUMNS)


def build_drilldown_rosters(books: Books) -> DataFrame:
    """Build the five dashboard drill-down lists, identified by ``roster``, in one pass over the subscription facts."""
    conditions = {
        **active_conditions(books.calendar),
        "churned_mtd": _is_month_to_date("churn_date", books),
        "churned_trial": _is_trial_lapsed_this_month(books),
        "open_trials": col("trial_open"),
    }
    roster = col("roster")
    is_trial = roster == "open_trials"
    is_active = roster.isin(*ACTIVE_COLUMNS)
    return tag_matches(books.subscriptions, "roster", conditions).select(
        "roster",
        "subscription_id",
        "user_id",
        when(is_trial, col("last_trial.plan_segment"))
        .otherwise(col("plan_segment"))
        .alias("plan_segment"),
        when(is_trial, col("last_trial.paid_till"))
        .when(is_active, col("paid_till"))
        .alias("paid_till"),
        when(roster == "churned_mtd", col("churn_date")).alias("churn_date"),
        when(is_trial, _days_until("last_trial.paid_till", books)).alias(
            "days_remaining"
        ),
        when(is_trial, col("last_trial.start")).alias("trial_start"),
        when(is_active, col("curr_status")).alias("curr_status"),
    )


def member_facts(books: Books, roster: str | None = None) -> DataFrame:
    """Return subscription facts for ``roster`` ('open_trials', 'churned_payers' or 'lapsed_trials'; default: any)."""
    conditions = {
        "open_trials": col("trial_open"),
        "churned_payers": _is_month_to_date("churn_date", books),
        "lapsed_trials": _is_trial_lapsed_this_month(books),
    }
    return books.subscriptions.filter(
        conditions[roster] if roster else reduce(or_, conditions.values())
    )


def open_trials(books: Books) -> DataFrame:
    """Return ongoing unpaid trials with details from their latest Trial order and the days remaining, if known."""
    members = books.subscriptions.filter("trial_open").select(
        "subscription_id", "user_id", "last_trial.*"
    )
    return books.with_latest_order(members, OrderType.TRIAL).select(
        "subscription_id",
        col("start").alias("trial_start"),
        "paid_till",
        _days_until("paid_till", books).alias("days_remaining"),
        *_user_and_device_columns(),
    )


def churned_payers(books: Books) -> DataFrame:
    """Return paid subscriptions whose access ended this month."""
    return _with_latest_device(
        books, _is_month_to_date("churn_date", books), "churn_date"
    )


def lapsed_trials(books: Books) -> DataFrame:
    """Return trials that expired this month without a payment."""
    return _with_latest_device(
        books, _is_trial_lapsed_this_month(books), "trial_start", "trial_end"
    )


def cancelled_orders(books: Books) -> DataFrame:
    """Return orders placed this month that have since been cancelled or refunded."""
    mtd_orders = books.scoped_between(
        books.calendar.month_start, books.calendar.yesterday
    )
    return mtd_orders.filter(billing.is_cancelled(books.rules)).select(
        "order_identifier",
        "subscription_id",
        "user_id",
        "order_status",
        "subscribed_date",
        "subscribed_time",
        col("total_amt").alias("original_amount"),
        col("refund_amount").alias("refunded"),
    )


def renewals_at_risk(books: Books, horizons: Sequence[int] = (14, 30)) -> DataFrame:
    """Return active payers in a grace period (``risk`` 'grace') or due for billing within a horizon ('due_14', ...).

    Subscriptions cancelled before the end of their paid period are excluded because they will not be billed again.
    """
    days_left = _days_until("access_end", books)
    risk = when(billing.in_grace_period(), "grace")
    for days in sorted(horizons):
        risk = risk.when(col("end_date").isNull() & (days_left <= days), f"due_{days}")
    payers = books.subscriptions.filter(
        col("ever_paid") & billing.is_active_now(col("access_end"), books.calendar)
    )
    columns = (
        "subscription_id",
        "user_id",
        "plan_segment",
        "risk",
        "access_end",
        days_left.alias("days_left"),
    )
    at_risk_df = (
        payers.withColumn("risk", risk).filter(isnotnull("risk")).select(*columns)
    )
    last_payment_df = books.with_latest_order(at_risk_df, PaymentClass.PAID)
    return last_payment_df.select(
        *at_risk_df.columns, col("total_amt").alias("last_payment")
    )


def search(roster: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return one row per ``term`` and roster row whose concatenated fields contain it (literal, case-insensitive)."""
    conditions = {term: contains_ignore_case(col("_text"), term) for term in terms}
    return tag_matches(
        roster.withColumn("_text", concat_row_text(roster.columns)), "term", conditions
    ).drop("_text")


def concat_row_text(columns: Sequence[str]) -> Column:
    return concat_ws("", *(col(name).cast("string") for name in columns))


def _is_month_to_date(date_col: str, books: Books) -> Column:
    return between_dates(date_col, books.calendar.month_start, books.calendar.yesterday)


def _is_trial_lapsed_this_month(books: Books) -> Column:
    return _is_month_to_date("trial_end", books) & col("first_paid_date").isNull()


def _days_until(date_col: str, books: Books) -> Column:
    """Return the days from the report date to ``date_col``: 0 for past dates and null for null dates."""
    days = datediff(date_col, date_literal(books.calendar.today))
    return when(days < 0, 0).otherwise(days)


def _with_latest_device(books: Books, condition: Column, *date_cols: str) -> DataFrame:
    members = books.subscriptions.filter(condition).select(
        "subscription_id", *date_cols, "user_id", "plan_segment"
    )
    return books.with_latest_order(members).select(
        "subscription_id", *date_cols, *_user_and_device_columns()
    )


def _user_and_device_columns() -> list[Column | str]:
    return [
        "user_id",
        "plan_segment",
        devices.platform(col("device_type")).alias("platform"),
        "device_type",
    ]
