"""Predefined ledger queries over an extract directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions import billing
from tallybook.ledger import orders, profiles, selections, subscription_log
from tallybook.ledger.books import open_books, open_saved_books
from tallybook.ledger.facts import STATE_COLUMNS
from tallybook.operators.periodic import tag_periods
from tallybook.periods import DEFAULT_REPORT_DATE, Calendar
from tallybook.rules import DEFAULT_RULES
from tallybook.sources.extract import Extract
from tallybook.sources.saved_ledger import read_saved_ledger
from tallybook.sources.schemas import LEDGER


def order_ledger(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Build the 32-column ledger: every order of the product with its plan, labels, local dates and user details."""
    books = open_books(spark, data_dir, today)
    return books.ledger_with_profiles(
        profiles.user_profiles(Extract(spark, data_dir))
    ).select(*LEDGER.names)


def order_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's local dates, payment class, plan segment and monthly-equivalent amount."""
    return open_books(spark, data_dir).orders.select(
        "order_identifier",
        "subscription_id",
        "subscribed_date",
        "subscribed_time",
        "refund_date",
        "trial_check",
        "plan_segment",
        "mrr_amount",
    )


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order, of any product, labelled Trial, New Subscription or Renewal."""
    labelled = orders.label_orders(
        Extract(spark, data_dir)["billing_orders"], DEFAULT_RULES
    )
    return labelled.select("order_identifier", "subscription_id", "subscription_type")


def device_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's device and sales channel."""
    labelled = orders.label_devices(Extract(spark, data_dir)["billing_orders"])
    return labelled.select(
        "order_identifier", "device_type", "platform", "platform_label"
    )


def access_status(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return each subscription's access end date and current status."""
    status = orders.with_access_status(
        Extract(spark, data_dir)["subscriptions"], Calendar(today), DEFAULT_RULES
    )
    return status.select(
        "subscription_id", "paid_till", "end_date", "access_end", "curr_status"
    )


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per account with its email, name, payment gateway reference and address."""
    columns = (
        "email_id",
        "full_name",
        "customer_ref",
        "address_id",
        *profiles.ADDRESS_COLUMNS,
    )
    return profiles.user_profiles(Extract(spark, data_dir), columns)


def latest_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest phone number."""
    return profiles.latest_phones(Extract(spark, data_dir)["contacts"])


def ledger_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger row's scope: included in the KPIs, or the reason it is excluded."""
    books = open_books(spark, data_dir)
    return books.ledger.select(
        "subscription_id", "order_identifier", billing.scope(books.rules).alias("scope")
    )


def period_slices(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return one row per clean order and reporting period that contains it."""
    books = open_books(spark, data_dir, today)
    return tag_periods(
        books.clean.select("order_identifier", "subscribed_date"),
        books.calendar,
        "subscribed_date",
    )


def cohort_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders used by the churn, trial-conversion and free-conversion metrics."""
    return selections.cohort_orders(open_books(spark, data_dir))


def latest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscription's latest order and latest trial order."""
    return selections.latest_orders(open_books(spark, data_dir)).select(
        "kind",
        "subscription_id",
        "order_identifier",
        "user_id",
        "subscribed_date",
        "subscribed_time",
        "plan_segment",
        "subscription_type",
        "platform",
        "device_type",
    )


def plan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscription's plan history, with the order count and cash for each validity interval."""
    return subscription_log.plan_history(
        open_books(spark, data_dir), Extract(spark, data_dir)["subscription_changes"]
    )


def saved_ledger_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved ledger with current column names, typed dates and amounts, and derived columns."""
    return read_saved_ledger(spark, str(Extract(spark, data_dir).path("saved_ledger")))


def subscription_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the saved ledger to one row of current state per subscription."""
    return open_saved_books(spark, data_dir).subscriptions.select(*STATE_COLUMNS)
