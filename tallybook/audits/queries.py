"""Predefined audit queries over an extract directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallybook.audits import (
    charges,
    conduct,
    crosschecks,
    differences,
    exclusions,
    quality,
)
from tallybook.ledger.books import open_books, open_saved_books
from tallybook.ledger.changes import apply_changes, latest_order_changes
from tallybook.periods import DEFAULT_REPORT_DATE
from tallybook.sources.extract import Extract
from tallybook.storage.scratch import stage


def active_case_audit(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Report whether the paid-till date or the end date determines each active subscription's access."""
    return crosschecks.active_subscription_details(open_books(spark, data_dir, today))


def active_by_payment_class(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Count active subscriptions and sum their monthly amounts by payment class."""
    return crosschecks.active_by_payment_class(open_books(spark, data_dir, today))


def snapshot_bases(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Compute denominators, their running means and renewal shares from the month-start snapshots."""
    return crosschecks.snapshot_bases(open_books(spark, data_dir, today))


def reconciliation(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Compute the gap between each headline metric and its value over the unfiltered source tables."""
    return crosschecks.reconciliation(open_books(spark, data_dir, today))


def reconciliation_rows(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """List the subscriptions contributing to each reconciliation gap and why they are excluded from the KPIs."""
    return exclusions.reconciliation_gap_details(open_books(spark, data_dir, today))


def order_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders and columns that differ from the extract after applying the change feed."""
    extract = Extract(spark, data_dir)
    current_orders = apply_changes(
        extract["billing_orders"], latest_order_changes(extract["order_changes"])
    )
    return differences.order_differences(
        extract["billing_orders"], stage(current_orders, "current-orders")
    )


def bucket_checks(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Check that the order, subscription and cash buckets sum to their totals."""
    return crosschecks.bucket_checks(open_books(spark, data_dir, today))


def source_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source rows that violate each data quality rule."""
    return quality.source_quality(open_books(spark, data_dir))


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payments submitted in the same second and the amount by which they overstate cash."""
    return charges.duplicate_charges(open_books(spark, data_dir))


def user_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeat trials and subscriptions that overlap an earlier subscription of the same user."""
    return conduct.user_rule_violations(open_books(spark, data_dir))


def upgrade_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plan transitions in the saved ledger and flag whether each is an allowed upgrade."""
    return conduct.upgrade_paths(open_saved_books(spark, data_dir))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share phone numbers or gateway accounts, and count the trials per group."""
    extract = Extract(spark, data_dir)
    user_tables = (
        extract["user_accounts"],
        extract["contacts"],
        extract["payment_options"],
    )
    return conduct.linked_accounts(open_books(spark, data_dir), *user_tables)
