"""Entry points that build rosters from an extract folder."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallybook.ledger.books import open_books, open_saved_books
from tallybook.ledger.profiles import CONTACT_COLUMNS, user_profiles
from tallybook.periods import DEFAULT_REPORT_DATE
from tallybook.rosters import lists
from tallybook.rosters.search_index import SearchIndex
from tallybook.sources.extract import Extract
from tallybook.storage.scratch import new_work_folder

# Typical searches: a billing cycle, a month, text spanning two fields, a partial ID, and a literal wildcard character.
DEFAULT_SEARCH_TERMS = ("YEARLY", "2026-07", "monthly2026-06-2", "777", "%")


def active_roster(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return the subscriptions active now and those active at month start."""
    return lists.active_subscriptions(open_books(spark, data_dir, today))


def active_plan_roster(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return the subscriptions active at month start, bucketed by segment or as Trials."""
    return lists.active_by_bucket(open_books(spark, data_dir, today)).drop("access_end")


def saved_ledger_plan_roster(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return saved-ledger subscriptions in this month's active-by-plan count, with the qualifying ``access_end``."""
    active = lists.active_by_bucket(open_saved_books(spark, data_dir, today))
    return active.select("bucket", "subscription_id", "plan_segment", "access_end")


def renewal_risk_roster(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return active payers in a grace period or due for billing within 14 or 30 days."""
    return lists.renewals_at_risk(open_books(spark, data_dir, today))


def roster_search(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = DEFAULT_SEARCH_TERMS,
    today: date = DEFAULT_REPORT_DATE,
) -> DataFrame:
    """Return the active subscriptions that match each search term."""
    return lists.search(_load_active_now_roster(spark, data_dir, today), terms)


def indexed_roster_search(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = DEFAULT_SEARCH_TERMS,
    today: date = DEFAULT_REPORT_DATE,
) -> DataFrame:
    """Store the active subscriptions with a trigram index, then search only the candidate blocks for each term."""
    index = SearchIndex(spark, new_work_folder(spark, "search-index"))
    index.replace(_load_active_now_roster(spark, data_dir, today))
    return index.search(terms)


def _load_active_now_roster(
    spark: SparkSession, data_dir: str, today: date
) -> DataFrame:
    return (
        active_roster(spark, data_dir, today)
        .filter(col("roster") == "active_now")
        .drop("roster")
    )


def _load_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_profiles(Extract(spark, data_dir), CONTACT_COLUMNS)
