"""Predefined prediction queries over an extract directory.

Each model's cutoff is early enough for outcomes to be known, so its predictions can also be backtested.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallybook.ledger.books import open_books, open_saved_books
from tallybook.models import cash, churn_risk, conversion, projection
from tallybook.periods import (
    DAY,
    DEFAULT_HISTORY_START,
    DEFAULT_REPORT_DATE,
    month_start,
)
from tallybook.sources.extract import Extract


def trial_conversion_model(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Score this year's trials for conversion with a model trained on earlier years."""
    books = open_books(spark, data_dir, today)
    extract = Extract(spark, data_dir)
    return conversion.score_trials(
        books, extract["contacts"], extract["address_links"], books.calendar.year_start
    )


def churn_risk_model(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Score 90-day churn risk for paying subscriptions active on the first of the month three months ago."""
    books = open_books(spark, data_dir, today)
    extract = Extract(spark, data_dir)
    return churn_risk.score_churn_risk(
        books, extract["contacts"], extract["address_links"], month_start(today, -3)
    )


def cash_forecast(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return actual and forecast daily cash for the last four weeks, training only on earlier orders."""
    books = open_books(spark, data_dir, today)
    return cash.cash_forecast(
        books, trained_through=books.calendar.yesterday - 28 * DAY, days=28
    )


def subscriber_projection(
    spark: SparkSession,
    data_dir: str,
    today: date = DEFAULT_REPORT_DATE,
    history_start: date = DEFAULT_HISTORY_START,
) -> DataFrame:
    """Project the saved ledger's subscriptions twelve months ahead by segment."""
    return projection.subscriber_projection(
        open_saved_books(spark, data_dir, today, history_start=history_start)
    )
