"""Predefined KPI queries over an extract directory."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallybook.ledger.books import open_books, open_saved_books
from tallybook.ledger.changes import apply_changes, latest_order_changes
from tallybook.metrics import (
    activity,
    churn,
    figures,
    flows,
    free_plan,
    hindsight,
    movements,
    recovery,
    revenue,
    trials,
    users,
    volume,
)
from tallybook.periods import (
    DEFAULT_HISTORY_START,
    DEFAULT_REPORT_DATE,
    month_start,
    same_day_each_month,
)
from tallybook.rules import Rules
from tallybook.sources.extract import Extract


def subscription_counts(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Count distinct users, distinct subscriptions and orders per period."""
    return volume.subscription_counts(open_books(spark, data_dir, today))


def type_counts(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Count orders by lifecycle type and by payment class per period."""
    return flows.type_counts(open_books(spark, data_dir, today))


def distinct_subscriptions_by(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Count distinct subscriptions per period by lifecycle type, and new ones by platform and device."""
    return volume.distinct_subscriptions_by(open_books(spark, data_dir, today))


def cash_and_mrr(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return cash collected and monthly recurring revenue per period."""
    return flows.cash_and_mrr(open_books(spark, data_dir, today))


def net_revenue(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return cash, refunds and net revenue per period."""
    return flows.net_revenue(open_books(spark, data_dir, today))


def gross_revenue(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return revenue from orders of every status per period, and its difference from settled cash."""
    return flows.gross_revenue(open_books(spark, data_dir, today))


def mrr_movements(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return the saved ledger's monthly MRR movements: new, upgraded, downgraded, returned and lost."""
    return movements.mrr_movements(open_saved_books(spark, data_dir, today))


def net_revenue_retention(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return the MRR of each monthly cohort in the saved ledger as a share of its starting MRR."""
    return movements.net_revenue_retention(open_saved_books(spark, data_dir, today))


def payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed renewals recovered within the grace period, and days to recovery, per segment and month."""
    return recovery.payment_recovery(
        open_books(spark, data_dir), Extract(spark, data_dir)["subscription_changes"]
    )


def cancellations(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return cancelled and refunded order counts, and the refunded amount, per period."""
    return flows.cancellations(open_books(spark, data_dir, today))


def mrr_recognition(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return recognized and deferred revenue per segment and month."""
    return revenue.mrr_recognition(open_books(spark, data_dir, today))


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly cash and refunds before and after applying the order changes made since the extract."""
    before = open_books(spark, data_dir)
    new_orders = apply_changes(
        before.source_orders,
        latest_order_changes(Extract(spark, data_dir)["order_changes"]),
    )
    return revenue.revenue_restatement(before, before.with_orders(new_orders))


def active_subscribers(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Count the subscriptions active now and at the start of the month."""
    return activity.active_subscribers(open_books(spark, data_dir, today))


def active_by_plan(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Count active subscriptions by segment at each month start of the year."""
    return activity.active_by_plan(open_books(spark, data_dir, today))


def active_by_check_date(
    spark: SparkSession,
    data_dir: str,
    today: date = DEFAULT_REPORT_DATE,
    check_dates: Mapping[date, str] | None = None,
) -> DataFrame:
    """Count active subscriptions by plan on labelled dates, defaulting to the latest month ends and yesterday."""
    books = open_books(spark, data_dir, today)
    dates = (
        activity.recent_check_dates(books.calendar)
        if check_dates is None
        else check_dates
    )
    return activity.active_by_check_date(books, dates)


def active_as_of(
    spark: SparkSession,
    data_dir: str,
    today: date = DEFAULT_REPORT_DATE,
    history_start: date = DEFAULT_HISTORY_START,
) -> DataFrame:
    """Report active subscriptions as of every past month end, based on the saved ledger."""
    return activity.active_at_month_ends(
        open_saved_books(spark, data_dir, today, history_start=history_start)
    )


def average_active_base(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return the average month-start counts used as denominators for the year-to-date and lifetime rates."""
    return figures.average_active_bases(
        open_books(spark, data_dir, today).with_stored_facts()
    )


def daily_active_series(
    spark: SparkSession,
    data_dir: str,
    today: date = DEFAULT_REPORT_DATE,
    history_start: date = DEFAULT_HISTORY_START,
) -> DataFrame:
    """Count active subscriptions, starts and ends per day and segment."""
    return activity.daily_active_series(
        open_books(spark, data_dir, today, history_start=history_start)
    )


def status_only_kpis(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return month-to-date active, churn and free-conversion counts from saved ledger status, ignoring access dates."""
    books = open_saved_books(spark, data_dir, today, Rules(use_access_dates=False))
    mtd_figures = figures.overall_figures(books).filter(col("period") == "mtd")
    return mtd_figures.select(
        *activity.ACTIVE_COLUMNS, "churn_events", "free_base", "free_converted"
    )


def paid_churn(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return churn and retention of paying subscriptions per period."""
    return churn.paid_churn(open_books(spark, data_dir, today))


def segment_churn(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return churn and retention per segment and period."""
    return churn.segment_churn(open_books(spark, data_dir, today))


def renewal_state(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Break down this month's paying subscriptions into churned, renewed and awaiting renewal."""
    return churn.renewal_state(open_books(spark, data_dir, today))


def paid_renewals(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Count subscriptions with a paid renewal per period."""
    return volume.paid_renewals(open_books(spark, data_dir, today))


def segment_renewals(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Count renewed subscriptions per segment and period, excluding the 'yesterday' period."""
    return _exclude_yesterday_period(
        volume.segment_renewals(open_books(spark, data_dir, today))
    )


def churn_causes(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Count churned payers per month and segment by cause: cancellation, failed renewal or expiry."""
    return churn.churn_causes(open_books(spark, data_dir, today))


def payer_survival(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return survival curves per segment: the probability that a payer has access N days after the first payment."""
    return churn.payer_survival(open_books(spark, data_dir, today))


def cohort_retention(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return how many payers in each first-payment month cohort still have access in later months."""
    return churn.cohort_retention(open_books(spark, data_dir, today))


def trial_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, first payment and end dates of each trial."""
    return trials.trial_lifecycle(open_books(spark, data_dir))


def trial_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual duration of each converted trial."""
    return trials.trial_duration(open_books(spark, data_dir))


def trial_conversion(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return the trial-to-paid conversion rate for the trials that ended in each period."""
    return trials.trial_conversion(open_books(spark, data_dir, today))


def segment_trial_conversion(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return trial conversion per segment and period, excluding the 'yesterday' period."""
    return _exclude_yesterday_period(
        trials.segment_trial_conversion(open_books(spark, data_dir, today))
    )


def open_trials(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Summarize the trials that are still running and unpaid."""
    return trials.open_trials(open_books(spark, data_dir, today))


def free_conversion(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return the free-to-paid user conversion rate per period."""
    return free_plan.free_conversion(open_books(spark, data_dir, today))


def saved_ledger_active_by_plan(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Count the saved ledger's month-start actives by latest segment, reflecting lapses and separating trials."""
    return activity.active_by_plan(open_saved_books(spark, data_dir, today))


def saved_ledger_open_trials(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Summarize running, unpaid trials in the saved ledger, where a subscription may have several Trial orders."""
    return trials.open_trials(open_saved_books(spark, data_dir, today))


def saved_ledger_segment_churn(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return churn per segment in the saved ledger, where a subscription that changed plan counts under each plan."""
    return churn.segment_churn(open_saved_books(spark, data_dir, today))


def saved_ledger_free_conversion(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return free-to-paid conversion in the saved ledger, which retains a subscription's earlier free orders."""
    return free_plan.free_conversion(open_saved_books(spark, data_dir, today))


def kpis_as_known(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return point-in-time and restated KPIs for this day of the month in each of the last twelve months."""
    extract = Extract(spark, data_dir)
    report_dates = same_day_each_month(month_start(today, -11), today)
    history_tables = (extract["subscription_changes"], extract["subscription_renewals"])
    return hindsight.kpis_as_known(
        open_books(spark, data_dir, today), *history_tables, report_dates
    )


def approx_rolling_users(
    spark: SparkSession,
    data_dir: str,
    today: date = DEFAULT_REPORT_DATE,
    history_start: date = DEFAULT_HISTORY_START,
) -> DataFrame:
    """Estimate distinct users with an order in a rolling 30-day window, for every day of history."""
    return users.rolling_users(
        open_books(spark, data_dir, today, history_start=history_start)
    )


def approx_user_value_quantiles(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Estimate percentiles of lifetime cash per paying user."""
    return users.user_value_quantiles(open_books(spark, data_dir, today))


def _exclude_yesterday_period(df: DataFrame) -> DataFrame:
    return df.filter(col("period") != "yesterday")
