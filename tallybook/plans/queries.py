"""Entry points that run the batch jobs on an extract folder.

Each writes its output to a new folder under ``spark.checkpoint.dir`` and reads the result back from there.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallybook.ledger.books import LedgerBooks, open_books, open_saved_books
from tallybook.ledger.facts import STATE_COLUMNS
from tallybook.ledger.queries import order_ledger
from tallybook.metrics.figures import overall_figures
from tallybook.metrics.ranges import RangeSummary
from tallybook.periods import (
    DAY,
    DEFAULT_HISTORY_START,
    DEFAULT_REPORT_DATE,
    Calendar,
    month_start,
    same_day_each_month,
)
from tallybook.plans import daily_refresh as job
from tallybook.plans.inputs import ExtractInput, LedgerInput, ReportInput
from tallybook.plans.kpi_document import read_period_kpis, replace_kpi_document
from tallybook.plans.order_store import LabelledOrderStore, OrderStore
from tallybook.sources.extract import Extract
from tallybook.storage.scratch import new_work_folder, temporary_folder

# Range lengths in days for ``date_range_uniques``. Ranges end yesterday and on the same day of each earlier month.
RANGE_LENGTHS = (1, 7, 17, 90, 365)


def daily_refresh(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Run the full daily job and return its summary row."""
    return job.read_output(
        spark, _publish_report(spark, ExtractInput(data_dir), today), job.SUMMARY
    )


def daily_refresh_restart(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Simulate a restart: stop the daily job partway through its outputs, rerun it, and return the control totals."""
    settings = _build_refresh_settings(spark, ExtractInput(data_dir), today)
    _check_outcome(
        job.Outcome.STOPPED, job.refresh(spark, settings, stop_after="monthly_trend")
    )
    _check_outcome(job.Outcome.PUBLISHED, job.refresh(spark, settings))
    return job.control_totals(spark, settings.output_dir).drop("check_total")


def saved_ledger_report(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Publish the full report from the saved ledger and return its rosters."""
    ledger_input = LedgerInput(str(Extract(spark, data_dir).path("saved_ledger")))
    return job.published_rosters(spark, _publish_report(spark, ledger_input, today))


def date_range_uniques(
    spark: SparkSession,
    data_dir: str,
    today: date = DEFAULT_REPORT_DATE,
    history_start: date = DEFAULT_HISTORY_START,
) -> DataFrame:
    """Store daily bitmaps of users with orders, then compute exact distinct counts per range from the bitmaps alone."""
    summary = RangeSummary(spark, new_work_folder(spark, "range-summary"))
    summary.replace(open_books(spark, data_dir, today))
    end_dates = same_day_each_month(history_start, today - DAY)
    return summary.count(
        (end - (days - 1) * DAY, end) for end in end_dates for days in RANGE_LENGTHS
    )


def kpi_json_export(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Publish all KPIs as a single JSON document and return its per-period KPIs."""
    folder = replace_kpi_document(
        open_books(spark, data_dir, today), new_work_folder(spark, "exports")
    )
    return read_period_kpis(spark, folder)


def order_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract's orders into a store, merge the change feed, and return the merged orders."""
    extract = Extract(spark, data_dir)
    store = OrderStore(spark, new_work_folder(spark, "orders"))
    store.reload(extract["billing_orders"])
    store.merge(extract["order_changes"])
    return store.read()


def ledger_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the labelled orders, apply the change feed, and return the added, removed and restated orders."""
    store = LabelledOrderStore(
        open_books(spark, data_dir), new_work_folder(spark, "labelled-orders")
    )
    store.rebuild()
    return store.refresh(Extract(spark, data_dir)["order_changes"])


def _build_refresh_settings(
    spark: SparkSession, source: ReportInput, today: date
) -> job.RefreshSettings:
    return job.RefreshSettings(
        source, new_work_folder(spark, "refresh"), today, retry_delay_seconds=0
    )


def _publish_report(spark: SparkSession, source: ReportInput, today: date) -> str:
    settings = _build_refresh_settings(spark, source, today)
    _check_outcome(job.Outcome.PUBLISHED, job.refresh(spark, settings))
    return settings.output_dir


def _check_outcome(expected: job.Outcome, actual: job.Outcome) -> None:
    if actual is not expected:
        raise RuntimeError(
            f"the daily refresh ended as '{actual.value}', not '{expected.value}'; see its log"
        )
