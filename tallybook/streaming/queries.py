"""Entry points that run a streaming job with one of an extract's tables as its landing folder.

Each writes to a new folder under ``spark.checkpoint.dir`` and returns the stored result once all input is processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybook.ledger.books import open_books
from tallybook.sources.extract import Extract
from tallybook.storage.scratch import new_work_folder
from tallybook.streaming.changes import HourlyChangeStream
from tallybook.streaming.orders import DailyRevenueStream
from tallybook.streaming.saved_ledgers import SavedLedgerStream


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the orders and return daily order counts, cash and refunds per segment."""
    job = DailyRevenueStream(
        open_books(spark, data_dir), new_work_folder(spark, "daily-revenue")
    )
    return job.catch_up(str(Extract(spark, data_dir).path("billing_orders")))


def stream_hourly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed and return hourly counts of deduplicated changes."""
    job = HourlyChangeStream(spark, new_work_folder(spark, "hourly-changes"))
    return job.catch_up(str(Extract(spark, data_dir).path("order_changes")))


def stream_saved_ledger_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the saved ledger files and return a summary of accepted and quarantined rows."""
    job = SavedLedgerStream(spark, new_work_folder(spark, "ledger-ingest"))
    return job.catch_up(str(Extract(spark, data_dir).path("saved_ledger")))
