"""Entry points that build report tables from an extract folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallybook.ledger.books import open_books
from tallybook.ledger.facts import PAYMENT_MASKS
from tallybook.metrics.figures import main_figures, overall_figures, segment_figures
from tallybook.periods import DEFAULT_REPORT_DATE
from tallybook.reports import signals
from tallybook.sources.extract import Extract


def threshold_signals(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Classify churn and conversion rates against the alert thresholds."""
    thresholds = signals.load_alert_thresholds(Extract(spark, data_dir))
    return signals.threshold_signals(
        overall_figures(open_books(spark, data_dir, today)), thresholds
    )


def _load_main_figures(spark: SparkSession, data_dir: str, today: date) -> DataFrame:
    return main_figures(
        open_books(spark, data_dir, today).with_stored_facts(without=PAYMENT_MASKS)
    )
