"""Tests for streaming jobs with out-of-order rows, multiple micro-batches and restarts."""

import random

import pytest

from tallybook import open_books
from tallybook.periods import DAY, DEFAULT_REPORT_DATE
from tallybook.streaming.changes import (
    HourlyChangeStream,
    OrderUpsertStream,
    PeriodKpiStream,
)
from tallybook.streaming.orders import DailyRevenueStream, TrialConversionStream
from tallybook.streaming.saved_ledgers import SavedLedgerStream
from tests import worked_example
from tests.support import assert_same_rows, order, utc, write_extract, write_table

FEED_END = DEFAULT_REPORT_DATE + 21 * DAY

JOBS = {
    "stream_daily_revenue": ("billing_orders", DailyRevenueStream),
    "tracked_trials": (
        "billing_orders",
        lambda books, output_dir: TrialConversionStream(books.spark, output_dir),
    ),
    "order_changes_merge": (
        "order_changes",
        lambda books, output_dir: OrderUpsertStream(books.source_orders, output_dir),
    ),
    "kpis_after_changes": ("order_changes", PeriodKpiStream),
    "stream_hourly_changes": (
        "order_changes",
        lambda books, output_dir: HourlyChangeStream(books.spark, output_dir),
    ),
    "stream_saved_ledger_ingest": (
        "saved_ledger",
        lambda books, output_dir: SavedLedgerStream(books.spark, output_dir, 1),
    ),
}


def fail_before_batch_commit(job) -> None:
    """Make the job fail after writing a batch but before Spark commits it to the checkpoint, forcing a replay."""
    apply_batch = job.apply_batch

    def apply_and_fail(batch_df, tag):
        apply_batch(batch_df, tag)
        raise RuntimeError("stopped for the test")

    job.apply_batch = apply_and_fail


@pytest.mark.parametrize(
    ("table", "edit"),
    [
        ("subscriptions", {"plan_id": worked_example.BUSINESS}),
        ("billing_orders", {"order_status": "Failed"}),
    ],
)
def test_kpi_stream_accepts_new_report_date_but_rejects_new_extract(
    spark, worked_extract, tmp_path, table, edit
):
    first_row, *other_rows = worked_example.TABLES[table]
    tables = {**worked_example.TABLES, table: [first_row | edit, *other_rows]}
    output_dir = str(tmp_path / "output")
    PeriodKpiStream(open_books(spark, worked_extract), output_dir).prepare()
    PeriodKpiStream(open_books(spark, worked_extract, FEED_END), output_dir).prepare()
    with pytest.raises(ValueError, match="another extract"):
        PeriodKpiStream(
            open_books(spark, write_extract(tmp_path / "new", **tables)), output_dir
        ).prepare()


def test_stream_uses_rocksdb_state_store_without_leaking_session_config(
    spark, small_extract, tmp_path
):
    query = HourlyChangeStream(spark, str(tmp_path)).start(
        f"{small_extract}/order_changes.parquet"
    )
    query.awaitTermination()
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_late_arriving_orders_can_retract_or_start_trials(spark, tmp_path):
    job = TrialConversionStream(spark, str(tmp_path / "output"))
    landing_dir = tmp_path / "landing"
    initial_orders = [
        order("a", 1, "2026-05-02", "0", price="4.99"),
        order("b", 2, "2026-05-09", "4.99"),
    ]
    write_table(landing_dir / "0.parquet", "billing_orders", initial_orders)
    assert_same_rows(
        job.catch_up(str(landing_dir)), [(1, utc("2026-05-02"), None, 0, False)]
    )

    late_orders = [
        order("c", 1, "2026-05-01", "4.99"),
        order("d", 2, "2026-05-02", "0", price="4.99"),
    ]
    write_table(landing_dir / "1.parquet", "billing_orders", late_orders)
    assert_same_rows(
        job.catch_up(str(landing_dir)),
        [(2, utc("2026-05-02"), utc("2026-05-09"), 1, True)],
    )
