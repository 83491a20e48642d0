"""Tests for incremental jobs that persist tables across multiple runs."""

from datetime import date
from pathlib import Path

from tallybook import open_books
from tallybook.ledger.changes import apply_changes, latest_order_changes
from tallybook.ledger.queries import order_ledger
from tallybook.plans.order_store import (
    LabelledOrderStore,
    OrderStore,
    TrackedOrderStore,
)
from tallybook.sources.extract import Extract
from tallybook.sources.schemas import ORDER_CHANGES
from tallybook.storage.paths import StoragePath
from tests.support import (
    assert_matches_reference,
    assert_same_rows,
    change,
    read_files_recursively,
    order,
)


def test_merge_is_idempotent_and_handles_out_of_order_changes(
    spark, awkward_extract, tmp_path
):
    extract = Extract(spark, awkward_extract)
    store = OrderStore(spark, str(tmp_path))
    store.reload(extract["billing_orders"])
    store.merge(extract["order_changes"].filter("change_id >= 200"))
    store.table.compact()
    store.merge(extract["order_changes"].filter("change_id < 200"))
    assert store.pending(extract["order_changes"]).isEmpty()
    store.merge(extract["order_changes"])
    assert_matches_reference(store.read(), "order_changes_merge", awkward_extract)


def test_incremental_label_refresh_matches_full_rebuild(
    spark, awkward_extract, tmp_path
):
    books = open_books(spark, awkward_extract)
    changes_df = Extract(spark, awkward_extract)["order_changes"]
    store = LabelledOrderStore(books, str(tmp_path))
    store.rebuild()
    store.refresh(changes_df.filter("change_id >= 200"))
    store.refresh(changes_df.filter("change_id < 200"))
    rebuilt_df = books.with_orders(
        apply_changes(books.source_orders, latest_order_changes(changes_df))
    ).labelled_orders()
    assert_same_rows(store.orders.read(), rebuilt_df)

    files_before = read_files_recursively(tmp_path)
    assert store.refresh(changes_df).isEmpty()
    assert read_files_recursively(tmp_path) == files_before


def test_hot_subscription_history_is_read_only_for_backdated_order(
    spark, awkward_extract, tmp_path
):
    books = open_books(spark, awkward_extract)
    store = TrackedOrderStore(books, str(tmp_path / "orders"))
    store.reload(books.source_orders)

    def count_other_orders_read(order_date: str) -> int:
        changes_df = spark.createDataFrame(
            [change(1, "insert", order("new", 1, order_date, "4.99"))], ORDER_CHANGES
        )
        store.delta(
            store.pending(changes_df), StoragePath(spark, str(tmp_path / order_date))
        )
        return spark.read.parquet(str(tmp_path / order_date / "others")).count()

    assert count_other_orders_read("2026-06-20") == 0
    assert (
        count_other_orders_read("2018-01-01")
        == books.source_orders.filter("subscription_id = 1").count()
    )


def test_change_restates_other_orders_in_same_subscription(
    spark, worked_extract, tmp_path
):
    changes = [
        change(
            1, "update", order("1b", 1, "2026-05-08", "4.99", order_status="Cancelled")
        ),
        change(2, "delete", order("13b", 13, "2026-06-01", "4.99")),
        change(3, "insert", order("2-early", 2, "2026-04-17", "4.99")),
    ]
    store = LabelledOrderStore(open_books(spark, worked_extract), str(tmp_path))
    store.rebuild()
    assert_same_rows(
        store.refresh(spark.createDataFrame(changes, ORDER_CHANGES)),
        [
            (
                "1b",
                1,
                "restated",
                "New Subscription",
                "New Subscription",
                "clean",
                "unsettled",
            ),
            ("1c", 1, "restated", "Renewal", "New Subscription", "clean", "clean"),
            ("13b", 13, "removed", "Renewal", None, "qa", None),
            (
                "13a",
                13,
                "restated",
                "New Subscription",
                "New Subscription",
                "qa",
                "clean",
            ),
            ("2-early", 2, "added", None, "New Subscription", None, "clean"),
            ("2a", 2, "restated", "New Subscription", "Renewal", "clean", "clean"),
        ],
    )
