"""Tests for the scans and shuffles performed when processing a change feed."""

import re

import pytest
from pyspark.sql.functions import lit

from tallybook import open_books
from tallybook.operators.pruning import MAX_PUSHDOWN_KEYS, prefilter_by_keys
from tallybook.plans.order_store import TrackedOrderStore
from tallybook.sources.extract import Extract
from tallybook.storage.keyed import DELETED_COLUMN, KeyedTable
from tallybook.storage.paths import StoragePath
from tallybook.streaming.changes import PeriodKpiStream
from tests.support import assert_same_rows
from tests.test_storage import SCHEMA, notes


def get_optimized_plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_key_filter_is_applied_before_joining_updates(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, "id")
    lookup_keys = range(2 * MAX_PUSHDOWN_KEYS)
    table.replace(notes(spark, 0, 5000, "old"))
    table.upsert(notes(spark, 0, 10, "new"))
    result_df = table.read_narrowed(spark.range(len(lookup_keys)), "id")
    # Top-down plan order: the anti-join, its input semi-join on the stored rows, then the semi-join on the updates.
    assert re.findall(r"Join (\w+)", get_optimized_plan(result_df)) == [
        "LeftAnti",
        "LeftSemi",
        "LeftSemi",
    ]
    assert_same_rows(
        result_df, [(key, "new" if key < 10 else "old") for key in lookup_keys]
    )


@pytest.mark.parametrize("keys", [1, MAX_PUSHDOWN_KEYS + 1])
def test_filtered_read_handles_updates_deletes_duplicates_and_null_keys(
    spark, tmp_path, keys
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, "id")
    unchanged_rows = [(None, "a"), (1, "a"), (1, "a")]
    table.replace(
        spark.createDataFrame(
            [*unchanged_rows, (2, "a"), (2, "a"), (3, "b"), (4, "a"), (5, None)], SCHEMA
        )
    )
    for rows in ([(2, "a"), (None, "b")], [], [(2, "b"), (3, "a")]):
        table.upsert(spark.createDataFrame(rows, SCHEMA))
    table.upsert(notes(spark, 4, 5, "a").withColumn(DELETED_COLUMN, lit(True)))
    keys_df = notes(spark, 0, keys, "a")
    assert_same_rows(table.read_narrowed(keys_df, "note"), [*unchanged_rows, (3, "a")])
    assert_same_rows(
        prefilter_by_keys(table.read(), keys_df, "note"), [*unchanged_rows, (3, "a")]
    )


@pytest.mark.parametrize("extract", ["faulty_extract", "empty_extract"])
def test_initial_totals_scan_orders_once(
    spark, extract, request, tmp_path, monkeypatch
):
    books = open_books(spark, request.getfixturevalue(extract))
    plans = []
    job = PeriodKpiStream(books, str(tmp_path))
    original_replace = job._totals.replace

    def capture_plan_and_replace(df):
        plans.append(get_optimized_plan(df))
        original_replace(df)

    monkeypatch.setattr(job._totals, "replace", capture_plan_and_replace)
    job.prepare()
    job.prepare()
    assert [plan.count("Relation [order_identifier") for plan in plans] == [1]
    assert_same_rows(job._totals.read(), books.totals())


def test_batch_histories_are_materialized_once(spark, awkward_extract, tmp_path):
    books = open_books(spark, awkward_extract)
    changes_df = Extract(spark, awkward_extract)["order_changes"]
    store = TrackedOrderStore(books, str(tmp_path / "orders"))
    store.reload(books.source_orders)
    delta = store.delta(
        store.pending(changes_df), StoragePath(spark, str(tmp_path / "batch"))
    )
    assert "Aggregate" not in get_optimized_plan(delta.histories)
