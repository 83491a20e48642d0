"""Point-in-time reconstruction of the source tables, before renewals, upgrades and refunds overwrote them.

A *cutoff* is an exclusive UTC upper bound: only events strictly before it are visible. Duplicate rows and
arrival order do not affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc,
    expr,
    last,
    lead,
    spark_partition_id,
    struct,
    when,
)

from tallybook.functions import billing
from tallybook.functions.conditions import is_true
from tallybook.ledger.books import SourceBooks
from tallybook.operators.joins import find_hot_keys, salted_join
from tallybook.operators.reshape import union_all
from tallybook.operators.sequences import first_per_key
from tallybook.rules import Rules
from tallybook.sources.schemas import EXTRACT_TABLES

REFUND_COLUMNS = ("refund_amount", "refund_ts", "refund_reason", "refund_ref")

_KEY = "subscription_id"
_COLUMNS = EXTRACT_TABLES["subscriptions"].names


def books_as_of(
    books: SourceBooks, changes_df: DataFrame, renewals_df: DataFrame, cutoff: datetime
) -> SourceBooks:
    """Return the books as of ``cutoff``, with the same report date and rules, so that any report can be rerun."""
    subscriptions_df = subscriptions_as_of(changes_df, renewals_df, [cutoff]).select(
        *_COLUMNS
    )
    orders_df = orders_as_of(books.source_orders, cutoff, books.rules)
    return SourceBooks(
        books.source_plans, subscriptions_df, orders_df, books.calendar, books.rules
    )


def orders_as_of(orders_df: DataFrame, cutoff: datetime, rules: Rules) -> DataFrame:
    """Return the orders placed before ``cutoff``. Orders refunded later revert to settled, with null refund columns."""
    is_refunded_later = first_visible_cutoff_index("refund_ts", [cutoff]) > 0
    restored_status = when(
        is_refunded_later & billing.is_cancelled(rules), rules.settled_statuses[-1]
    )
    refund_exprs = {
        name: when(~is_refunded_later, col(name)) for name in REFUND_COLUMNS
    }
    placed_df = orders_df.filter(f"order_ts < TIMESTAMP_NTZ'{cutoff}'")
    return placed_df.withColumns(
        {"order_status": restored_status.otherwise(col("order_status")), **refund_exprs}
    )


def subscriptions_as_of(
    changes_df: DataFrame, renewals_df: DataFrame, cutoffs: Sequence[datetime]
) -> DataFrame:
    """Return each subscription state, valid from index ``since`` through ``until`` of the ascending ``cutoffs``.

    A state is the latest change, unless that change is a delete, with ``paid_till_ts`` replaced by the maximum from
    any later renewals. Both inputs are first reduced to one row per subscription and cutoff to bound the window size.
    """

    def filter_visible(df: DataFrame, ts_col: str) -> DataFrame:
        visible_df = df.filter(f"{ts_col} < TIMESTAMP_NTZ'{cutoffs[-1]}'")
        return visible_df.withColumn(
            "since", first_visible_cutoff_index(ts_col, cutoffs)
        )

    keys = [_KEY, "since"]
    latest_df = first_per_key(
        filter_visible(changes_df, "change_ts"),
        keys,
        [desc("change_ts"), desc("change_id")],
    )
    latest_df = latest_df.select(*keys, struct(*changes_df.columns).alias("state"))
    # A subscription's renewals may be identical in every column, so salt the join by partition ID.
    visible_renewals_df = (
        filter_visible(renewals_df, "renewed_ts")
        .dropna(subset="paid_till_ts")
        .withColumn("task", spark_partition_id())
    )
    renewed_till_df = (
        salted_join(
            visible_renewals_df,
            latest_df,
            keys,
            "left",
            hot_keys=find_hot_keys(renewals_df, _KEY),
            spread_by=["task"],
        )
        .filter(~is_true(col("renewed_ts") <= col("state.change_ts")))
        .groupBy(*keys)
        .agg(F.max("paid_till_ts").alias("renewed_till"))
    )

    subscription_window = Window.partitionBy(_KEY).orderBy(
        "since", asc_nulls_first("renewed_till")
    )
    change_window = subscription_window.partitionBy(
        _KEY, "state.change_ts", "state.change_id"
    )
    window_exprs = {
        "state": last("state", ignorenulls=True).over(subscription_window),
        "until": lead("since", default=len(cutoffs)).over(subscription_window) - 1,
    }
    paid_till = coalesce(
        F.max("renewed_till").over(change_window), "state.paid_till_ts"
    )
    return (
        union_all([latest_df, renewed_till_df])
        .withColumns(window_exprs)
        .withColumn("state", col("state").withField("paid_till_ts", paid_till))
        .select("state.*", "since", "until")
        .filter(~billing.is_delete() & (col("since") <= col("until")))
        .select(*_COLUMNS, "since", "until")
    )


def first_visible_cutoff_index(ts_col: str, cutoffs: Sequence[datetime]) -> Column:
    """Return the zero-based index of the first of the ascending ``cutoffs`` after ``ts_col``; 0 if it is null."""
    cases = (
        f"WHEN {ts_col} >= TIMESTAMP_NTZ'{cutoff}' THEN {index}"
        for index, cutoff in enumerate(cutoffs, 1)
    )
    return expr(f"CASE {' '.join(reversed(list(cases)))} ELSE 0 END")
