"""Diff two copies of the orders table, such as a fresh extract and a store maintained from a change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, count, when

from tallybook.functions.numbers import round_to_cents, sum_money
from tallybook.operators.hash_tree import find_differing_rows
from tallybook.rules import DEFAULT_RULES, Rules
from tallybook.sources.schemas import BILLING_ORDERS


def order_differences(
    before: DataFrame, after: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per added, removed or changed order, with its contribution to the cash and refund gaps.

    The two copies are compared directly, so no change history is required. Cash is the positive total of a
    settled order, while refunds count regardless of status. Each gap column sums to the difference between the
    copies' totals. ``subscription_id`` comes from ``after``, or from ``before`` for a removed order.
    """

    def cash_amount(order: Column) -> Column:
        is_counted = order["order_status"].isin(*rules.settled_statuses) & (
            order["total_amt"] > 0
        )
        return round_to_cents(when(is_counted, order["total_amt"]))

    def refund_amount(order: Column) -> Column:
        return round_to_cents(when(order["refund_amount"] > 0, order["refund_amount"]))

    old_order = col("before")
    new_order = col("after")
    return find_differing_rows(
        before.select(*BILLING_ORDERS.names), after, "order_identifier"
    ).select(
        "order_identifier",
        "change",
        array_join("changed_columns", ",").alias("changed_columns"),
        coalesce(new_order, old_order)["subscription_id"].alias("subscription_id"),
        round_to_cents(cash_amount(new_order) - cash_amount(old_order)).alias(
            "cash_gap"
        ),
        round_to_cents(refund_amount(new_order) - refund_amount(old_order)).alias(
            "refund_gap"
        ),
    )


def summarize_differences(differences: DataFrame) -> DataFrame:
    """Aggregate order counts and gaps by change type and changed columns, largest absolute cash gap first."""
    gap_sums = (sum_money(name).alias(name) for name in ("cash_gap", "refund_gap"))
    summary = differences.groupBy("change", "changed_columns").agg(
        count("*").alias("orders"), *gap_sums
    )
    return summary.orderBy(F.abs("cash_gap").desc(), "change", "changed_columns")
