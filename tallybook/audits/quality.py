"""Data quality checks for source rows that violate the assumptions behind the metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, min_by, when

from tallybook.functions import billing
from tallybook.functions.numbers import sum_counts
from tallybook.ledger.books import SourceBooks
from tallybook.operators.reshape import explode_rows, alias_columns


def source_quality(books: SourceBooks) -> DataFrame:
    """Count the violations and rows checked for each ``rule``, across all products and statuses.

    Orders are scanned once. They are aggregated by subscription and settled timestamp to detect ties,
    then by subscription, and only those totals are joined to the subscriptions.
    """
    is_settled = billing.is_settled(books.rules)
    is_cancelled = billing.is_cancelled(books.rules)
    is_refunded = col("refund_amount") > 0
    order_rules = {
        "other_status": ~(is_settled | is_cancelled),
        "total_mismatch": col("total_amt") != col("price") - col("discount"),
        "undated_refund": is_refunded & col("refund_ts").isNull(),
        "refund_on_live_order": is_refunded & ~is_cancelled,
    }
    order_stats = (
        books.source_orders.groupBy(
            "subscription_id", when(is_settled, col("order_ts")).alias("settled_ts")
        )
        .agg(
            F.count("*").alias("orders"),
            *(
                count_if(is_violation).alias(rule)
                for rule, is_violation in order_rules.items()
            ),
        )
        .groupBy("subscription_id")
        .agg(
            min_by("orders", "settled_ts").alias("first_settled_orders"),
            *(F.sum(column).alias(column) for column in ("orders", *order_rules)),
        )
    )
    known_plans = books.source_plans.select("plan_id", lit(True).alias("has_plan"))
    subscriptions = books.joins.by_plan(books.source_subscriptions, known_plans, "left")

    subscription_exists = isnotnull("plan_id")
    first_order_count = col("first_settled_orders")
    violations = {
        "subscriptions": {
            "unknown_plan": count_if(subscription_exists & col("has_plan").isNull()),
            "no_orders": count_if(col("orders").isNull()),
            "no_paid_till": count_if(
                subscription_exists
                & first_order_count.isNotNull()
                & col("paid_till_ts").isNull()
            ),
        },
        "orders": {
            "unknown_subscription": sum_counts("orders", ~subscription_exists),
            **{rule: sum_counts(rule) for rule in order_rules},
            "tied_first_order": sum_counts(first_order_count, first_order_count > 1),
        },
    }
    totals = subscriptions.join(order_stats, "subscription_id", "full").agg(
        count_if(subscription_exists).alias("subscriptions"),
        sum_counts("orders").alias("orders"),
        *(count for counts in violations.values() for count in alias_columns(counts)),
    )
    return totals.select(
        explode_rows(
            {"rule": lit(rule), "violations": col(rule), "checked": col(table)}
            for table, rules in violations.items()
            for rule in rules
        )
    )
