"""Reconstruct plan history and grace periods, which current rows overwrite, from the subscription change log.

The log may contain duplicate and out-of-order rows, and may be heavily skewed toward one subscription.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallybook.functions import billing
from tallybook.functions.dates import local_date
from tallybook.functions.numbers import sum_money
from tallybook.ledger.books import SourceBooks
from tallybook.ledger.orders import reported_plans
from tallybook.operators.reshape import union_all
from tallybook.operators.sequences import first_per_key, with_previous_value
from tallybook.rules import Rules
from tallybook.storage.paths import StoragePath
from tallybook.storage.scratch import temporary_folder


def plan_history(books: SourceBooks, changes: DataFrame) -> DataFrame:
    """Return one row per interval a subscription spent on a plan (SCD Type 2), with its settled orders and cash.

    An interval runs from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null while current). It ends
    with a delete or a plan switch. No product or QA filter applies, and orders outside every interval are
    excluded. Orders are assigned to intervals by sorting them together with the switches, avoiding a range join.
    """
    orders = books.source_orders.filter(billing.is_settled(books.rules)).select(
        "subscription_id",
        col("order_ts").alias("moment"),
        xxhash64("order_identifier").alias("order"),
        "total_amt",
    )
    is_switch = isnull("order")
    switched_at = when(is_switch, col("moment"))
    with temporary_folder(books.spark, "plan-switches") as scratch_dir:
        combined = union_all([_plan_switches(changes, scratch_dir), orders])
        events = with_previous_value(
            combined, "subscription_id", ["moment", "order"], switched_at
        )
    is_interval_start = col("moment") == col("valid_from")
    intervals = (
        events.withColumn(
            "valid_from", explode(array_compact(array("previous", switched_at)))
        )
        .groupBy("subscription_id", "valid_from")
        .agg(
            F.max(when(~is_interval_start, switched_at)).alias("valid_to"),
            F.max(when(is_interval_start, col("plan_id"))).alias("plan_id"),
            count("order").alias("settled_orders"),
            sum_money("total_amt", billing.is_charged()).alias("cash"),
        )
        .filter(isnotnull("plan_id"))
    )
    enriched = books.joins.by_plan(
        intervals, reported_plans(books.source_plans, books.rules.unfiltered()), "left"
    )
    return enriched.select(
        *intervals.columns[:4], "plan_segment", "settled_orders", "cash"
    )


def failed_renewals(changes: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per subscription and failed renewal, with local ``failed_on``, ``deadline`` and ``paid_on`` dates.

    A renewal fails at the first change that shows a grace period for a given ``paid_till`` date. It is paid at the
    first later change that advances ``paid_till``, if any. The deadline is the latest grace period end set before that.
    """

    def resolve_failure(failure: Column, index: Column) -> Column:
        def update_state(state: Column, change: Column) -> Column:
            return (
                when(isnotnull(state["paid_on"]), state)
                .when(
                    change["paid_till"] > failure["paid_till"],
                    state.withField("paid_on", change["day"]),
                )
                .otherwise(
                    state.withField(
                        "deadline", greatest(state["deadline"], change["end_date"])
                    )
                )
            )

        null_paid_on = lit(None).cast("date").alias("paid_on")
        initial_state = struct(
            failure["day"].alias("failed_on"),
            failure["end_date"].alias("deadline"),
            null_paid_on,
        )
        return when(
            failure["is_failure"],
            aggregate(
                F.slice("steps", index + 1, size("steps")), initial_state, update_state
            ),
        )

    sorted_changes = sort_array(
        collect_list(struct("place", "day", "paid_till", "end_date", "is_failure"))
    )
    histories = (
        _billing_relevant_changes(changes, rules)
        .groupBy("subscription_id")
        .agg(sorted_changes.alias("steps"))
    )
    return histories.select(
        "subscription_id", inline(array_compact(transform("steps", resolve_failure)))
    )


def _plan_switches(changes: DataFrame, scratch_dir: StoragePath) -> DataFrame:
    """Return the timestamps at which a subscription's plan changed. A delete sets the plan to null."""
    deduplicated = first_per_key(
        changes, ["subscription_id", "change_ts"], [desc("change_id")]
    )
    plan_id = when(~billing.is_delete(), col("plan_id"))
    states = deduplicated.select(
        "subscription_id", col("change_ts").alias("moment"), plan_id.alias("plan_id")
    )
    with_previous = with_previous_value(
        states, "subscription_id", ["moment"], struct("plan_id"), scratch_dir
    )
    return with_previous.filter("NOT plan_id <=> previous.plan_id").select(
        *states.columns
    )


def _billing_relevant_changes(changes: DataFrame, rules: Rules) -> DataFrame:
    """Return failures, and changes that set a new maximum ``paid_till`` or ``end_date`` since the last failure.

    Only these can pay a failed renewal or extend its grace period. They are deduplicated at date granularity, so
    their count is bounded by the calendar, regardless of how many changes a subscription has.
    """
    sort_keys = ["change_ts", "change_id"]
    date_sources = {
        "day": "change_ts",
        "paid_till": "paid_till_ts",
        "end_date": "end_ts",
    }
    local_dates = (
        local_date(utc_column, rules.time_zone).alias(name)
        for name, utc_column in date_sources.items()
    )
    upserts = changes.filter(~billing.is_delete()).select(
        "subscription_id", *sort_keys, *local_dates
    )
    failures = first_per_key(
        upserts.filter(billing.in_grace_period()),
        ["subscription_id", "paid_till"],
        sort_keys,
    )
    failure_markers = failures.select(
        "subscription_id", *sort_keys, col("paid_till").alias("overdue")
    )
    is_change = isnull("overdue")
    events = union_all([failure_markers, upserts.distinct()])
    first_occurrences = (
        with_previous_value(
            events, "subscription_id", [*sort_keys, is_change], col("overdue")
        )
        .filter(is_change & isnotnull("previous"))
        .groupBy("subscription_id", "previous", "paid_till", "end_date")
        .agg(F.min("place").alias("place"), F.min("day").alias("day"))
    )
    failure_window = Window.partitionBy("subscription_id", "previous").orderBy("place")
    prior_window = failure_window.rowsBetween(Window.unboundedPreceding, -1)
    extends_paid_till, extends_end_date = (
        col(name) > F.max(name).over(prior_window) for name in ("paid_till", "end_date")
    )
    flags = {
        "is_failure": count("*").over(prior_window) == 0,
        "goes_further": extends_paid_till | extends_end_date,
    }
    return first_occurrences.withColumns(flags).filter("is_failure OR goes_further")
