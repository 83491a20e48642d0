"""Detect product rule violations: repeat trials, overlapping subscriptions and disallowed plan changes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    replace,
    when,
    xxhash64,
)

from tallybook.functions.conditions import any_of, is_true
from tallybook.functions.numbers import sum_counts
from tallybook.ledger.books import Books
from tallybook.ledger.profiles import filter_phone_contacts
from tallybook.metrics.trials import trials
from tallybook.operators.components import connected_components
from tallybook.operators.joins import find_hot_keys, lookup, salted_join
from tallybook.operators.sequences import find_value_changes
from tallybook.storage.scratch import stage, stage_and_clean_up

# Maps each plan segment to the segments it can be upgraded to.
ALLOWED_UPGRADES = {
    "Free Monthly": (
        "Lite Monthly",
        "Lite Yearly",
        "Unlimited Monthly",
        "Unlimited Yearly",
    ),
    "Lite Monthly": ("Lite Yearly", "Unlimited Monthly", "Unlimited Yearly"),
    "Lite Yearly": ("Unlimited Yearly",),
    "Unlimited Monthly": ("Lite Yearly", "Unlimited Yearly"),
}


def user_rule_violations(books: Books) -> DataFrame:
    """Return subscriptions that are repeat trials or started while the user's earlier subscription had access.

    To avoid a pairwise self-join, subscriptions are aggregated by user and start date, a window
    accumulates the preceding dates, and each subscription is joined to the single row for its user
    and start date. Ties on start date are broken by the smaller subscription id.

    Each window partition holds at most one row per calendar day. Only hot (user, date) keys are salted.
    """
    subscription_starts = books.subscriptions.select(
        "subscription_id",
        "user_id",
        col("first_order_date").alias("start_date"),
        "access_end",
        "has_trial",
    )
    user_day_hash = xxhash64("user_id", "start_date")
    subscriptions = stage(subscription_starts, "starts").withColumn(
        "user_day", user_day_hash
    )
    subscription_id = col("subscription_id")
    has_access = col("access_end") > col("start_date")
    daily_stats = subscriptions.groupBy("user_id", "start_date").agg(
        F.max("access_end").alias("last_end"),
        F.min(when(col("has_trial"), subscription_id)).alias("first_trial"),
        F.min(when(has_access, subscription_id)).alias("first_with_access"),
    )
    prior_days_window = (
        Window.partitionBy("user_id")
        .orderBy("start_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_stats = daily_stats.select(
        "*",
        user_day_hash.alias("user_day"),
        F.max("last_end").over(prior_days_window).alias("earlier_end"),
        count("first_trial").over(prior_days_window).alias("earlier_trials"),
    )
    join_keys = ["user_day", "user_id", "start_date"]
    hot_keys = find_hot_keys(subscriptions, "user_day")
    joined = salted_join(
        subscriptions,
        daily_stats,
        join_keys,
        "left",
        hot_keys=hot_keys,
        spread_by=["subscription_id"],
    )
    is_repeat_trial = col("has_trial") & (
        (col("earlier_trials") > 0) | (col("first_trial") < subscription_id)
    )
    has_overlap = has_access & (
        (col("earlier_end") > col("start_date"))
        | (col("first_with_access") < subscription_id)
    )
    return joined.filter(is_repeat_trial | has_overlap).select(
        "subscription_id",
        "user_id",
        "start_date",
        is_true(is_repeat_trial).alias("repeat_trial"),
        is_true(has_overlap).alias("overlaps_earlier"),
    )


def upgrade_paths(books: Books) -> DataFrame:
    """Count the transitions between plan segments and flag whether each is an allowed upgrade."""
    dated_orders = books.clean.filter(col("subscribed_date").isNotNull())
    transitions = find_value_changes(
        dated_orders,
        "subscription_id",
        ["subscribed_date", "order_identifier"],
        "plan_segment",
    )
    is_allowed = any_of(
        (col("from_segment") == source) & col("to_segment").isin(*targets)
        for source, targets in ALLOWED_UPGRADES.items()
    )
    return (
        transitions.groupBy(
            col("before").alias("from_segment"), col("after").alias("to_segment")
        )
        .agg(
            count("*").alias("moves"),
            count_distinct("subscription_id").alias("unique_subs"),
        )
        .withColumn("allowed", is_allowed)
    )


def linked_accounts(
    books: Books, accounts: DataFrame, contacts: DataFrame, payment_options: DataFrame
) -> DataFrame:
    """Assign every account to a connected component, linked by shared phone numbers or gateway accounts.

    ``group_id`` is the smallest user id in the component. ``group_trials`` above 1 suggests that one
    person took multiple trials.
    """
    users = accounts.select("user_id")
    user_count = users.count()
    trial_counts = trials(books).groupBy("user_id").agg(count("*").alias("trials"))

    def assign_groups() -> DataFrame:
        components = connected_components(
            _shared_attribute_edges(users, user_count, contacts, payment_options)
        ).toDF("user_id", "group_id")
        grouped_users = users.join(components, "user_id", "left").join(
            trial_counts, "user_id", "left"
        )
        return grouped_users.withColumn("group_id", coalesce("group_id", "user_id"))

    members = stage_and_clean_up(books.spark, assign_groups, "group-members")
    group_totals = members.groupBy("group_id").agg(
        count("*").alias("group_size"), sum_counts("trials").alias("group_trials")
    )
    joined = lookup(
        members,
        group_totals,
        "group_id",
        spread_by=["user_id"],
        max_table_rows=user_count,
    )
    return joined.select("user_id", "group_id", "group_size", "group_trials")


def _shared_attribute_edges(
    users: DataFrame, user_count: int, contacts: DataFrame, payment_options: DataFrame
) -> DataFrame:
    """Build edges from each user sharing a value to the smallest user id with that value.

    This star topology avoids generating an edge for every pair of users.
    """

    def extract_attribute(df: DataFrame, column: str) -> DataFrame:
        value = replace(col(column), lit(" "), lit(""))
        return df.filter(value != "").select(
            "user_id", concat(lit(f"{column}:"), value).alias("value")
        )

    attributes = extract_attribute(
        filter_phone_contacts(contacts), "contact_value"
    ).unionByName(extract_attribute(payment_options, "customer_ref"))
    find_hot_users = partial(find_hot_keys, attributes, "user_id")
    account_attributes = lookup(
        attributes.distinct(),
        users,
        "user_id",
        spread_by=["value"],
        max_table_rows=user_count,
        hot_keys=find_hot_users,
    )
    shared_values = (
        account_attributes.groupBy("value")
        .agg(
            F.min("user_id").alias("first_holder"),
            F.max("user_id").alias("last_holder"),
        )
        .filter("first_holder < last_holder")
    )
    find_hot_values = partial(find_hot_keys, attributes, "value")
    joined = lookup(
        account_attributes,
        shared_values,
        "value",
        spread_by=["user_id"],
        hot_keys=find_hot_values,
    )
    return joined.select("user_id", "first_holder")
