"""Skew-aware joins on subscription, user and plan ids, any of which may have hot keys."""

from __future__ import annotations

from collections import Counter
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tallybook.operators.joins import (
    MAX_HOT_KEYS,
    HotKeys,
    find_hot_keys,
    is_broadcastable,
    lookup,
    salted_join,
    salted_right_join,
)


class KeyJoins:
    """Joins that choose their strategy from statistics on stored tables, computed on first use and cached.

    Args:
        orders: Must have ``subscription_id``, with the same key distribution as the rows to be joined.
        subscriptions: Must have ``user_id`` and at least one row per subscription.
        plans: All plans. Required only for joins by plan.
    """

    def __init__(
        self,
        orders: DataFrame,
        subscriptions: DataFrame,
        plans: DataFrame | None = None,
    ) -> None:
        self._orders = orders
        self._subscriptions = subscriptions
        self._plans = plans

    def by_subscription(
        self,
        orders: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        max_table_rows: int | None = None,
    ) -> DataFrame:
        """Join orders to a table with one row per subscription. ``max_table_rows`` defaults to all subscriptions."""
        return lookup(
            orders,
            lookup_df,
            "subscription_id",
            how,
            spread_by=["order_identifier"],
            max_table_rows=(
                self._max_subscriptions if max_table_rows is None else max_table_rows
            ),
            hot_keys=lambda: self._hot_subscriptions,
        )

    def to_all_subscriptions(
        self, orders: DataFrame, lookup_df: DataFrame
    ) -> DataFrame:
        """Right-join orders to a subscription table, with null order columns where ``has_orders`` is false."""
        hot_keys = self._hot_subscriptions
        salt_cols = ["order_identifier"]
        return salted_right_join(
            orders,
            lookup_df,
            "subscription_id",
            "has_orders",
            hot_keys=hot_keys,
            spread_by=salt_cols,
        )

    def by_user(self, subscriptions: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Left-join subscriptions to a table with one row per user."""
        hot_keys = self._hot_users
        return salted_join(
            subscriptions,
            lookup_df,
            ["user_id"],
            "left",
            hot_keys=hot_keys,
            spread_by=["subscription_id"],
        )

    def orders_by_user(self, orders: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Left-join ledger rows to a table with one row per user."""
        hot_keys = self._hot_among_orders("user_id")
        return salted_join(
            orders,
            lookup_df,
            ["user_id"],
            "left",
            hot_keys=hot_keys,
            spread_by=["order_identifier"],
        )

    def by_plan(self, df: DataFrame, plans: DataFrame, how: str = "inner") -> DataFrame:
        """Join orders or subscriptions to a subset of the plans. There are usually few plans, each a hot key."""
        if self._has_few_plans:
            return df.join(broadcast(plans), "plan_id", how)
        salt_cols = [
            name
            for name in ("subscription_id", "order_identifier")
            if name in df.columns
        ]
        return lookup(
            df,
            plans,
            "plan_id",
            how,
            spread_by=salt_cols,
            hot_keys=lambda: self._hot_plans,
        )

    def _hot_among_orders(self, column: str) -> HotKeys:
        """Find hot values of ``column``: those shared by many subscriptions, or on a subscription with many orders."""
        salt_counts = Counter(find_hot_keys(self._subscriptions, column))
        hot_rows = self._subscriptions.filter(
            col("subscription_id").isin(*self._hot_subscriptions)
        )
        for subscription_id, value in (
            hot_rows.select("subscription_id", column).distinct().take(MAX_HOT_KEYS)
        ):
            salt_counts[value] += self._hot_subscriptions[subscription_id]
        return salt_counts

    @cached_property
    def _has_few_plans(self) -> bool:
        return is_broadcastable(self._plans)

    @cached_property
    def _hot_plans(self) -> HotKeys:
        return self._hot_among_orders("plan_id")

    @cached_property
    def _max_subscriptions(self) -> int:
        return self._subscriptions.count()

    @cached_property
    def _hot_subscriptions(self) -> HotKeys:
        return find_hot_keys(self._orders, "subscription_id")

    @cached_property
    def _hot_users(self) -> HotKeys:
        return find_hot_keys(self._subscriptions, "user_id")
