"""Apply a change data capture (CDC) feed of orders, which may contain duplicate and out-of-order rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, isnotnull, lit, when

from tallybook.functions import billing
from tallybook.ledger.books import SourceBooks
from tallybook.ledger.orders import ACCOUNT_COLUMNS, HISTORY_COLUMNS, history_aggregates
from tallybook.operators.pruning import (
    collect_if_small,
    pushdown_isin,
    prefilter_by_keys,
)
from tallybook.operators.reshape import explode_rows, union_all
from tallybook.operators.sequences import first_per_key
from tallybook.sources.schemas import BILLING_ORDERS
from tallybook.storage.keyed import DELETED_COLUMN
from tallybook.storage.paths import StoragePath
from tallybook.storage.scratch import materialize

_SIGNS = {"before": -1, "after": 1}
_KEY = "subscription_id"

# Like ``prefilter_by_keys``, with the stored orders bound as the DataFrame to filter.
OrderFinder = Callable[[DataFrame, str], DataFrame]

# A history can change only if a changed order is flagged as QA, or is no later than the first settled or charge time.
_NEEDS_RECOMPUTE_SQL = """(
    is_qa IS NULL OR edited_is_qa
    OR edited_first_settled_ts <= coalesce(first_settled_ts, edited_first_settled_ts)
    OR edited_first_charge_ts <= coalesce(first_charge_ts, edited_first_charge_ts)
) IS TRUE"""


def latest_order_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate to the change with the highest id per order, adding ``last_change_id`` and ``is_deleted``."""
    return first_per_key(changes, ["order_identifier"], [desc("change_id")]).select(
        *BILLING_ORDERS.names,
        col("change_id").alias("last_change_id"),
        billing.is_delete().alias(DELETED_COLUMN),
    )


def apply_changes(orders: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from ``latest_order_changes`` to ``orders``."""
    unchanged = orders.join(
        latest_changes.select("order_identifier"), "order_identifier", "left_anti"
    )
    return unchanged.unionByName(
        latest_changes.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN),
        allowMissingColumns=True,
    )


class OrderDelta:
    """The effect of ``latest_order_changes`` on the orders in ``books`` and on their subscriptions' histories.

    Unchanged orders are read only for subscriptions whose history must be recomputed. A hot subscription that has
    a third of all orders and appears in every batch therefore costs no more than its changes.

    Args:
        find_orders: Reads the orders in ``books``, prefiltered by a DataFrame of keys.
        known_histories: Existing ``order_histories`` of any subscriptions. Missing ones are computed from orders.
        also: Additional subscriptions to include in ``histories``.

    Attributes:
        touched: A materialized table with one row per subscription affected by the changes or listed in ``also``.
        histories: The ``before_*`` and ``after_*`` history of each, with ``in_doubt`` set if it was recomputed.
    """

    def __init__(
        self,
        books: SourceBooks,
        find_orders: OrderFinder,
        known_histories: DataFrame,
        latest_changes: DataFrame,
        scratch_dir: StoragePath,
        also: DataFrame | None = None,
    ) -> None:
        preimages = _with_presence_flags(
            _lookup_stored_orders(books.source_orders, find_orders, latest_changes),
            before=True,
            after=False,
        )
        postimages = _with_presence_flags(
            latest_changes.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN),
            before=False,
            after=True,
        )
        changed_orders = materialize(
            union_all([preimages, postimages]), scratch_dir / "edited"
        )

        affected = (
            changed_orders
            if also is None
            else union_all([changed_orders, also.select(_KEY)])
        )
        change_aggs = (
            column.alias(f"edited_{name}")
            for name, column in history_aggregates(books.rules).items()
        )
        joined = (
            affected.groupBy(_KEY)
            .agg(*change_aggs)
            .join(prefilter_by_keys(known_histories, affected, _KEY), _KEY, "left")
        )
        self.touched = materialize(
            joined.withColumn("in_doubt", expr(_NEEDS_RECOMPUTE_SQL)),
            scratch_dir / "touched",
        )

        recompute_keys = self.touched.filter("in_doubt").select(_KEY)
        prefiltered = find_orders(recompute_keys, _KEY)
        matched = books.joins.by_subscription(
            prefiltered, recompute_keys, "left_semi", recompute_keys.count()
        )
        unchanged = matched.join(
            latest_changes.select("order_identifier"), "order_identifier", "left_anti"
        )
        staged_unchanged = materialize(unchanged, scratch_dir / "others")
        self._orders = union_all(
            [
                _with_presence_flags(staged_unchanged, before=True, after=True),
                changed_orders,
            ]
        )
        self._books = books
        self.histories = materialize(self._histories(), scratch_dir / "histories")

    def altered_orders(self) -> DataFrame:
        """Return the pre-image (``sign`` -1) and post-image (+1) of each affected order.

        Each row is joined to its subscription, plan and history, ready for ``labels`` or ``ledger_columns``.
        Besides the changed orders, this includes orders that are relabelled because a change moved their
        subscription's first settled or first paid time, or set or cleared its QA flag.
        """
        books = self._books
        accounts = (
            prefilter_by_keys(books.access, self.touched, _KEY)
            .select(*ACCOUNT_COLUMNS)
            .join(self.histories, _KEY)
        )
        joined = books.joins.by_subscription(
            self._orders, accounts, max_table_rows=self.touched.count()
        )
        old_type, new_type = (
            billing.order_type(f"{side}_first_settled_ts", f"{side}_first_charge_ts")
            for side in _SIGNS
        )
        affected = joined.filter(
            expr("before != after OR before_is_qa != after_is_qa")
            | (old_type != new_type)
        )
        signed_rows = explode_rows(
            {
                "sign": when(col(side), sign),
                **{name: col(f"{side}_{name}") for name in HISTORY_COLUMNS},
            }
            for side, sign in _SIGNS.items()
        )
        return books.joins.by_plan(
            affected.select("*", signed_rows).filter(isnotnull("sign")), books.plans
        )

    def signed_histories(self) -> DataFrame:
        """Return each affected subscription's history before (``sign`` -1) and after (+1) the changes."""
        signed_rows = explode_rows(
            {
                "sign": lit(sign),
                **{name: col(f"{side}_{name}") for name in HISTORY_COLUMNS},
            }
            for side, sign in _SIGNS.items()
        )
        return self.histories.select(_KEY, signed_rows)

    def _histories(self) -> DataFrame:
        aggregates = (
            column.alias(f"{side}_{name}")
            for side in _SIGNS
            for name, column in history_aggregates(self._books.rules, col(side)).items()
        )
        exprs = (
            f"if(in_doubt, {side}_{name}, {name}) {side}_{name}"
            for side in _SIGNS
            for name in HISTORY_COLUMNS
        )
        recomputed = self._orders.groupBy(_KEY).agg(*aggregates)
        return self.touched.join(recomputed, _KEY, "left").selectExpr(
            _KEY, "in_doubt", *exprs
        )


def _lookup_stored_orders(
    stored_orders: DataFrame, find_orders: OrderFinder, latest_changes: DataFrame
) -> DataFrame:
    """Return the stored rows of the changed orders.

    The table is sorted by subscription, so small batches are first looked up by the subscription id in each change.
    Only new orders, and the rare ones that moved to another subscription, fall back to a Bloom filter lookup.
    """
    keys = collect_if_small(latest_changes.select("order_identifier", _KEY))
    if keys is None:
        changed_ids = latest_changes.select("order_identifier")
        return find_orders(changed_ids, "order_identifier").join(
            changed_ids, "order_identifier", "left_semi"
        )
    subscription_by_order = dict(keys)
    matched = stored_orders.filter(
        pushdown_isin(_KEY, subscription_by_order.values())
        & pushdown_isin("order_identifier", subscription_by_order)
    )
    unmatched_ids = subscription_by_order.keys() - {
        order_id for (order_id,) in matched.select("order_identifier").collect()
    }
    return matched.unionByName(
        stored_orders.filter(pushdown_isin("order_identifier", unmatched_ids))
    )


def _with_presence_flags(orders: DataFrame, *, before: bool, after: bool) -> DataFrame:
    return orders.withColumns({"before": lit(before), "after": lit(after)})
