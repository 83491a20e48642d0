"""Update stored orders incrementally from a change data capture (CDC) feed, avoiding full reloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallybook.ledger.books import SourceBooks
from tallybook.ledger.changes import OrderDelta, latest_order_changes
from tallybook.ledger.orders import HISTORY_COLUMNS, labels, order_histories
from tallybook.sources.schemas import BILLING_ORDERS
from tallybook.storage.keyed import DELETED_COLUMN, KeyedTable
from tallybook.storage.paths import StoragePath
from tallybook.storage.scratch import materialize, temporary_folder
from tallybook.storage.tables import Table

_LABEL_COLUMNS = ("subscription_type", "scope")
_HISTORY_FIELDS = "subscription_id bigint, first_settled_ts timestamp_ntz, first_charge_ts timestamp_ntz, is_qa boolean"
_RESTATEMENT_FIELDS = (
    "order_identifier string, subscription_id bigint, change string, "
    "old_type string, new_type string, old_scope string, new_scope string"
)


class OrderStore:
    """A table of billing orders that records the ``last_change_id`` applied to each order.

    A merge writes only the changed orders. Deletes are kept as tombstones, so duplicate or superseded
    changes are ignored regardless of arrival order.
    """

    order_by: Sequence[str] = ()

    def __init__(
        self, spark: SparkSession, path: str, text_columns: Sequence[str] = ()
    ) -> None:
        extra = [
            StructField("last_change_id", LongType()),
            *(StructField(name, StringType()) for name in text_columns),
        ]
        schema = StructType([*BILLING_ORDERS, *extra])
        self.table = KeyedTable(
            spark, path, schema, "order_identifier", order_by=self.order_by
        )

    def exists(self) -> bool:
        return self.table.exists()

    def read(self) -> DataFrame:
        return self.table.read()

    def reload(self, orders: DataFrame) -> None:
        """Overwrite the table with a full extract."""
        self.table.replace(orders.withColumn("last_change_id", lit(None)))

    def merge(self, changes: DataFrame) -> None:
        self.table.upsert(self.pending(changes))

    def pending(self, changes: DataFrame) -> DataFrame:
        """Return the ``latest_order_changes`` newer than the stored state. Reads only previously changed orders."""
        applied = self.table.read_unresolved().select(
            col("order_identifier").alias("applied_to"),
            col("last_change_id").alias("applied_id"),
        )
        is_stale = expr(
            "order_identifier = applied_to AND last_change_id <= applied_id"
        )
        return latest_order_changes(changes).join(
            applied.filter(col("applied_id").isNotNull()), is_stale, "left_anti"
        )


class TrackedOrderStore(OrderStore):
    """An ``OrderStore`` that computes the ledger delta for a batch of changes, reading little beyond the batch.

    Orders are sorted by subscription, and each subscription's history is stored in a side table. That table is
    only a cache: a changed history is invalidated before the orders are updated and recomputed when next
    needed, so a job can safely fail between any two writes.
    """

    order_by = ("subscription_id", "order_identifier")

    def __init__(
        self, books: SourceBooks, path: str, text_columns: Sequence[str] = ()
    ) -> None:
        super().__init__(books.spark, path, text_columns)
        self._books = books
        self._text_columns = text_columns
        schema = StructType.fromDDL(_HISTORY_FIELDS)
        key = "subscription_id"
        self._histories = KeyedTable(
            books.spark, f"{path}_histories", schema, key, order_by=[key]
        )

    def reload(self, orders: DataFrame, histories: DataFrame | None = None) -> None:
        """Overwrite the store with a full extract. Pass materialized ``order_histories`` to avoid recomputing them."""
        if self._histories.exists():
            self._histories.replace(self._histories.read().limit(0))
        super().reload(orders)
        self._histories.replace(
            order_histories(self.read(), self._books.rules)
            if histories is None
            else histories
        )

    def delta(
        self, pending: DataFrame, scratch: StoragePath, also: DataFrame | None = None
    ) -> OrderDelta:
        def lookup_orders(keys: DataFrame, key_column: str) -> DataFrame:
            return self.table.read_narrowed(keys, key_column).drop(*self._text_columns)

        books = self._books.with_orders(self.read().drop(*self._text_columns))
        return OrderDelta(
            books, lookup_orders, self._histories.read(), pending, scratch, also
        )

    def commit(self, delta: OrderDelta, orders: DataFrame) -> None:
        """Update the history cache from ``delta``, then upsert the ``orders`` affected by its changes."""
        is_changed = " OR ".join(
            f"NOT before_{name} <=> after_{name}" for name in HISTORY_COLUMNS
        )
        columns = (
            *(f"after_{name} AS {name}" for name in HISTORY_COLUMNS),
            f"{is_changed} AS {DELETED_COLUMN}",
        )
        self._histories.upsert(
            delta.histories.filter("in_doubt").selectExpr("subscription_id", *columns)
        )
        self.table.upsert(orders)


class LabelledOrderStore:
    """Ledger orders labelled with ``subscription_type`` and ``scope``. A refresh relabels only affected orders."""

    def __init__(self, books: SourceBooks, output_dir: str) -> None:
        self._books = books
        self.orders = TrackedOrderStore(
            books, f"{output_dir}/labelled_orders", _LABEL_COLUMNS
        )
        self._report = Table(
            books.spark,
            f"{output_dir}/restated_orders",
            StructType.fromDDL(_RESTATEMENT_FIELDS),
        )

    def rebuild(self) -> None:
        """Label all source orders and overwrite the store."""
        self.orders.reload(self._books.labelled_orders())

    def refresh(self, changes: DataFrame) -> DataFrame:
        """Apply ``changes`` and return the orders that were 'added', 'removed' or 'restated'."""
        with temporary_folder(self._books.spark, "relabel") as scratch:
            pending = materialize(self.orders.pending(changes), scratch / "pending")
            if pending.isEmpty():
                return self._report.read().limit(0)
            delta = self.orders.delta(pending, scratch)
            diff_df = self._differences(delta, pending, scratch)
            # Write the report first: if the job fails before the commit, the same changes are still pending.
            report = diff_df.withColumnsRenamed(
                {"subscription_type": "new_type", "scope": "new_scope"}
            )
            self._report.replace(report.filter(col("change").isNotNull()))
            self.orders.commit(delta, diff_df)
        return self._report.read()

    def _differences(
        self, delta: OrderDelta, pending: DataFrame, scratch: StoragePath
    ) -> DataFrame:
        """Return the rows to upsert, with their previous labels. Orders not in the ledger become tombstones."""
        columns = (
            "sign",
            *BILLING_ORDERS.names,
            "last_change_id",
            *labels(self._books.rules),
        )
        affected = materialize(
            delta.altered_orders().select(*columns), scratch / "altered"
        )
        new_df = affected.filter("sign > 0")
        old_df = affected.filter("sign < 0").select(
            "order_identifier", "subscription_id", *_LABEL_COLUMNS
        )
        old_df = old_df.toDF(
            "order_identifier", "old_subscription_id", "old_type", "old_scope"
        )
        pending_ids = pending.select(
            "order_identifier", col("last_change_id").alias("pending_id")
        )

        existed_before = col("old_scope").isNotNull()
        exists_now = col("scope").isNotNull()
        change_type = (
            when(exists_now & ~existed_before, "added")
            .when(existed_before & ~exists_now, "removed")
            .when(
                expr("old_type != subscription_type OR old_scope != scope"), "restated"
            )
        )
        joined_df = new_df.join(old_df, "order_identifier", "full").join(
            pending_ids, "order_identifier", "full"
        )
        return joined_df.withColumns(
            {
                "change": change_type,
                "subscription_id": coalesce("subscription_id", "old_subscription_id"),
                "last_change_id": coalesce("pending_id", "last_change_id"),
                DELETED_COLUMN: ~exists_now,
            }
        ).filter("change IS NOT NULL OR pending_id IS NOT NULL")
