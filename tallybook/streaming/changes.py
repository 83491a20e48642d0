"""Streaming jobs for the order change (CDC) feed, which contains duplicate and out-of-order events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, hour, to_date
from pyspark.sql.types import StructType

from tallybook.functions import billing
from tallybook.ledger.books import SourceBooks
from tallybook.ledger.orders import ledger_columns, order_histories
from tallybook.ledger.totals import DAY_COLUMNS, TYPE_COUNTS, daily_totals
from tallybook.metrics.flows import REVENUE_COLUMNS, flow_measures
from tallybook.operators.periodic import aggregate_by_period
from tallybook.plans.order_store import OrderStore, TrackedOrderStore
from tallybook.plans.parallel import in_parallel
from tallybook.rules import DEFAULT_RULES, Rules
from tallybook.sources.schemas import ORDER_CHANGES
from tallybook.storage.scratch import materialize, temporary_folder
from tallybook.storage.tables import Table
from tallybook.streaming.increments import add_to_totals, deduplicate_stream
from tallybook.streaming.job import StreamJob

_HOURLY_SCHEMA = "hour_start timestamp_ntz, changes bigint, inserts bigint, deletes bigint, failures bigint, cancellations bigint"


class OrderUpsertStream(StreamJob):
    """Merges the change feed into an orders table initialized from ``initial_orders``."""

    input_schema = ORDER_CHANGES

    def __init__(self, initial_orders: DataFrame, output_dir: str) -> None:
        super().__init__(initial_orders.sparkSession, output_dir)
        self._initial_orders = initial_orders
        self._orders = OrderStore(self.spark, f"{output_dir}/orders")

    def prepare(self) -> None:
        if not self._orders.exists():
            self._orders.reload(self._initial_orders)

    def apply_batch(self, batch_df: DataFrame, tag: str) -> None:
        self._orders.merge(batch_df)

    def result(self) -> DataFrame:
        return self._orders.read()


class PeriodKpiStream(StreamJob):
    """Incrementally maintains the orders table and the dashboard's order, revenue and cancellation KPIs.

    The job stores daily totals. For each order that a batch changes or reclassifies, it subtracts the
    old contribution and adds the new one. The totals do not depend on the report date, so the job can
    be restarted with a different one. A new extract requires a new output folder.
    """

    input_schema = ORDER_CHANGES

    def __init__(self, books: SourceBooks, output_dir: str) -> None:
        super().__init__(books.spark, output_dir)
        self._books = books
        self._orders = TrackedOrderStore(books, f"{output_dir}/orders")
        self._totals = Table(
            self.spark, f"{output_dir}/daily_totals", books.totals().schema
        )
        self._kpis = Table(
            self.spark, f"{output_dir}/period_kpis", self._current_kpis().schema
        )

    def prepare(self) -> None:
        """Initialize the tables, materializing subscription histories once since orders and totals both need them."""
        books = self._books
        self.require_same(books)
        if not (self._orders.exists() and self._totals.exists()):
            with temporary_folder(self.spark, "kpi-start") as scratch_dir:
                histories = materialize(
                    order_histories(books.source_orders, books.rules),
                    scratch_dir / "histories",
                )
                in_parallel(
                    self.spark,
                    lambda step: step(histories),
                    [self._prepare_orders, self._prepare_totals],
                )
        self._kpis.replace(self._current_kpis())

    def apply_batch(self, batch_df: DataFrame, tag: str) -> None:
        """Commit totals before orders, so a replay that must recompute the totals still sees the old orders."""
        with temporary_folder(self.spark, "kpi-batch") as scratch_dir:
            pending_changes = materialize(
                self._orders.pending(batch_df), scratch_dir / "pending"
            )
            delta = self._orders.delta(pending_changes, scratch_dir)
            if not self._totals.has(tag):
                add_to_totals(
                    self._totals,
                    self._signed_totals(delta.altered_orders()),
                    DAY_COLUMNS,
                    tag,
                )
            self._orders.commit(delta, pending_changes)
        self._kpis.replace(self._current_kpis())

    def result(self) -> DataFrame:
        return self._kpis.read()

    def _prepare_orders(self, histories: DataFrame) -> None:
        if not self._orders.exists():
            self._orders.reload(self._books.source_orders, histories)

    def _prepare_totals(self, histories: DataFrame) -> None:
        if not self._totals.exists():
            self._totals.replace(self._books.with_histories(histories).totals())

    def _signed_totals(self, delta_df: DataFrame) -> DataFrame:
        rules = self._books.rules
        in_scope_df = delta_df.withColumns(
            ledger_columns(self._books.calendar, rules)
        ).filter(billing.is_in_scope(rules))
        measure_columns = (
            name for name in self._totals.schema.names if name not in DAY_COLUMNS
        )
        return daily_totals(in_scope_df, rules, ["sign"]).withColumns(
            {name: expr(f"sign * {name}") for name in measure_columns}
        )

    def _current_kpis(self) -> DataFrame:
        flows = aggregate_by_period(
            self._totals.read(), self._books.calendar, flow_measures()
        )
        return flows.select(
            "period", *TYPE_COUNTS, *REVENUE_COLUMNS, "cancelled_orders"
        )


class HourlyChangeStream(StreamJob):
    """Counts deduplicated changes per UTC hour to show spikes in new, failed and cancelled orders."""

    input_schema = ORDER_CHANGES
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, output_dir: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, output_dir)
        self._rules = rules
        self._table = Table(
            spark, f"{output_dir}/hourly_changes", StructType.fromDDL(_HOURLY_SCHEMA)
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Avoid ``date_trunc``, which converts through the session time zone.
        hour_start = to_date("change_ts").cast("timestamp_ntz") + hour(
            "change_ts"
        ).cast("interval hour")
        return deduplicate_stream(
            stream_df.select(
                "change_id",
                "change_type",
                "order_status",
                hour_start.alias("hour_start"),
            )
        )

    def apply_batch(self, batch_df: DataFrame, tag: str) -> None:
        if self._table.has(tag):
            # A replayed batch is already counted, but it must still be evaluated to update the state store.
            batch_df.count()
            return
        is_delete = billing.is_delete()
        hourly_counts = batch_df.groupBy("hour_start").agg(
            count("*").alias("changes"),
            count_if(col("change_type") == "insert").alias("inserts"),
            count_if(is_delete).alias("deletes"),
            count_if(~is_delete & (col("order_status") == "Failed")).alias("failures"),
            count_if(~is_delete & billing.is_cancelled(self._rules)).alias(
                "cancellations"
            ),
        )
        add_to_totals(self._table, hourly_counts, ["hour_start"], tag)

    def result(self) -> DataFrame:
        return self._table.read()
