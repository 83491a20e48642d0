"""Streaming aggregations over incoming orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.types import StructType

from tallybook.functions import billing
from tallybook.functions.numbers import round_to_cents
from tallybook.ledger.books import SourceBooks
from tallybook.ledger.orders import ACCOUNT_COLUMNS, ledger_columns
from tallybook.ledger.totals import cash_movements, daily_totals
from tallybook.operators.joins import lookup
from tallybook.operators.pruning import prefilter_by_keys
from tallybook.rules import DEFAULT_RULES, Rules
from tallybook.sources.schemas import BILLING_ORDERS
from tallybook.storage.keyed import DELETED_COLUMN, KeyedTable
from tallybook.storage.scratch import materialize, temporary_folder
from tallybook.storage.tables import Table
from tallybook.streaming.increments import add_to_totals
from tallybook.streaming.job import StreamJob

_DAILY_SCHEMA = (
    "day date, plan_segment string, total_transactions bigint, "
    "cash decimal(18,2), refunds decimal(18,2), net_cash decimal(18,2)"
)
_TRIAL_SCHEMA = "subscription_id bigint, trial_ts timestamp_ntz, first_paid_ts timestamp_ntz, paid_orders bigint, converted boolean"


class DailyRevenueStream(StreamJob):
    """Aggregates orders, cash and refunds by day and tracked segment.

    Plans and subscriptions are read from ``books``. QA subscriptions are included, since the flag that
    would exclude them may not have arrived yet.
    """

    input_schema = BILLING_ORDERS

    def __init__(self, books: SourceBooks, output_dir: str) -> None:
        super().__init__(books.spark, output_dir)
        self._books = books
        self._table = Table(
            self.spark, f"{output_dir}/daily_revenue", StructType.fromDDL(_DAILY_SCHEMA)
        )

    def apply_batch(self, batch_df: DataFrame, tag: str) -> None:
        if self._table.has(tag):
            return
        with temporary_folder(self.spark, "revenue-batch") as scratch_dir:
            totals = self._totals(
                batch_df,
                materialize(
                    batch_df.select("subscription_id").distinct(),
                    scratch_dir / "ordering",
                ),
            )
            net_cash = round_to_cents(col("cash")) - round_to_cents(col("refunds"))
            increments = cash_movements(totals, "plan_segment").withColumn(
                "net_cash", net_cash
            )
            add_to_totals(self._table, increments, ["day", "plan_segment"], tag)

    def result(self) -> DataFrame:
        return self._table.read()

    def _totals(self, batch_df: DataFrame, subscription_ids: DataFrame) -> DataFrame:
        """Compute daily totals, joining only ``subscription_ids``. Amounts do not depend on history, so none is read."""
        books = self._books
        rules = self._books.rules
        join_key = "subscription_id"
        accounts = (
            prefilter_by_keys(books.access, subscription_ids, join_key)
            .join(subscription_ids, join_key, "left_semi")
            .select(*ACCOUNT_COLUMNS)
        )
        joined_df = lookup(
            batch_df,
            accounts,
            join_key,
            spread_by=["order_identifier"],
            max_table_rows=subscription_ids.count(),
        )
        null_history_columns = dict.fromkeys(
            ("first_settled_ts", "first_charge_ts"), lit(None).cast("timestamp_ntz")
        )
        tracked_orders = (
            books.joins.by_plan(joined_df, books.plans)
            .withColumns(null_history_columns)
            .filter(billing.is_tracked(rules))
        )
        return daily_totals(
            tracked_orders.withColumns(ledger_columns(books.calendar, rules)),
            rules,
            ["plan_segment"],
        )


class TrialConversionStream(StreamJob):
    """Tracks payments to date for each subscription that began with a trial.

    The state per subscription is three minimum timestamps and a count. All are independent of arrival
    order, so a late order can start a trial, invalidate one, or change its first payment time.
    """

    input_schema = BILLING_ORDERS
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, output_dir: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, output_dir)
        self._rules = rules
        self._table = KeyedTable(
            spark,
            f"{output_dir}/trials",
            StructType.fromDDL(_TRIAL_SCHEMA),
            "subscription_id",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        order_ts = col("order_ts")
        return (
            stream_df.filter(billing.is_settled(self._rules))
            .groupBy("subscription_id")
            .agg(
                F.min(order_ts).alias("first_ts"),
                F.min(when(billing.is_fully_discounted(), order_ts)).alias("trial_ts"),
                F.min(when(billing.is_charged(), order_ts)).alias("first_paid_ts"),
                count_if(billing.is_charged()).alias("paid_orders"),
            )
        )

    def apply_batch(self, batch_df: DataFrame, tag: str) -> None:
        status_columns = {
            "converted": col("paid_orders") > 0,
            DELETED_COLUMN: col("first_ts") < col("trial_ts"),
        }
        self._table.upsert(
            batch_df.filter(col("trial_ts").isNotNull()).withColumns(status_columns)
        )

    def result(self) -> DataFrame:
        return self._table.read()
