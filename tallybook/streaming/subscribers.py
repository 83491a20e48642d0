"""Active subscriber and churn counts, updated incrementally from the subscription and order change feeds."""

from __future__ import annotations

from datetime import datetime
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc, isnotnull, lit, when
from pyspark.sql.types import StructType

from tallybook.functions import billing
from tallybook.functions.dates import local_date
from tallybook.functions.numbers import sum_counts
from tallybook.ledger.books import SourceBooks
from tallybook.ledger.orders import with_access_status, order_histories
from tallybook.ledger.spells import single_spell_bounds
from tallybook.metrics.activity import active_conditions
from tallybook.metrics.churn import churn_measures
from tallybook.operators.periodic import aggregate_by_period
from tallybook.operators.pruning import prefilter_by_keys
from tallybook.operators.reshape import union_all
from tallybook.operators.sequences import first_per_key
from tallybook.plans.order_store import TrackedOrderStore
from tallybook.plans.parallel import in_parallel
from tallybook.sources.extract import Extract
from tallybook.sources.schemas import INPUT_TABLES, SUBSCRIPTION_CHANGES
from tallybook.storage.keyed import DELETED_COLUMN, KeyedTable
from tallybook.storage.scratch import materialize, temporary_folder
from tallybook.storage.tables import Table
from tallybook.streaming.increments import add_to_totals
from tallybook.streaming.job import StreamJob, read_landing_stream

FEEDS = ("order_changes", "subscription_changes")

_KEY_COLUMN = "subscription_id"
_COHORT_COLUMNS = ("ever_paid", "first_order_date", "access_end")
_COHORT_SCHEMA = (
    "ever_paid boolean, first_order_date date, access_end date, members bigint"
)
# Subscription columns plus the metadata of the last applied change.
_STORED_SCHEMA = StructType(
    [
        field
        for field in SUBSCRIPTION_CHANGES
        if field.name not in ("change_type", "delivery_no")
    ]
)


class ActiveChurnStream(StreamJob):
    """Maintains paid churn and active subscribers per period, matching a full rebuild from the updated tables.

    The landing folder has a file or folder for each of ``FEEDS``, named as in an extract. Besides the orders and
    subscriptions, the job stores subscription counts by first order date and access end date, so that table's size
    is bounded by the date range. Each batch moves the affected subscriptions from their old cohort to their new one.

    Args:
        books: The initial extract. A new extract requires a new output folder; a new report date does not.
        extracted_at: When the extract was taken, in UTC. It already includes earlier subscription changes.
    """

    def __init__(
        self, books: SourceBooks, extracted_at: datetime, output_dir: str
    ) -> None:
        super().__init__(books.spark, output_dir)
        self._books = books
        self._extracted_at = extracted_at
        self._orders = TrackedOrderStore(books, f"{output_dir}/orders")
        self._subscriptions = KeyedTable(
            self.spark,
            f"{output_dir}/subscriptions",
            _STORED_SCHEMA,
            _KEY_COLUMN,
            order_by=[_KEY_COLUMN],
        )
        self._cohorts = Table(
            self.spark, f"{output_dir}/cohorts", StructType.fromDDL(_COHORT_SCHEMA)
        )
        self._kpis = Table(
            self.spark, f"{output_dir}/active_churn", self._current_kpis().schema
        )

    def prepare(self) -> None:
        self.require_same(self._books)
        in_parallel(
            self.spark,
            call,
            [self._prepare_orders, self._prepare_subscriptions, self._prepare_kpis],
        )

    def arrivals(self, landing_path: str, files_per_batch: int | None) -> DataFrame:
        def read_feed(name: str) -> DataFrame:
            feed_path = str(Extract(self.spark, landing_path).path(name))
            return read_landing_stream(
                self.spark, INPUT_TABLES[name], feed_path, files_per_batch
            )

        return union_all(
            read_feed(name).withColumn("feed", lit(name)) for name in FEEDS
        )

    def apply_batch(self, batch_df: DataFrame, tag: str) -> None:
        """Commit cohorts first, so a replay that must recompute them still sees the old orders and subscriptions."""
        order_changes, subscription_changes = (
            batch_df.filter(col("feed") == name) for name in FEEDS
        )
        post_extract_changes = subscription_changes.filter(
            f"change_ts >= TIMESTAMP_NTZ'{self._extracted_at}'"
        )
        post_extract_changes = post_extract_changes.select(
            *_STORED_SCHEMA.names, billing.is_delete().alias(DELETED_COLUMN)
        )
        with temporary_folder(self.spark, "churn-batch") as scratch_dir:
            pending_order_changes = materialize(
                self._orders.pending(order_changes), scratch_dir / "pending"
            )
            subscription_updates = materialize(
                post_extract_changes, scratch_dir / "arrived"
            )
            delta = self._orders.delta(
                pending_order_changes, scratch_dir, also=subscription_updates
            )
            signed_states = materialize(
                self._signed_states(delta.touched, subscription_updates),
                scratch_dir / "states",
            )
            if not self._cohorts.has(tag):
                affected_subscriptions = signed_states.filter(
                    ~col(DELETED_COLUMN)
                ).join(delta.signed_histories(), [_KEY_COLUMN, "sign"])
                add_to_totals(
                    self._cohorts,
                    self._memberships(affected_subscriptions),
                    _COHORT_COLUMNS,
                    tag,
                )
            self._orders.commit(delta, pending_order_changes)
            self._subscriptions.upsert(signed_states.filter("is_new"))
        self._kpis.replace(self._current_kpis())

    def result(self) -> DataFrame:
        return self._kpis.read()

    def _prepare_orders(self) -> None:
        if not self._orders.exists():
            self._orders.reload(self._books.source_orders)

    def _prepare_subscriptions(self) -> None:
        if not self._subscriptions.exists():
            self._subscriptions.replace(
                union_all(
                    [self._subscriptions.read(), self._books.source_subscriptions]
                )
            )

    def _prepare_kpis(self) -> None:
        books = self._books
        if not self._cohorts.exists():
            all_subscriptions = books.source_subscriptions.join(
                order_histories(books.source_orders, books.rules), _KEY_COLUMN
            )
            add_to_totals(
                self._cohorts,
                self._memberships(all_subscriptions.withColumn("sign", lit(1))),
                _COHORT_COLUMNS,
                "extract",
            )
        self._kpis.replace(self._current_kpis())

    def _signed_states(self, affected_ids: DataFrame, updates: DataFrame) -> DataFrame:
        """Return each affected subscription's old (``sign`` -1) and new (+1) state. ``is_new`` marks applied updates."""
        stored_df = prefilter_by_keys(
            self._subscriptions.read_with_deleted(), affected_ids, _KEY_COLUMN
        ).join(affected_ids, _KEY_COLUMN, "left_semi")
        candidates = union_all([stored_df, updates.withColumn("is_new", lit(True))])
        latest_df = first_per_key(
            candidates,
            [_KEY_COLUMN],
            [desc("change_ts"), desc("change_id"), asc("is_new")],
        )
        return union_all(
            [
                stored_df.withColumn("sign", lit(-1)),
                latest_df.withColumn("sign", lit(1)),
            ]
        )

    def _memberships(self, subscriptions: DataFrame) -> DataFrame:
        """Assign in-scope subscriptions with a settled order to cohorts. Requires the history and ``sign`` columns."""
        books = self._books
        enriched_df = books.joins.by_plan(
            with_access_status(subscriptions, books.calendar, books.rules), books.plans
        )
        return enriched_df.filter(
            billing.is_in_scope(books.rules) & isnotnull("first_settled_ts")
        ).select(
            billing.has_ever_paid().alias("ever_paid"),
            local_date("first_settled_ts", books.rules.time_zone).alias(
                "first_order_date"
            ),
            "access_end",
            col("sign").alias("members"),
        )

    def _current_kpis(self) -> DataFrame:
        calendar = self._books.calendar
        churn_columns = {
            "churn_date": when(col("ever_paid"), col("access_end")),
            "active_at_month_start": billing.was_active_at_month_start(
                col("first_order_date"), calendar
            ),
        }
        non_empty_cohorts = (
            self._cohorts.read()
            .filter("members > 0")
            .withColumns({**single_spell_bounds(), **churn_columns})
        )
        active_measures = {
            name: sum_counts("members", condition)
            for name, condition in active_conditions(calendar).items()
        }
        return aggregate_by_period(
            non_empty_cohorts,
            calendar,
            {**churn_measures("members"), **active_measures},
        ).drop("retention_rate")
