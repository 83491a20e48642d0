"""The core datasets ("books") from which every metric, roster and report is computed.

Load them from the source tables (``SourceBooks``) or from a stored or saved ledger (``LedgerBooks``)
and pass them to any function in ``metrics``, ``rosters``, ``reports`` or ``audits``. The datasets are
lazy, apart from small queries that choose a join strategy. Only ``with_stored_facts`` and ``with_latest_order``
write a table when called; ``work_scope`` cleans those up.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, bit_xor, col, desc, isnotnull, lit

from tallybook.functions import billing, devices
from tallybook.functions.conditions import is_true
from tallybook.functions.dates import (
    between_dates,
    date_literal,
    local_seconds,
    within_padded_utc_range,
)
from tallybook.functions.digests import row_hash
from tallybook.ledger import orders as classify
from tallybook.ledger.facts import (
    facts_from_ledger,
    facts_from_summaries,
    summaries_from_sources,
)
from tallybook.ledger.keys import KeyJoins
from tallybook.ledger.spells import spells_from_ledger, with_single_spell
from tallybook.ledger.totals import PLAN_COLUMNS, daily_totals
from tallybook.operators.sequences import first_per_key
from tallybook.periods import DEFAULT_HISTORY_START, DEFAULT_REPORT_DATE, Calendar
from tallybook.rules import DEFAULT_RULES, OrderType, Rules
from tallybook.sources.extract import Extract
from tallybook.sources.saved_ledger import read_saved_ledger
from tallybook.sources.schemas import LEDGER
from tallybook.storage.paths import StoragePath
from tallybook.storage.scratch import materialize, stage
from tallybook.storage.tables import Table


class Books(ABC):
    """A ledger and its derived datasets, for one report date and one set of rules.

    The default implementations assume that user, plan and access dates are the same on all orders of a
    subscription. ``LedgerBooks`` overrides the ones that rely on this assumption.
    """

    has_single_spells = True

    def __init__(
        self, spark: SparkSession, calendar: Calendar, rules: Rules, joins: KeyJoins
    ) -> None:
        self.spark = spark
        self.calendar = calendar
        self.rules = rules
        self.joins = joins

    @property
    @abstractmethod
    def ledger(self) -> DataFrame:
        """One row per order of any status, plus one per subscription without orders, each with ``is_qa``."""

    @property
    @abstractmethod
    def subscriptions(self) -> DataFrame:
        """The fact table: one row per subscription with a clean order. See ``ledger.facts`` for the columns."""

    @property
    def orders(self) -> DataFrame:
        """The ledger for callers that only need order rows. Subscriptions without orders may be omitted."""
        return self.ledger

    @cached_property
    def scoped(self) -> DataFrame:
        """Orders of any status, excluding QA subscriptions and untracked plans."""
        return self.orders.filter(billing.is_in_scope(self.rules))

    @cached_property
    def clean(self) -> DataFrame:
        """Settled, in-scope orders. Most metrics count these."""
        return self.scoped.filter(billing.is_settled(self.rules))

    @cached_property
    def spells(self) -> DataFrame:
        """One row per access interval (spell); see ``ledger.spells``."""
        return self.standing().filter(col("active_from").isNotNull())

    def scoped_between(self, start_date: date, end_date: date) -> DataFrame:
        """Return the in-scope orders placed within a date range."""
        return self.scoped.filter(
            between_dates("subscribed_date", start_date, end_date)
        )

    def totals(self, by_plan: bool = False) -> DataFrame:
        """Return daily totals of in-scope orders, optionally by plan name and segment; see ``ledger.totals``."""
        return daily_totals(self.scoped, self.rules, PLAN_COLUMNS if by_plan else ())

    def subscriptions_by(self, *columns: str) -> DataFrame:
        """Return the facts, with a subscription split into several rows if its orders differ in ``columns``."""
        return self.subscriptions

    def standing(self, group_cols: Sequence[str] = ()) -> DataFrame:
        """Combine facts and spells, each on exactly one row, so that a single aggregation can measure both."""
        return with_single_spell(self.subscriptions)

    def clean_with(self, subscription_attrs: DataFrame) -> DataFrame:
        """Inner-join the clean orders to a table keyed by ``subscription_id``."""
        return self.joins.by_subscription(self.clean, subscription_attrs)

    def clean_with_ever_paid(self) -> DataFrame:
        """Return the clean orders with their subscription's ``ever_paid`` flag."""
        return self.clean

    def with_latest_order(
        self, members: DataFrame, order_kind: str | None = None
    ) -> DataFrame:
        """Add the ``device_type`` and ``total_amt`` of the latest clean order to a subset of the facts.

        Ties are broken by the order's string identifier, which requires a sort. The members are therefore
        materialized first, so that only their orders are sorted.

        Args:
            order_kind: ``OrderType.TRIAL`` or ``PaymentClass.PAID``, to consider only orders of that kind.
        """
        staged = self._stored(members)
        orders, sort_cols = self._candidate_orders(order_kind)
        matched = self.joins.by_subscription(
            orders, staged.select("subscription_id"), "left_semi", staged.count()
        )
        latest = first_per_key(
            matched, ["subscription_id"], [*sort_cols, desc("order_identifier")]
        )
        return staged.join(
            latest.select("subscription_id", "device_type", "total_amt"),
            "subscription_id",
        )

    def _stored(self, members: DataFrame) -> DataFrame:
        return stage(members, "members")

    def _candidate_orders(
        self, order_kind: str | None
    ) -> tuple[DataFrame, list[Column]]:
        """Return candidates for each subscription's latest clean order of a kind, and sort keys that rank it first."""
        latest_first = [desc("subscribed_date"), desc("subscribed_time")]
        if order_kind == OrderType.TRIAL:
            has_started = col("subscribed_date") < date_literal(self.calendar.today)
            return self.clean.filter(billing.has_type(order_kind)), [
                has_started.desc(),
                *latest_first,
            ]
        return (
            self.clean.filter(billing.has_class(order_kind))
            if order_kind
            else self.clean
        ), latest_first


class SourceBooks(Books):
    """Books built from the billing tables, using each subscription's current plan and access dates."""

    def __init__(
        self,
        plans: DataFrame,
        subscriptions: DataFrame,
        billing_orders: DataFrame,
        calendar: Calendar,
        rules: Rules = DEFAULT_RULES,
        joins: KeyJoins | None = None,
    ) -> None:
        if not rules.use_access_dates:
            raise ValueError(
                "the source tables have no stored status, so access dates cannot be ignored"
            )
        super().__init__(
            plans.sparkSession,
            calendar,
            rules,
            joins or KeyJoins(billing_orders, subscriptions, plans),
        )
        self.source_plans = plans
        self.source_subscriptions = subscriptions
        self.source_orders = billing_orders

    def with_orders(self, orders: DataFrame) -> SourceBooks:
        """Return books for another snapshot or a subset of the same orders, assuming the same hot keys."""
        return SourceBooks(
            self.source_plans,
            self.source_subscriptions,
            orders,
            self.calendar,
            self.rules,
            self.joins,
        )

    def with_histories(self, histories: DataFrame) -> SourceBooks:
        """Return a copy whose ``orders`` are labelled from stored ``order_histories`` covering all orders."""
        books = self.with_orders(self.source_orders)
        accounts = self.access.select(*classify.ACCOUNT_COLUMNS).join(
            histories, "subscription_id", "left"
        )
        books._accounts = accounts.withColumn("is_qa", is_true(col("is_qa")))
        return books

    def with_rules(self, rules: Rules) -> SourceBooks:
        tables = (self.source_plans, self.source_subscriptions, self.source_orders)
        return SourceBooks(*tables, self.calendar, rules, self.joins)

    def fingerprint(self, include_orders: bool = True) -> str:
        """Return a fingerprint of the rules and the contents of the plans, subscriptions and (optionally) orders."""
        tables = [
            self.source_plans,
            self.source_subscriptions,
            *([self.source_orders] if include_orders else []),
        ]
        return repr(
            (
                self.rules,
                [
                    table.agg(bit_xor(row_hash(table.columns))).first()[0]
                    for table in tables
                ],
            )
        )

    @cached_property
    def plans(self) -> DataFrame:
        """The plans of the reported product."""
        return classify.reported_plans(self.source_plans, self.rules)

    @cached_property
    def access(self) -> DataFrame:
        """All subscriptions with their local access dates and status."""
        return classify.with_access_status(
            self.source_subscriptions, self.calendar, self.rules
        )

    @cached_property
    def ledger(self) -> DataFrame:
        return self._ledger_rows(
            self.joins.to_all_subscriptions(self.source_orders, self._all_accounts)
        )

    @cached_property
    def orders(self) -> DataFrame:
        return self._ledger_rows(
            self.joins.by_subscription(self.source_orders, self._accounts)
        )

    @cached_property
    def subscriptions(self) -> DataFrame:
        return facts_from_summaries(self._summaries)

    def with_stored_facts(
        self, path: StoragePath | None = None, without: Sequence[str] = ()
    ) -> StagedBooks:
        """Materialize the facts once, by default in a scratch directory, for a report that combines metrics.

        This scans the orders once. The totals need only one more scan, since the stored facts label the orders.

        Args:
            without: Fact columns to skip computing because the report does not read them.
        """
        summaries = self._summaries.drop(*without)
        stored = materialize(summaries, path) if path else stage(summaries, "facts")
        accounts = stored.select(*classify.ACCOUNT_COLUMNS, *classify.HISTORY_COLUMNS)
        scoped = self._ledger_rows(
            self.joins.by_subscription(self.source_orders, accounts)
        )
        return StagedBooks(
            self,
            facts_from_summaries(stored),
            daily_totals(scoped, self.rules, PLAN_COLUMNS),
        )

    def scoped_between(self, start_date: date, end_date: date) -> DataFrame:
        prefiltered = self.source_orders.filter(
            within_padded_utc_range("order_ts", start_date, end_date)
        )
        rows = self._ledger_rows(
            self.joins.by_subscription(prefiltered, self._accounts)
        )
        return rows.filter(
            billing.is_in_scope(self.rules)
            & between_dates("subscribed_date", start_date, end_date)
        )

    def ledger_with_profiles(self, profiles: DataFrame) -> DataFrame:
        """Return the ledger enriched with user profiles.

        Profiles are joined to the subscriptions, so the orders are still joined only once. Each order's client is
        classified before that join, so only a device code is shuffled.
        """
        accounts = self.joins.by_user(self._all_accounts, profiles)
        encoded = self.source_orders.withColumn("device_code", devices.device_code())
        joined = self.joins.to_all_subscriptions(
            encoded.drop("client_platform", "client_browser"), accounts
        )
        device = devices.device_type_from_code(col("device_code"))
        return self._ledger_rows(
            joined,
            profiles.columns,
            device_type=device,
            platform=devices.platform(device),
        )

    def labelled_orders(self) -> DataFrame:
        """Return the raw billing orders that are in the ledger, with ``subscription_type`` and ``scope`` added."""
        joined = self.joins.by_plan(
            self.joins.by_subscription(self.source_orders, self._all_accounts),
            self.plans,
        )
        return joined.select(*self.source_orders.columns, *classify.labels(self.rules))

    def clean_with(self, subscription_attrs: DataFrame) -> DataFrame:
        accounts = self._accounts.join(subscription_attrs, "subscription_id")
        rows = self._ledger_rows(
            self.joins.by_subscription(self.source_orders, accounts),
            subscription_attrs.columns,
        )
        return rows.filter(
            billing.is_in_scope(self.rules) & billing.is_settled(self.rules)
        )

    def _candidate_orders(
        self, order_kind: str | None
    ) -> tuple[DataFrame, list[Column]]:
        """Select candidates without labelling them.

        A Trial is the earliest fully discounted order, and all charges of a paying subscription are PAID.
        """
        settled = self.source_orders.filter(billing.is_settled(self.rules))
        settled = settled.withColumn("device_type", devices.device_type())
        if order_kind == OrderType.TRIAL:
            return settled.filter(billing.is_fully_discounted()), [asc("order_ts")]
        # Rosters sort by local time, which can differ from UTC order when daylight saving time ends.
        latest_first = [local_seconds("order_ts", self.rules.time_zone).desc()]
        return (
            settled.filter(billing.is_charged()) if order_kind else settled
        ), latest_first

    def _ledger_rows(
        self,
        joined_orders: DataFrame,
        extra_cols: Sequence[str] = (),
        **overrides: Column,
    ) -> DataFrame:
        derived_cols = {
            **classify.ledger_columns(self.calendar, self.rules),
            **overrides,
        }
        rows = self.joins.by_plan(joined_orders, self.plans).withColumns(derived_cols)
        available = set(rows.columns)
        requested = dict.fromkeys([*LEDGER.names, "is_qa", "ever_paid", *extra_cols])
        return rows.select(*(name for name in requested if name in available))

    @cached_property
    def _summaries(self) -> DataFrame:
        with_plans = self.joins.by_plan(self.access, self.plans)
        return summaries_from_sources(
            with_plans, self.source_orders, self.calendar, self.rules
        )

    @cached_property
    def _accounts(self) -> DataFrame:
        """The subscription attributes needed to label orders, as fixed-width columns.

        The two aggregates are joined separately so that Catalyst can prune whichever one a query does not use.
        """
        return (
            self.access.select(*classify.ACCOUNT_COLUMNS)
            .join(
                classify.qa_subscriptions(self.source_orders, self.rules),
                "subscription_id",
                "left",
            )
            .join(
                classify.first_order_times(self.source_orders, self.rules),
                "subscription_id",
                "left",
            )
            .withColumn("is_qa", isnotnull("is_qa"))
        )

    @cached_property
    def _all_accounts(self) -> DataFrame:
        """``_accounts`` plus ``has_orders``, computed in a single aggregation for callers that need every column."""
        histories = classify.order_histories(self.source_orders, self.rules)
        joined = self.access.select(*classify.ACCOUNT_COLUMNS).join(
            histories, "subscription_id", "left"
        )
        return joined.withColumns(
            {"has_orders": isnotnull("is_qa"), "is_qa": is_true(col("is_qa"))}
        )


class LedgerBooks(Books):
    """Books built from a typed ledger in which user, plan, access dates and status may vary between orders.

    Input with an ``is_qa`` column is assumed to be the ``ledger`` of another ``Books`` instance and is used as is.
    """

    has_single_spells = False

    def __init__(
        self, rows: DataFrame, calendar: Calendar, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(rows.sparkSession, calendar, rules, KeyJoins(rows, rows))
        # Without access dates, the order date is the only usable date, so drop rows where it is null.
        self._rows = (
            rows
            if rules.use_access_dates
            else rows.filter(isnotnull("subscribed_date"))
        )

    @cached_property
    def ledger(self) -> DataFrame:
        input_cols = set(self._rows.columns)
        if "is_qa" in input_cols:
            return self._rows
        missing = {
            field.name: lit(None).cast(field.dataType)
            for field in LEDGER
            if field.name not in input_cols
        }
        rows = self._rows.withColumns(missing).select(*LEDGER.names)
        if "refund_reason" in missing:
            return rows.withColumn("is_qa", lit(False))
        # QA subscriptions are usually few. Counting them allows a broadcast join, which avoids shuffling the ledger.
        qa_subscriptions = classify.qa_subscriptions(rows, self.rules)
        flagged = self.joins.by_subscription(
            rows, qa_subscriptions, "left", qa_subscriptions.count()
        )
        return flagged.select(*LEDGER.names, isnotnull("is_qa").alias("is_qa"))

    @cached_property
    def subscriptions(self) -> DataFrame:
        return self.subscriptions_by()

    @cached_property
    def spells(self) -> DataFrame:
        return spells_from_ledger(self.clean, self.rules)

    def subscriptions_by(self, *columns: str) -> DataFrame:
        return facts_from_ledger(self.clean, self.calendar, self.rules, columns)

    def standing(self, group_cols: Sequence[str] = ()) -> DataFrame:
        facts = self.subscriptions_by(*group_cols) if group_cols else self.subscriptions
        spells = (
            spells_from_ledger(self.clean, self.rules, group_cols)
            if group_cols
            else self.spells
        )
        return facts.unionByName(
            spells.select(*group_cols, "ever_paid", "active_from", "active_to"),
            allowMissingColumns=True,
        )

    def clean_with_ever_paid(self) -> DataFrame:
        return self.clean_with(
            self.subscriptions.select("subscription_id", "ever_paid")
        )


class StagedBooks(Books):
    """``SourceBooks`` with materialized datasets, for jobs that run many reports.

    Args:
        totals: The daily totals by plan.
        ledger: Defaults to the ledger of ``source``.
    """

    def __init__(
        self,
        source: SourceBooks,
        subscriptions: DataFrame,
        totals: DataFrame,
        ledger: DataFrame | None = None,
    ) -> None:
        super().__init__(source.spark, source.calendar, source.rules, source.joins)
        self._source = source
        self._ledger = ledger
        self._subscriptions = subscriptions
        self._totals = totals

    @property
    def ledger(self) -> DataFrame:
        return self._source.ledger if self._ledger is None else self._ledger

    @property
    def subscriptions(self) -> DataFrame:
        return self._subscriptions

    def totals(self, by_plan: bool = False) -> DataFrame:
        return self._totals

    def _stored(self, members: DataFrame) -> DataFrame:
        return members


class StagedLedgerBooks(LedgerBooks):
    """``LedgerBooks`` with materialized facts, spells and daily totals by plan."""

    def __init__(
        self,
        source: LedgerBooks,
        subscriptions: DataFrame,
        spells: DataFrame,
        totals: DataFrame,
    ) -> None:
        super().__init__(source.ledger, source.calendar, source.rules)
        self.joins = KeyJoins(source.ledger, subscriptions)
        self.subscriptions = subscriptions
        self.spells = spells
        self._totals = totals

    def totals(self, by_plan: bool = False) -> DataFrame:
        return self._totals

    def _stored(self, members: DataFrame) -> DataFrame:
        return members


class RosterBooks(Books):
    """Books used only to build rosters for a subset of ``source``, without scanning its ledger for each roster.

    Args:
        subscriptions: The materialized facts of the subset.
        orders: The materialized result of ``orders_of`` for the subset.
    """

    def __init__(
        self, source: Books, subscriptions: DataFrame, orders: DataFrame
    ) -> None:
        super().__init__(source.spark, source.calendar, source.rules, source.joins)
        self._source = source
        self._subscriptions = subscriptions
        self.clean = orders

    @staticmethod
    def orders_of(source: Books, subscriptions: DataFrame) -> DataFrame:
        """Return the clean orders of materialized ``subscriptions``, with the columns ``with_latest_order`` reads."""
        orders = source.clean.select(
            *(
                "subscription_id",
                "order_identifier",
                "subscribed_date",
                "subscribed_time",
            ),
            *("subscription_type", "trial_check", "device_type", "total_amt"),
        )
        subscription_ids = subscriptions.select("subscription_id")
        return source.joins.by_subscription(
            orders, subscription_ids, "left_semi", subscription_ids.count()
        )

    @property
    def ledger(self) -> DataFrame:
        subscription_ids = self._subscriptions.select("subscription_id")
        return self.joins.by_subscription(
            self._source.ledger, subscription_ids, "left_semi"
        )

    @property
    def subscriptions(self) -> DataFrame:
        return self._subscriptions

    def _stored(self, members: DataFrame) -> DataFrame:
        return members


def open_books(
    spark: SparkSession,
    data_dir: str,
    report_date: date = DEFAULT_REPORT_DATE,
    rules: Rules = DEFAULT_RULES,
    history_start: date = DEFAULT_HISTORY_START,
) -> SourceBooks:
    """Load books from the extract in ``data_dir``. See ``Calendar`` for the two date arguments."""
    extract = Extract(spark, data_dir)
    tables = (extract["plans"], extract["subscriptions"], extract["billing_orders"])
    return SourceBooks(*tables, Calendar(report_date, history_start), rules)


def open_saved_books(
    spark: SparkSession,
    data_dir: str,
    report_date: date = DEFAULT_REPORT_DATE,
    rules: Rules = DEFAULT_RULES,
    history_start: date = DEFAULT_HISTORY_START,
) -> LedgerBooks:
    """Load books from the saved ledger in ``data_dir``."""
    rows = read_ledger(spark, str(Extract(spark, data_dir).path("saved_ledger")), rules)
    return LedgerBooks(rows, Calendar(report_date, history_start), rules)


def read_ledger(
    spark: SparkSession, path: str, rules: Rules, file_format: str = "parquet"
) -> DataFrame:
    """Read the input for ``LedgerBooks`` from a stored ledger table, or from a saved file compatible with ``rules``."""
    table = Table(spark, path, LEDGER)
    if table.exists():
        return table.read()
    return read_saved_ledger(
        spark, path, file_format, needs_access_dates=rules.use_access_dates
    )
