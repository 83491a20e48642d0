"""Detection of trials that expire unpaid, an event that has no corresponding input row.

Spark's state store holds each subscription's earliest orders, computed by a streaming aggregation that combines
rows for hot keys on the map side. Each unpaid trial registers a *timer* for its end date, in a table sorted by that
date. When event time passes a timer, the job announces the lapse.

Spark's built-in event-time timeouts are unsuitable. They require a watermark, which would drop the late orders that
must retract an announcement, and they send all rows for a subscription to a single task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    desc,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tallybook.functions import billing
from tallybook.functions.dates import date_literal, local_date
from tallybook.ledger.books import SourceBooks
from tallybook.ledger.orders import history_aggregates
from tallybook.operators.pruning import prefilter_by_keys
from tallybook.operators.reshape import alias_columns, union_all
from tallybook.operators.sequences import first_per_key
from tallybook.sources.schemas import BILLING_ORDERS
from tallybook.storage.keyed import DELETED_COLUMN, KeyedTable
from tallybook.storage.paths import StoragePath
from tallybook.storage.scratch import materialize, temporary_folder
from tallybook.storage.tables import Table
from tallybook.streaming.job import StreamJob

ANNOUNCED, RETRACTED = "announced", "retracted"

_KEY_COLUMN = "subscription_id"
_TRIAL_COLUMNS = (_KEY_COLUMN, "user_id", "plan_segment", "trial_start", "trial_end")
_TRIAL_SCHEMA = "subscription_id bigint, user_id bigint, plan_segment string, trial_start date, trial_end date"
_LOG_ENTRY_SCHEMA = f"step bigint, report_date date, action string, {_TRIAL_SCHEMA}"
# Log commits are tagged "<cause>-on-<new report date>", so the report date advances atomically with each step.
_TAG_DATE_SEPARATOR = "-on-"
_CLOCK = "clock"


class TrialLapseStream(StreamJob):
    """Appends trials that expired unpaid before the report date to ``log``, and retracts invalidated entries.

    A late payment, an earlier first order or a QA flag retracts an announcement. A correction is a retraction and a
    new announcement in one ``step``. The final result is independent of arrival order, batch size and restarts.

    The report date advances monotonically with the latest order seen. It is capped at the report date of ``books``,
    so that one misdated order cannot expire every trial. Plans and subscriptions are read from ``books``.

    Args:
        compact_after: Number of log folders at which the next step compacts them into one. All entries are retained.
    """

    input_schema = BILLING_ORDERS
    output_mode = "update"

    def __init__(
        self, books: SourceBooks, output_dir: str, compact_after: int = 200
    ) -> None:
        super().__init__(books.spark, output_dir)
        log_schema, timer_schema = map(
            StructType.fromDDL, (_LOG_ENTRY_SCHEMA, _TRIAL_SCHEMA)
        )
        self.log = Table(self.spark, f"{output_dir}/trial_lapses", log_schema)
        self._books = books
        self._fold_after = compact_after
        self._timers = KeyedTable(
            self.spark,
            f"{output_dir}/timers",
            timer_schema,
            _KEY_COLUMN,
            order_by=["trial_end", _KEY_COLUMN],
        )
        self._last_batch_applied = StoragePath(self.spark, f"{output_dir}/_timers_of")

    def prepare(self) -> None:
        self.require_same(self._books, with_orders=False)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        rules = self._books.rules
        waived_ts = when(
            billing.is_settled(rules) & billing.is_fully_discounted(), col("order_ts")
        )
        aggregates = {
            **history_aggregates(rules),
            "first_waived_ts": F.min(waived_ts),
            "last_order_ts": F.max("order_ts"),
        }
        return stream_df.groupBy(_KEY_COLUMN).agg(*alias_columns(aggregates))

    def apply_batch(self, batch_df: DataFrame, tag: str) -> None:
        """Commit the log before the timers, so a replay that must write the log step still sees the old timers."""
        with temporary_folder(self.spark, "lapse-batch") as scratch_dir:
            histories = materialize(batch_df, scratch_dir / "histories")
            changes = materialize(
                self._changed_trials(histories), scratch_dir / "changes"
            )
            if tag not in dict(self._steps()):
                [latest_order_date] = histories.agg(
                    F.max(local_date("last_order_ts", self._books.rules.time_zone))
                ).first()
                self._log_step(
                    tag,
                    min(latest_order_date or date.min, self._books.calendar.today),
                    changes,
                )
            timer_updates = changes.select(
                coalesce("now", "was").alias("trial"),
                isnull("now").alias(DELETED_COLUMN),
            )
            self._timers.upsert(timer_updates.select("trial.*", DELETED_COLUMN))
        self._last_batch_applied.write_text(tag)

    def catch_up(
        self, landing_path: str, *, files_per_batch: int | None = None
    ) -> DataFrame:
        """Process all new files, then advance to the report date of ``books``."""
        super().catch_up(landing_path, files_per_batch=files_per_batch)
        self.advance(self._books.calendar.today)
        return self.result()

    def advance(self, report_date: date) -> None:
        """Announce trials that expired before ``report_date`` without reading new orders. The stream must be stopped."""
        last_batch_tags = [cause for cause, _ in self._steps()[-1:] if cause != _CLOCK]
        if last_batch_tags and not (
            self._last_batch_applied.exists()
            and self._last_batch_applied.read_text() == last_batch_tags[-1]
        ):
            raise RuntimeError(
                "the stream stopped in the middle of a batch; let it catch up first"
            )
        if report_date > self.report_date():
            self._log_step(_CLOCK, report_date)

    def report_date(self) -> date:
        return max((step_date for _, step_date in self._steps()), default=date.min)

    def result(self) -> DataFrame:
        """Return the announcements that have not been retracted."""
        latest_entries = first_per_key(
            self.log.read(), [_KEY_COLUMN], [desc("step"), col("action") == RETRACTED]
        )
        return latest_entries.filter(col("action") == ANNOUNCED).select(*_TRIAL_COLUMNS)

    def _steps(self) -> list[tuple[str, date]]:
        return [
            (cause, date.fromisoformat(iso_date))
            for cause, iso_date in (
                tag.split(_TAG_DATE_SEPARATOR) for tag in self.log.tags()
            )
        ]

    def _changed_trials(self, histories: DataFrame) -> DataFrame:
        """Return the old (``was``) and new (``now``) unpaid trial of each changed subscription, or null if it has none."""
        books, rules = self._books, self._books.rules
        candidates = histories.filter(isnotnull("first_waived_ts"))
        enriched_df = books.joins.by_plan(
            prefilter_by_keys(books.access, candidates, _KEY_COLUMN).join(
                candidates, _KEY_COLUMN
            ),
            books.plans,
        )
        trial_start = local_date("first_waived_ts", rules.time_zone)
        trial_end = coalesce(
            "paid_till", date_add(trial_start, rules.default_trial_days)
        )
        is_trial = billing.is_in_scope(rules) & (
            col("first_waived_ts") == col("first_settled_ts")
        )
        unpaid_trial = when(
            is_trial & ~billing.has_ever_paid(), struct(*_TRIAL_COLUMNS)
        )
        current_df = enriched_df.withColumns(
            {"trial_start": trial_start, "trial_end": trial_end}
        ).select(_KEY_COLUMN, unpaid_trial.alias("now"))
        stored_df = prefilter_by_keys(
            self._timers.read(), candidates, _KEY_COLUMN
        ).select(_KEY_COLUMN, struct(*_TRIAL_COLUMNS).alias("was"))
        return current_df.join(stored_df, _KEY_COLUMN, "left").filter("NOT was <=> now")

    def _log_step(
        self, cause: str, target_date: date, changes: DataFrame | None = None
    ) -> None:
        """Commit one log step. Invariant: a trial is announced if and only if its timer precedes the report date."""
        old_report_date = self.report_date()
        new_report_date = max(old_report_date, target_date)

        def has_lapsed(as_of: date) -> Column:
            return col("trial_end") < date_literal(as_of)

        fired_timers = self._timers.read().filter(
            has_lapsed(new_report_date) & ~has_lapsed(old_report_date)
        )
        entries = [(ANNOUNCED, fired_timers)]
        if changes is not None:
            entries = [
                (ANNOUNCED, fired_timers.join(changes, _KEY_COLUMN, "left_anti")),
                (
                    ANNOUNCED,
                    changes.select("now.*").filter(has_lapsed(new_report_date)),
                ),
                (
                    RETRACTED,
                    changes.select("was.*").filter(has_lapsed(old_report_date)),
                ),
            ]
        step_columns = {
            "step": lit(self.log.next_number()),
            "report_date": date_literal(new_report_date),
        }
        entries_df = union_all(
            trials.withColumn("action", lit(action)) for action, trials in entries
        ).withColumns(step_columns)
        tag = f"{cause}{_TAG_DATE_SEPARATOR}{new_report_date}"
        if len(self.log.current()) < self._fold_after:
            self.log.append(entries_df, tag=tag)
        else:
            self.log.replace(self.log.read().unionByName(entries_df), tag=tag)
