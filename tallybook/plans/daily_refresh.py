"""The daily job: builds all reports, rosters, snapshots and exports from the source tables, their database or a ledger.

The ledger, subscription facts and daily totals are materialized once, and all outputs are computed from
them. This is cheaper than joining the sources for each report, tolerates executor loss without a full
recompute, and gives a restarted run checkpoints to resume from. The outputs are published only if all
``controls`` pass.
"""

from __future__ import annotations

import hashlib
import logging
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import date
from enum import Enum
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, count_if, expr, lit

from tallybook.functions import billing
from tallybook.functions.numbers import METRIC_TYPE
from tallybook.ledger.books import Books, RosterBooks
from tallybook.metrics.activity import active_snapshots
from tallybook.operators.joins import fits_in_memory
from tallybook.operators.reshape import alias_columns, union_all
from tallybook.periods import Calendar
from tallybook.plans import controls, exports
from tallybook.plans.inputs import ReportInput, Stage, TableOutput, make_table_output
from tallybook.plans.kpi_document import (
    KPI_TABLES,
    read_period_kpis,
    write_kpi_document,
)
from tallybook.plans.parallel import in_parallel
from tallybook.reports import executive, metadata, retention
from tallybook.rosters import delivery, lists
from tallybook.rules import DEFAULT_RULES, Rules, Scope
from tallybook.storage.formats import write_csv
from tallybook.storage.paths import StoragePath
from tallybook.storage.publishing import ConcurrentRunError, Publisher, Run
from tallybook.storage.scratch import work_scope

log = logging.getLogger(__name__)

# Tables that consumers depend on, each with its check total expression. All are required to publish a run.
REPORT_OUTPUTS = {
    "headline_kpis": "sum(value)",
    "metrics_matrix": "sum(lifetime)",
    "period_variance": "sum(difference)",
    "monthly_trend": "sum(cash_revenue)",
    "report_metadata": "sum(scoped_rows)",
    "plan_performance": "sum(cash)",
    "plan_crosstab": "sum(lifetime)",
    "retention_matrix": "sum(lifetime)",
    "rate_components": "sum(churn_base)",
    "active_by_plan": "sum(total_active)",
    "open_trial_roster": "count(DISTINCT user_id)",
    "paid_churn_roster": "count(DISTINCT user_id)",
    "trial_churn_roster": "count(DISTINCT user_id)",
    "raw_csv_export": "sum(total_amt)",
    "active_snapshots": "count(DISTINCT user_id)",
}
# Exports for the web dashboard. If one fails to write, the reports are published without it.
OPTIONAL_OUTPUTS = ("kpi_json_export", "drilldown_export")
SUMMARY = "summary"

# For each roster: the function that builds it, and one that finds its members without scanning orders.
_ROSTERS = {
    "open_trial_roster": (
        delivery.open_trial_roster,
        partial(lists.member_facts, roster="open_trials"),
    ),
    "paid_churn_roster": (
        delivery.paid_churn_roster,
        partial(lists.member_facts, roster="churned_payers"),
    ),
    "trial_churn_roster": (
        delivery.trial_churn_roster,
        partial(lists.member_facts, roster="lapsed_trials"),
    ),
}

# Readers for outputs that are not Parquet tables.
_READERS = {
    "raw_csv_export": exports.read_raw_export,
    "drilldown_export": exports.read_drilldowns,
    "kpi_json_export": read_period_kpis,
}


@dataclass(frozen=True)
class RefreshSettings:
    """Input, output and retry configuration for the daily refresh.

    Attributes:
        adjustments: Final transformations for selected ``REPORT_OUTPUTS``, such as masking a column.
            Control totals are computed after they are applied.
    """

    source: ReportInput
    output_dir: str
    report_date: date
    rules: Rules = DEFAULT_RULES
    retries: int = 2
    retry_delay_seconds: float = 300
    adjustments: Mapping[str, Callable[[DataFrame], DataFrame]] = field(
        default_factory=dict
    )


class Outcome(Enum):
    PUBLISHED = "published"
    SKIPPED = "skipped, because another run is active"
    STOPPED = "stopped on request"
    BLOCKED = "blocked, because its control totals disagree"
    FAILED = "failed"

    @property
    def is_failure(self) -> bool:
        return self in (Outcome.BLOCKED, Outcome.FAILED)


class _StopRequested(Exception):
    pass


def validate_settings(spark: SparkSession, settings: RefreshSettings) -> None:
    """Raise if the input, adjustments or output directory are invalid. A dry run that fetches and writes no data."""
    settings.source.check(spark, settings.rules)
    if unknown_outputs := settings.adjustments.keys() - REPORT_OUTPUTS.keys():
        raise ValueError(
            f"these are not report tables, and cannot be adjusted: {', '.join(sorted(unknown_outputs))}"
        )
    if StoragePath(spark, settings.output_dir).is_file():
        raise NotADirectoryError(f"the output folder is a file: {settings.output_dir}")


def refresh(
    spark: SparkSession, settings: RefreshSettings, stop_after: str | None = None
) -> Outcome:
    """Build and publish all outputs, resuming an interrupted run with the same inputs and retrying on failure.

    Args:
        stop_after: Stop without publishing once this output is written, for example to test a restart.
    """
    validate_settings(spark, settings)
    start_time = time.monotonic()
    outcome = _run_with_retries(spark, settings, stop_after)
    log.info(
        "refresh for %s: %s; %.1f s elapsed",
        settings.report_date,
        outcome.value,
        time.monotonic() - start_time,
    )
    return outcome


def _run_with_retries(
    spark: SparkSession, settings: RefreshSettings, stop_after: str | None
) -> Outcome:
    """Run the refresh with retries. Control violations are not retried, since the same inputs would fail again."""
    for attempt in range(1 + settings.retries):
        if attempt:
            time.sleep(settings.retry_delay_seconds)
        try:
            _run_attempt(spark, settings, stop_after)
        except ConcurrentRunError as exc:
            log.warning("%s; leaving it to finish", exc)
            return Outcome.SKIPPED
        except controls.ControlViolationError as exc:
            log.error("the earlier report stays, because of these controls: %s", exc)
            return Outcome.BLOCKED
        except _StopRequested:
            return Outcome.STOPPED
        except Exception:
            log.exception("attempt %d of %d failed", attempt + 1, 1 + settings.retries)
        else:
            return Outcome.PUBLISHED
    return Outcome.FAILED


def read_output(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read an output table from the latest published run."""
    published_paths = Publisher(spark, output_dir).current()
    if name not in published_paths:
        raise FileNotFoundError(f"{name} has not been published in {output_dir}")
    reader = _READERS.get(name)
    return (
        reader(spark, published_paths[name])
        if reader
        else spark.read.parquet(published_paths[name])
    )


def control_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the ``row_count`` and ``check_total`` of each report output in the latest published run."""

    def compute_totals(name: str) -> DataFrame:
        total = coalesce(expr(REPORT_OUTPUTS[name]), lit(0)).cast(METRIC_TYPE)
        df = read_output(spark, output_dir, name)
        return df.agg(
            lit(name).alias("output_name"),
            count("*").alias("row_count"),
            total.alias("check_total"),
        )

    return union_all(in_parallel(spark, compute_totals, REPORT_OUTPUTS))


def published_rosters(spark: SparkSession, output_dir: str) -> DataFrame:
    """Union the three rosters and the per-plan lists of the latest published run, with each member's ``ends_on`` date."""
    read_table = partial(read_output, spark, output_dir)
    plan_lists_df = exports.read_plan_lists(
        spark, Publisher(spark, output_dir).current()["drilldown_export"]
    )
    rosters = [
        (read_table("open_trial_roster"), lit("open_trials"), "paid_till"),
        (read_table("paid_churn_roster"), lit("paid_churn"), "churn_date"),
        (read_table("trial_churn_roster"), lit("trial_churn"), "trial_end"),
        (plan_lists_df, col("bucket"), "access_end"),
    ]
    return union_all(
        df.select(
            roster_name.alias("roster"),
            "subscription_id",
            "plan_segment",
            col(end_date_col).alias("ends_on"),
        )
        for df, roster_name, end_date_col in rosters
    )


def _run_attempt(
    spark: SparkSession, settings: RefreshSettings, stop_after: str | None
) -> None:
    inputs = (
        settings.source.fingerprint(spark),
        settings.report_date,
        settings.rules,
        sorted(settings.adjustments),
    )
    fingerprint = hashlib.sha256(repr(inputs).encode()).hexdigest()
    with Publisher(spark, settings.output_dir).run(fingerprint) as run, work_scope():

        def write_output(item: tuple[str, TableOutput | Callable]) -> None:
            name, output = item
            try:
                run.output(
                    name,
                    (
                        partial(_save_output, settings, name, output)
                        if isinstance(output, TableOutput)
                        else output
                    ),
                )
            except Exception:
                if name not in OPTIONAL_OUTPUTS:
                    raise
                log.exception(
                    "%s could not be written and is left out of this run", name
                )
            if name == stop_after:
                raise _StopRequested

        for stage in _iter_stages(settings, run):
            in_parallel(spark, write_output, stage.items())


def _save_output(
    settings: RefreshSettings, name: str, output: TableOutput, folder: str
) -> dict:
    """Write a table and return the observed metrics needed by the controls and the summary."""
    df = output.compute()
    measures = controls.get_control_measures(name, Calendar(settings.report_date))
    if name in settings.adjustments:
        df = settings.adjustments[name](df)
    if name == "ledger":
        measures |= {
            "ledger_rows": count("*"),
            "untracked_rows": count_if(
                billing.scope(settings.rules) == Scope.UNTRACKED
            ),
            "scoped_rows": count_if(billing.is_in_scope(settings.rules)),
        }
    return controls.save_and_observe(
        df, measures, lambda observed_df: output.save(observed_df, folder)
    )


def _iter_stages(settings: RefreshSettings, run: Run) -> Iterator[Stage]:
    """Yield stages of outputs in dependency order. Each stage must be fully written before the next is requested."""
    books = yield from settings.source.stages(
        run, Calendar(settings.report_date), settings.rules
    )
    yield {
        "ledger_extent": make_table_output(metadata.ledger_extent, books),
        "roster_facts": make_table_output(lists.member_facts, books),
    }
    yield {
        "roster_orders": make_table_output(
            RosterBooks.orders_of, books, run.table("roster_facts")
        )
    }

    roster_books = RosterBooks(
        books, run.table("roster_facts"), run.table("roster_orders")
    )
    profiles = run.table("user_profiles")
    extent = run.table("ledger_extent")
    kpi_tables = KPI_TABLES | {
        "report_metadata": partial(metadata.report_metadata, known_extent=extent)
    }
    yield {
        "raw_csv_export": TableOutput(
            partial(exports.raw_export_rows, books.ledger, books.calendar),
            _write_export,
        ),
        **{
            name: make_table_output(compute, books)
            for name, compute in kpi_tables.items()
        },
        "drilldown_export": partial(exports.write_drilldowns, books),
        **{
            name: make_table_output(
                _build_roster, *roster_funcs, roster_books, profiles
            )
            for name, roster_funcs in _ROSTERS.items()
        },
        "active_snapshots": make_table_output(active_snapshots, books),
    }

    overall = run.table("overall_figures")
    segments = run.table("segment_figures")
    yield {
        "headline_kpis": make_table_output(executive.headline_kpis, overall),
        "metrics_matrix": make_table_output(executive.metrics_matrix, overall),
        "period_variance": make_table_output(executive.period_variance, overall),
        "plan_crosstab": make_table_output(
            retention.plan_crosstab, run.table("funnel")
        ),
        "retention_matrix": make_table_output(
            retention.retention_matrix, overall, segments
        ),
        "rate_components": make_table_output(
            retention.rate_components, overall, segments
        ),
        "kpi_json_export": partial(write_kpi_document, run.spark, run.table),
        SUMMARY: make_table_output(_build_summary, extent, overall, run),
    }
    controls.enforce_controls(
        run,
        settings.output_dir,
        books.calendar,
        from_source_tables=books.has_single_spells,
    )


def _write_export(rows: DataFrame, folder: str) -> None:
    write_csv(rows, folder, (), exports.COMPRESSION)


def _build_roster(
    deliver: Callable, members: Callable, books: Books, profiles: DataFrame
) -> DataFrame:
    """Build a roster with contact details. If its ``members`` can be broadcast, only their profiles are shuffled."""
    user_ids_df = members(books).select("user_id")
    if fits_in_memory(user_ids_df, user_ids_df.count()):
        profiles = profiles.join(broadcast(user_ids_df), "user_id", "left_semi")
    return deliver(books, profiles)


def _build_summary(extent: DataFrame, overall: DataFrame, run: Run) -> DataFrame:
    """Build a single-row run summary for logging and monitoring.

    Row counts were observed during the writes. The two distinct counts cannot be observed, so they come from ``extent``.
    """

    def get_observed_metric(output: str, measure: str) -> Column:
        return lit(int(run.totals(output)[measure])).cast("long")

    distinct_counts_df = extent.select("ledger_users", "qa_subscriptions")
    columns = {
        "ledger_rows": get_observed_metric("ledger", "ledger_rows"),
        **{name: F.max(name) for name in distinct_counts_df.columns},
        **{
            name: get_observed_metric("ledger", name)
            for name in ("untracked_rows", "scoped_rows")
        },
        "active_now": F.max("active_now"),
        **{f"mtd_{name}": F.max(name) for name in ("new_subs", "cash", "churn_rate")},
        "open_trials": get_observed_metric("open_trial_roster", "open_trials_actual"),
        "paid_churned": get_observed_metric("paid_churn_roster", "paid_churn_actual"),
        "trial_churned": get_observed_metric(
            "trial_churn_roster", "trial_churn_actual"
        ),
        "raw_rows": get_observed_metric("raw_csv_export", "raw_rows_actual"),
        "snapshot_rows": get_observed_metric("active_snapshots", "snapshots_actual"),
    }
    return union_all([distinct_counts_df, overall.filter(col("period") == "mtd")]).agg(
        *alias_columns(columns)
    )
