"""Control totals: reconciliation checks between independently computed totals in the daily outputs.

Each total is collected as an observed metric during the write, so it needs no extra scan and reflects the data
that consumers will read. It is stored with its output, so it survives a job restart.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Mapping
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr

from tallybook.functions.numbers import MONEY_TYPE
from tallybook.operators.reshape import alias_columns
from tallybook.periods import Calendar
from tallybook.rules import OVERALL_SEGMENT
from tallybook.storage.paths import StoragePath
from tallybook.storage.publishing import Publisher, Run

_CONTROLS_FOLDER = "controls"
_CONTROL_FIELDS = f"run_no int, control string, expected {MONEY_TYPE}, actual {MONEY_TYPE}, holds boolean"


class ControlTotal(NamedTuple):
    """The sum of the SQL expression ``of`` over the rows of ``output`` that match ``where``. Defaults to a row count."""

    output: str
    of: str = "1"
    where: str = "true"


class Control(NamedTuple):
    """Two totals that must match. ``in_any_ledger`` is the comparison used if order labels and dates are external."""

    expected: ControlTotal
    actual: ControlTotal
    in_any_ledger: Callable[[Decimal, Decimal], bool] = operator.eq


class ControlViolationError(RuntimeError):
    """Raised when the outputs of a run fail reconciliation."""


def build_controls(calendar: Calendar) -> dict[str, Control]:
    """Return the controls, keyed by name.

    Some are relaxed for external ledgers, which may contain orders without a type, and unpaid trials that are
    active only because of their other rows.
    """
    overall_filter = f"segment = '{OVERALL_SEGMENT}'"
    return {
        "open_trials": Control(
            ControlTotal("headline_kpis", "value", "metric = 'open_trials'"),
            ControlTotal("open_trial_roster"),
        ),
        "paid_churn": Control(
            ControlTotal("rate_components", "churn_events", overall_filter),
            ControlTotal("paid_churn_roster"),
        ),
        "trial_churn": Control(
            ControlTotal(
                "rate_components", "trials_ended - trials_converted", overall_filter
            ),
            ControlTotal("trial_churn_roster"),
        ),
        # On January 1, active_by_plan still covers the previous year, but the snapshots do not.
        "snapshots": Control(
            ControlTotal(
                "active_by_plan",
                "total_active",
                f"month_start >= DATE'{calendar.year_start}'",
            ),
            ControlTotal("active_snapshots"),
            in_any_ledger=operator.le,
        ),
        "order_types": Control(
            ControlTotal("metrics_matrix", "lifetime", "metric = 'total_transactions'"),
            ControlTotal(
                "metrics_matrix",
                "lifetime",
                "metric IN ('trials', 'new_subs', 'renewals')",
            ),
            in_any_ledger=operator.ge,
        ),
        "segment_cash": Control(
            ControlTotal("metrics_matrix", "lifetime", "metric = 'cash'"),
            ControlTotal("plan_performance", "cash", "period = 'lifetime'"),
        ),
        "raw_rows": Control(
            ControlTotal(
                "ledger", where=f"subscribed_date <= DATE'{calendar.yesterday}'"
            ),
            ControlTotal("raw_csv_export"),
        ),
    }


def get_control_measures(output_name: str, calendar: Calendar) -> dict[str, Column]:
    """Return the aggregate expressions to observe while the given output is written."""
    return {
        f"{name}_{side}": expr(f"sum(if({total.where}, {total.of}, 0))")
        for name, control in build_controls(calendar).items()
        for side, total in {
            "expected": control.expected,
            "actual": control.actual,
        }.items()
        if total.output == output_name
    }


def save_and_observe(
    df: DataFrame, measures: Mapping[str, Column], save: Callable[[DataFrame], None]
) -> dict:
    """Save ``df`` and return the observed ``measures``, with null sums replaced by 0.

    The metrics are collected in the write tasks, which Spark counts exactly once even if they are retried.
    """
    if not measures:
        save(df)
        return {}
    observation = Observation()
    save(df.observe(observation, *alias_columns(measures)))
    return {name: total or 0 for name, total in observation.get.items()}


def enforce_controls(
    run: Run, output_dir: str, calendar: Calendar, from_source_tables: bool
) -> None:
    """Write the run's control results, pass or fail, and reject the run if any control fails.

    Raises:
        ControlViolationError: If any control fails. The message lists each one with its actual and expected totals.
    """
    results = []
    for name, control in build_controls(calendar).items():
        expected = run.totals(control.expected.output)[f"{name}_expected"]
        actual = run.totals(control.actual.output)[f"{name}_actual"]
        passed = (
            expected == actual
            if from_source_tables
            else control.in_any_ledger(expected, actual)
        )
        results.append(
            {
                "run_no": run.number,
                "control": name,
                "expected": expected,
                "actual": actual,
                "holds": passed,
            }
        )
    json_lines = "".join(json.dumps(result, default=str) + "\n" for result in results)
    (
        StoragePath(run.spark, output_dir) / _CONTROLS_FOLDER / f"{run.number:08d}.json"
    ).write_text(json_lines)
    if violations := [
        "{control} is {actual}, not {expected}".format(**result)
        for result in results
        if not result["holds"]
    ]:
        run.reject()
        raise ControlViolationError("; ".join(violations))


def read_controls(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one row per completed run and control, with whether it ``holds`` and whether the run was ``published``."""
    is_published = col("run_no").isin(Publisher(spark, output_dir).published_runs())
    return (
        spark.read.schema(_CONTROL_FIELDS)
        .json(f"{output_dir}/{_CONTROLS_FOLDER}")
        .withColumn("published", is_published)
    )
