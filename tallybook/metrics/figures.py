"""All period KPIs combined into two small, wide tables that the reports are built from.

Each component is an aggregate keyed by period and attached with a left join. Catalyst eliminates such
a join when none of its columns is used, so a report runs only the scans it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallybook.ledger.books import Books
from tallybook.metrics import activity, churn, flows, free_plan, trials, volume
from tallybook.operators.constants import constant_table, explode_labels
from tallybook.operators.periodic import Measures, aggregate_by_period
from tallybook.operators.reshape import explode_rows
from tallybook.periods import PERIOD_NAMES


def main_figures(books: Books, extra_measures: Measures | None = None) -> DataFrame:
    """Return one row per period with the executive-page KPIs, which need none of the facts' ``PAYMENT_MASKS``.

    Period-independent KPIs repeat in every row. ``extra_measures`` are additional measures over ``Books.standing``.
    """
    calendar = books.calendar
    measures = {
        "unique_subs": volume.ordering_measures()["unique_subs"],
        **churn.churn_measures(),
        **trials.conversion_measures(),
        **activity.active_measures(calendar),
        **trials.open_trial_measures(calendar, books.rules),
        **(extra_measures or {}),
    }
    return (
        constant_table(books.spark, explode_labels("period", PERIOD_NAMES))
        .join(flows.order_flows(books), "period", "left")
        .join(volume.unique_users(books), "period", "left")
        .join(
            aggregate_by_period(books.standing(), calendar, measures), "period", "left"
        )
    )


def overall_figures(books: Books) -> DataFrame:
    """Return all business-wide KPIs: ``main_figures``, renewals and free-to-paid conversion."""
    renewal_measures = {
        **volume.ordering_measures(),
        **churn.renewal_state_measures(books.calendar),
    }
    return main_figures(books, renewal_measures).join(
        free_plan.free_conversion(books), "period", "left"
    )


def segment_figures(books: Books) -> DataFrame:
    """Return one row per tracked segment and period with its churn, trial conversion and renewing subscriptions."""
    group_keys = ["plan_segment"]
    renewals = volume.ordering_measures()["renewing_subs"]
    measures = {
        **churn.churn_measures(),
        **trials.conversion_measures(),
        "renewals": renewals,
    }
    segments = explode_labels("plan_segment", books.rules.segments)
    return aggregate_by_period(
        books.standing(group_keys),
        books.calendar,
        measures,
        by=group_keys,
        groups=segments,
    )


def average_active_bases(books: Books) -> DataFrame:
    """Return the average month-start populations used as denominators for year-to-date and lifetime rates."""
    averaged_periods = [
        period.name for period in books.calendar.periods if period.averaged
    ]
    base_columns = {"paid": "churn_base", "free": "free_base"}
    overall = churn.paid_churn(books).join(free_plan.free_conversion(books), "period")
    bases = explode_rows(
        {"population": lit(name), "average_base": col(base)}
        for name, base in base_columns.items()
    )
    segment_bases = churn.segment_churn(books).select(
        col("plan_segment").alias("population"),
        "period",
        col("churn_base").alias("average_base"),
    )
    return segment_bases.unionByName(overall.select("period", bases)).filter(
        col("period").isin(*averaged_periods)
    )
