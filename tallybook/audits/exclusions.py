"""Attribute reconciliation gaps to the subscriptions excluded from the KPIs, with the reason for each exclusion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from tallybook.audits.crosschecks import RECONCILED_METRICS
from tallybook.functions import billing
from tallybook.functions.numbers import MONEY_TYPE
from tallybook.ledger.books import SourceBooks
from tallybook.ledger.orders import qa_subscriptions
from tallybook.ledger.totals import daily_totals
from tallybook.metrics import activity, churn, flows, trials
from tallybook.operators.periodic import Measures, aggregate_by_period
from tallybook.operators.reshape import melt
from tallybook.periods import Calendar
from tallybook.rules import Scope
from tallybook.storage.scratch import stage

OTHER_PRODUCT = "other_product"

_KEY = "subscription_id"


def excluded_subscriptions(books: SourceBooks) -> DataFrame:
    """Return subscriptions with a known plan that are excluded from the KPIs, with the first matching ``reason``.

    In order of precedence, the reasons are 'other_product', 'qa' (flagged as QA) and 'untracked' (untracked plan).
    """
    rules = books.rules
    segment = billing.plan_segment(col("subscription_name"), col("duration"))
    plans = books.source_plans.select(
        "plan_id", "product", segment.alias("plan_segment")
    )
    with_plans = books.joins.by_plan(
        books.source_subscriptions.select(_KEY, "plan_id"), plans
    )
    with_qa_flag = with_plans.join(
        qa_subscriptions(books.source_orders, rules), _KEY, "left"
    )
    reason = (
        when(col("product") != lit(rules.product), OTHER_PRODUCT)
        .when(col("is_qa"), Scope.QA)
        .when(~billing.is_tracked(rules), Scope.UNTRACKED)
    )
    return with_qa_flag.select(_KEY, reason.alias("reason")).filter(isnotnull("reason"))


def reconciliation_gap_details(books: SourceBooks) -> DataFrame:
    """Return each excluded subscription's contribution to the ``gap`` of each ``metric``, with the ``reason``.

    The filters exclude entire subscriptions, so a gap is the sum of those subscriptions' values, and only
    their orders are classified. Each metric's rows sum exactly to its gap, except that MRR is rounded to
    cents per row. The two free-plan metrics are omitted because they count users, who may have both
    included and excluded subscriptions.
    """
    calendar = books.calendar
    rules = books.rules.unfiltered()
    excluded = stage(excluded_subscriptions(books), "left-out")
    excluded_orders = books.joins.by_subscription(
        books.source_orders, excluded.select(_KEY), "left_semi", excluded.count()
    )
    excluded_books = books.with_rules(rules).with_orders(
        stage(excluded_orders, "left-out-orders")
    )
    count_measures = {
        **activity.active_measures(calendar),
        **churn.churn_measures(),
        **churn.renewal_state_measures(calendar),
        **trials.conversion_measures(),
        **trials.open_trial_measures(calendar, rules),
    }
    amount_gaps = _measures_per_subscription(
        daily_totals(excluded_books.scoped, rules, [_KEY]),
        calendar,
        flows.flow_measures(),
    )
    gaps = _measures_per_subscription(
        excluded_books.standing(), calendar, count_measures
    ).unionByName(amount_gaps)
    return gaps.join(excluded, _KEY).select(
        "metric", _KEY, "reason", col("value").alias("gap")
    )


def _measures_per_subscription(
    df: DataFrame, calendar: Calendar, measures: Measures
) -> DataFrame:
    """Return the non-zero month-to-date values of the reconciled ``measures`` for each subscription."""
    reconciled_measures = {
        name: measure
        for name, measure in measures.items()
        if name in RECONCILED_METRICS
    }
    mtd_metrics = aggregate_by_period(
        df, calendar, reconciled_measures, by=[_KEY]
    ).filter(col("period") == "mtd")
    return melt(mtd_metrics, [_KEY], list(reconciled_measures), MONEY_TYPE).filter(
        col("value") != 0
    )
