"""Subscription fact table: one row per subscription with a clean order, summarizing its history.

Activity, churn, conversion, distinct counts and roster membership need only this table. The columns are:

=========================  ==========================================================================
``user_id``                The subscription's user.
``plan_segment``           The current plan segment.
``paid_till``              The end of the paid period.
``end_date``               The cancellation date, or the end of a grace period.
``access_end``             The first day without access.
``curr_status``            Active or In-Active.
``active_at_month_start``  Whether it had access on the last day before the report month.
``order_rows``             The number of clean orders.
``first_order_date``       The date of the first clean order.
``last_order_date``        The date of the last clean order.
``ever_free``              Whether any order is FREE.
``first_free_date``        The date of the first FREE order.
``ever_paid``              Whether any order is PAID.
``first_paid_date``        The date of the first payment.
``orders_in``              An array with the number of clean orders in each period.
``paid_in``                A bitmask of the periods with a payment.
``renewed_in``             A bitmask of the periods with a Renewal.
``paid_renewal_in``        A bitmask of the periods with a PAID Renewal.
``has_trial``              Whether any order is a Trial.
``trial_start``            The date of the first Trial order.
``trial_paid_till``        The maximum ``paid_till`` of the Trial orders.
``last_trial``             The ``start``, ``paid_till`` and ``plan_segment`` of the latest Trial before today.
``churn_date``             The date on which a previously paying subscription churned.
``trial_end``              The first payment date, else ``trial_paid_till``, else start plus the default length.
``trial_open``             Whether a trial is still running and unpaid.
=========================  ==========================================================================
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    expr,
    isnotnull,
    isnull,
    max_by,
    struct,
    when,
)

from tallybook.functions import billing
from tallybook.functions.conditions import is_true
from tallybook.functions.dates import date_literal, local_date
from tallybook.functions.reuse import memoized
from tallybook.ledger.orders import HISTORY_COLUMNS, history_aggregates
from tallybook.operators.periodic import in_each_period, period_mask
from tallybook.operators.reshape import alias_columns
from tallybook.periods import DAY, PERIOD_NAMES, Calendar
from tallybook.rules import OrderType, PaymentClass, Rules, Status

# Columns needed in addition to the facts to label a subscription's orders.
LABELLING_COLUMNS = ("plan_id", *HISTORY_COLUMNS)
# These account for half of the aggregation cost, and only renewal and free-plan metrics read them.
PAYMENT_MASKS = ("paid_in", "renewed_in", "paid_renewal_in")
# Fact columns that describe a subscription's state, regardless of the report date.
STATE_COLUMNS = (
    *(
        "subscription_id",
        "order_rows",
        "ever_paid",
        "first_order_date",
        "last_order_date",
    ),
    *("paid_till", "end_date", "access_end", "curr_status"),
)

_SUMMARY_COLUMNS = (
    *("subscription_id", "user_id", "plan_segment"),
    *("paid_till", "end_date", "access_end", "curr_status", "active_at_month_start"),
    *("order_rows", "first_order_date", "last_order_date"),
    *("ever_free", "first_free_date", "ever_paid", "first_paid_date"),
    *("orders_in", *PAYMENT_MASKS),
    *("has_trial", "trial_start", "trial_paid_till", "last_trial"),
)


def summaries_from_sources(
    subscriptions: DataFrame, orders: DataFrame, calendar: Calendar, rules: Rules
) -> DataFrame:
    """Compute the facts and ``LABELLING_COLUMNS`` of each in-scope subscription with an order, settled or not.

    ``subscriptions`` must include the plan and access status. This takes one scan of the orders and one
    fixed-width aggregation. Individual orders are never joined, because the required labels can be derived
    by comparing a few min and max timestamps.
    """
    histories = (
        orders.withColumn("subscribed_date", local_date("order_ts", rules.time_zone))
        .groupBy("subscription_id")
        .agg(*_milestone_order_aggregates(calendar, rules))
    )
    # Use a sort-merge join: both sides grow with the data, and the aggregate is already partitioned by the join key.
    joined = subscriptions.join(histories.hint("merge"), "subscription_id")
    summary = joined.filter(billing.is_in_scope(rules)).withColumns(
        _summary_from_milestones(calendar, rules)
    )
    return summary.select(*_summary_and_outcome_columns(rules), *LABELLING_COLUMNS)


def facts_from_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.filter("order_rows > 0").drop(*LABELLING_COLUMNS)


def facts_from_ledger(
    clean_orders: DataFrame,
    calendar: Calendar,
    rules: Rules,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute facts from clean ledger rows, whose plan, access dates and status may vary between orders.

    With ``group_cols=["plan_segment"]``, a subscription that changed plan has one row per segment.
    """
    aggregates = {
        name: column
        for name, column in _ledger_summary_aggregates(calendar, rules).items()
        if name not in group_cols
    }
    return (
        clean_orders.groupBy("subscription_id", *group_cols)
        .agg(*alias_columns(aggregates))
        .select(*_summary_and_outcome_columns(rules))
    )


@memoized
def _milestone_order_aggregates(calendar: Calendar, rules: Rules) -> list[Column]:
    """Build aggregates for the counts and first and last timestamps of a subscription's settled billing orders."""
    order_ts = col("order_ts")
    is_settled = billing.is_settled(rules)
    is_charged = is_settled & billing.is_charged()
    is_uncharged = is_settled & ~billing.is_charged()
    is_waived = is_settled & billing.is_fully_discounted()
    period_filters = in_each_period("subscribed_date", calendar)
    return alias_columns(
        {
            **history_aggregates(rules),
            "order_rows": count_if(is_settled),
            "last_settled_ts": F.max(when(is_settled, order_ts)),
            "first_waived_ts": F.min(when(is_waived, order_ts)),
            "orders_in": array(
                *(count_if(is_settled & in_period) for in_period in period_filters)
            ),
            "last_charged_in": array(
                *(
                    F.max(when(is_charged & in_period, order_ts))
                    for in_period in period_filters
                )
            ),
            "last_uncharged_in": array(
                *(
                    F.max(when(is_uncharged & in_period, order_ts))
                    for in_period in period_filters
                )
            ),
        }
    )


@memoized
def _summary_from_milestones(calendar: Calendar, rules: Rules) -> dict[str, Column]:
    """Derive summary columns by applying ``billing.order_type`` and ``payment_class`` logic to aggregated histories.

    A subscription has a Trial if a fully discounted order has the first settled timestamp. A charged order is a
    Renewal if it is later than the first charge; any other order is one if it is later than the first settled order.
    """
    time_zone = rules.time_zone
    first_date = local_date("first_settled_ts", time_zone)
    ever_paid = billing.has_ever_paid()
    has_trial = col("first_waived_ts").eqNullSafe(col("first_settled_ts"))
    has_started, is_running, exceeds_max_days = _trial_conditions(
        first_date, calendar, rules
    )

    def build_period_mask(sql_template: str) -> Column:
        return period_mask(
            expr(sql_template.format(period=index))
            for index in range(len(PERIOD_NAMES))
        )

    repeat_charge_sql = "last_charged_in[{period}] > first_charge_ts"
    return {
        "active_at_month_start": billing.was_active_at_month_start(
            first_date, calendar
        ),
        "first_order_date": first_date,
        "last_order_date": local_date("last_settled_ts", time_zone),
        "ever_free": billing.is_free_plan(),
        "first_free_date": when(billing.is_free_plan(), first_date),
        "ever_paid": ever_paid,
        "first_paid_date": when(ever_paid, local_date("first_charge_ts", time_zone)),
        "paid_in": when(
            ever_paid, build_period_mask("last_charged_in[{period}] IS NOT NULL")
        ).otherwise(0),
        "renewed_in": build_period_mask(
            repeat_charge_sql + " OR last_uncharged_in[{period}] > first_settled_ts"
        ),
        "paid_renewal_in": when(
            ever_paid, build_period_mask(repeat_charge_sql)
        ).otherwise(0),
        "has_trial": has_trial,
        "trial_start": when(has_trial, first_date),
        "trial_paid_till": when(has_trial, col("paid_till")),
        "last_trial": when(
            has_trial & has_started,
            struct(first_date.alias("start"), "paid_till", "plan_segment"),
        ),
        "trial_running": has_trial & has_started & is_running & ~exceeds_max_days,
    }


@memoized
def _ledger_summary_aggregates(calendar: Calendar, rules: Rules) -> dict[str, Column]:
    """Build the summary aggregates for ledger rows, which are already labelled."""
    order_date = col("subscribed_date")
    is_free = billing.has_class(PaymentClass.FREE)
    is_paid = billing.has_class(PaymentClass.PAID)
    is_trial = billing.has_type(OrderType.TRIAL)
    is_renewal = billing.has_type(OrderType.RENEWAL)
    period_filters = in_each_period("subscribed_date", calendar)
    row_period_mask = period_mask(period_filters)
    recency_key = struct(
        "subscribed_date",
        "subscribed_time",
        "order_identifier",
        "plan_segment",
        "paid_till",
    )
    has_started, is_running, exceeds_max_days = _trial_conditions(
        order_date, calendar, rules
    )
    trial_details = struct(order_date.alias("start"), "paid_till", "plan_segment")

    def aggregate_period_mask(condition: Column) -> Column:
        return bit_or(when(condition, row_period_mask).otherwise(0))

    return {
        **(
            _access_aggregates_by_dates(calendar)
            if rules.use_access_dates
            else _access_aggregates_by_status(calendar)
        ),
        "user_id": max_by("user_id", when(isnotnull("user_id"), recency_key)),
        "plan_segment": max_by("plan_segment", recency_key),
        "paid_till": F.max("paid_till"),
        "end_date": F.max("end_date"),
        "order_rows": count("*"),
        "first_order_date": F.min(order_date),
        "last_order_date": F.max(order_date),
        "ever_free": is_true(bool_or(is_free)),
        "first_free_date": F.min(when(is_free, order_date)),
        "ever_paid": is_true(bool_or(is_paid)),
        "first_paid_date": F.min(when(is_paid, order_date)),
        "orders_in": array(*map(count_if, period_filters)),
        "paid_in": aggregate_period_mask(is_paid),
        "renewed_in": aggregate_period_mask(is_renewal),
        "paid_renewal_in": aggregate_period_mask(is_paid & is_renewal),
        "has_trial": is_true(bool_or(is_trial)),
        "trial_start": F.min(when(is_trial, order_date)),
        "trial_paid_till": F.max(when(is_trial, col("paid_till"))),
        "last_trial": max_by(trial_details, when(is_trial & has_started, recency_key)),
        "trial_running": bool_or(is_trial & has_started & is_running)
        & ~bool_or(is_trial & has_started & exceeds_max_days),
    }


def _trial_conditions(
    start_date: Column, calendar: Calendar, rules: Rules
) -> tuple[Column, Column, Column]:
    """Return three predicates for a Trial order: started before today, not expired, and implausibly many days left."""
    today = date_literal(calendar.today)
    paid_till = col("paid_till")
    is_running = coalesce(
        paid_till >= today, date_add(start_date, rules.default_trial_days) > today
    )
    return (
        start_date < today,
        is_running,
        is_true(
            paid_till > date_literal(calendar.today + rules.max_trial_days_left * DAY)
        ),
    )


def _access_aggregates_by_dates(calendar: Calendar) -> dict[str, Column]:
    """Derive access from the maximum dates, and status from the row with the latest ``paid_till`` (null is latest)."""
    month_start = date_literal(calendar.month_start)
    before_this_month = col("subscribed_date") < month_start
    prior_access_end = billing.access_end(
        F.max(when(before_this_month, col("paid_till"))),
        F.max(when(before_this_month, col("end_date"))),
    )
    return {
        "access_end": billing.access_end(F.max("paid_till"), F.max("end_date")),
        "curr_status": _last_status(isnull("paid_till"), col("paid_till")),
        "active_at_month_start": is_true(prior_access_end >= month_start),
    }


def _access_aggregates_by_status(calendar: Calendar) -> dict[str, Column]:
    """Derive access from status alone: any Active row grants open-ended access from its order date."""
    is_active = col("curr_status") == Status.ACTIVE
    before_this_month = col("subscribed_date") < date_literal(calendar.month_start)
    return {
        "access_end": when(bool_or(is_active), date_literal(date.max)),
        "curr_status": _last_status(col("subscribed_date")),
        "active_at_month_start": is_true(bool_or(is_active & before_this_month)),
    }


def _last_status(*order_by: Column) -> Column:
    """Aggregate to the last non-null status by ``order_by``. Ties resolve to In-Active, which sorts last."""
    status = col("curr_status")
    return max_by(status, when(status.isNotNull(), struct(*order_by, status)))


@memoized
def _summary_and_outcome_columns(rules: Rules) -> list[Column]:
    """Return the summary columns, followed by the churn and trial outcome columns."""
    is_churned = col("ever_paid") & (col("curr_status") == Status.INACTIVE)
    default_end = date_add("trial_start", rules.default_trial_days)
    return [
        *map(col, _SUMMARY_COLUMNS),
        when(
            is_churned,
            col("access_end" if rules.use_access_dates else "last_order_date"),
        ).alias("churn_date"),
        when(
            col("has_trial"),
            coalesce("first_paid_date", "trial_paid_till", default_end),
        ).alias("trial_end"),
        is_true(col("trial_running") & ~col("ever_paid")).alias("trial_open"),
    ]
