"""Churn, retention and renewal metrics for subscriptions that have paid at least once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    product,
    when,
)

from tallybook.functions import billing
from tallybook.functions.conditions import is_true
from tallybook.functions.dates import (
    between_dates,
    date_literal,
    month_index,
    truncate_to_month,
    ascending_sequence,
)
from tallybook.functions.numbers import exact_rate, rate, sum_counts, whole_mean
from tallybook.functions.reuse import memoized
from tallybook.ledger.books import Books
from tallybook.operators.constants import explode_labels
from tallybook.operators.periodic import (
    Measures,
    count_snapshot_days,
    in_period,
    aggregate_by_period,
)
from tallybook.operators.reshape import alias_columns
from tallybook.periods import PERIOD_NAMES, Calendar, month_number

CHURN_COLUMNS = ("churn_events", "churn_base", "churn_rate", "retention_rate")
RENEWAL_STATE_COLUMNS = ("active_at_start", "churned", "renewed", "waiting")


def churn_rate(events: Column, base: Column) -> Column:
    """Return events / base as a decimal, or 0 for an empty base. It can exceed 1, as events need not be in the base."""
    return coalesce(exact_rate(events, base), lit(0))


@memoized
def churn_measures(members: str = "1") -> Measures:
    """Return churn measures over ``Books.standing``, weighting each row by the SQL expression ``members``.

    The base is the active count on the day before the period starts or, for long periods, the average
    over the day before each month start. The number of those snapshot days a spell covers is computed
    from its start and end dates, which avoids exploding to one row per subscription and month.
    """
    month_ends_covered = least(month_index("active_to"), "last_month") - greatest(
        month_index("active_from"), col("first_month") - 1
    )
    active_at_period_start = expr(
        "active_from < period_start AND period_start <= active_to"
    ).cast("int")
    snapshots_covered = when(
        col("averaged"), greatest(month_ends_covered, lit(0))
    ).otherwise(active_at_period_start)
    ever_paid = col("ever_paid")

    events = sum_counts(expr(members), in_period("churn_date"))
    base = whole_mean(
        sum_counts(
            snapshots_covered * expr(members),
            ever_paid & col("active_from").isNotNull(),
        ),
        count_snapshot_days(when(ever_paid, col("first_order_date"))),
    )
    churn_ratio = churn_rate(events, base)
    return {
        "churn_events": events,
        "churn_base": base,
        "churn_rate": churn_ratio.cast("double"),
        "retention_rate": (1 - churn_ratio).cast("double"),
    }


@memoized
def renewal_states(calendar: Calendar) -> tuple[Column, Column, Column]:
    """Return predicates over subscription facts for this month's paying base and its churned and renewed subsets."""
    in_base = col("ever_paid") & (
        col("access_end") >= date_literal(calendar.month_start)
    )
    churned = is_true(
        between_dates("churn_date", calendar.month_start, calendar.yesterday)
    )
    renewed = bit_get("paid_renewal_in", lit(PERIOD_NAMES.index("mtd"))) == 1
    return in_base, in_base & churned, in_base & renewed


@memoized
def renewal_state_measures(calendar: Calendar) -> Measures:
    """Return renewal-state aggregates over subscription facts, for the current month regardless of period."""
    base, churned, renewed = map(count_if, renewal_states(calendar))
    waiting = greatest(base - churned - renewed, lit(0))
    return {
        "active_at_start": base,
        "churned": churned,
        "renewed": renewed,
        "waiting": waiting,
    }


def paid_churn(books: Books) -> DataFrame:
    """Return churn events, the churn base, and the churn and retention rates for each period."""
    return aggregate_by_period(books.standing(), books.calendar, churn_measures())


def segment_churn(books: Books) -> DataFrame:
    """Compute ``paid_churn`` separately for each tracked segment."""
    group_keys = ["plan_segment"]
    segments = explode_labels("plan_segment", books.rules.segments)
    return aggregate_by_period(
        books.standing(group_keys),
        books.calendar,
        churn_measures(),
        by=group_keys,
        groups=segments,
    )


def renewal_state(books: Books) -> DataFrame:
    """Return one row splitting this month's paying subscriptions into churned, renewed and awaiting renewal."""
    return books.subscriptions.agg(
        *alias_columns(renewal_state_measures(books.calendar))
    )


def churn_causes(books: Books) -> DataFrame:
    """Break down the churn events of ``paid_churn`` (``lost``) by cause, per segment and month.

    A subscription is ``cancelled`` if it was ended before its paid term ran out, ``renewal_failed`` if its grace
    period ran out, and ``expired`` if it has no recorded end. Failed renewals make up the ``involuntary_share``.
    """
    renewal_failed = billing.in_grace_period()
    measures = {
        "lost": count("*"),
        "cancelled": count_if(~renewal_failed),
        "renewal_failed": count_if(renewal_failed),
        "expired": count_if(isnull(renewal_failed)),
        "involuntary_share": rate(count_if(renewal_failed), count("*")),
    }
    churned = books.subscriptions.filter(
        col("churn_date") <= date_literal(books.calendar.yesterday)
    )
    return churned.groupBy(
        "plan_segment", truncate_to_month("churn_date").alias("month")
    ).agg(*alias_columns(measures))


def payer_survival(books: Books) -> DataFrame:
    """Compute each segment's Kaplan-Meier curve: the probability of access beyond ``tenure_days`` after first payment.

    There is one row for each tenure at which a payer churned (``lost``). Active payers are right-censored: they are
    ``at_risk`` only through yesterday, so recent subscriptions do not bias the curve down as they would a simple mean.
    Access that ended before the first payment counts as churn on day 0, and payers without access dates are excluded.
    """
    yesterday = date_literal(books.calendar.yesterday)
    tenure = greatest(
        datediff(least("access_end", yesterday), "first_paid_date"), lit(0)
    )
    tenure_counts = (
        books.subscriptions.filter(
            (col("first_paid_date") <= yesterday) & isnotnull("access_end")
        )
        .groupBy("plan_segment", tenure.alias("tenure_days"))
        .agg(
            count("*").alias("payers"),
            count_if(col("access_end") <= yesterday).alias("lost"),
        )
    )
    # Each window partition has at most one row per day of history.
    segment_window = Window.partitionBy("plan_segment")
    risk_table = tenure_counts.withColumn(
        "at_risk", F.sum("payers").over(segment_window.orderBy(desc("tenure_days")))
    )
    survival = product(1 - col("lost") / col("at_risk")).over(
        segment_window.orderBy("tenure_days")
    )
    return risk_table.filter("lost > 0").select(
        "plan_segment", "tenure_days", "at_risk", "lost", survival.alias("survival")
    )


def cohort_retention(books: Books) -> DataFrame:
    """Compute retention at each subsequent month start, by segment and first-payment month cohort."""
    current_month = month_number(books.calendar.today)
    lifetimes = (
        books.subscriptions.filter(col("first_paid_date").isNotNull())
        .groupBy(
            "plan_segment",
            truncate_to_month("first_paid_date").alias("cohort_month"),
            (month_index("access_end") - month_index("first_paid_date")).alias(
                "months_kept"
            ),
        )
        .agg(count("*").alias("members"))
    )
    months_after = explode(
        ascending_sequence(lit(1), current_month - month_index("cohort_month"))
    )
    cohort_size = sum_counts("members")
    retained = sum_counts("members", col("months_kept") >= col("months_after"))
    return (
        lifetimes.withColumn("months_after", months_after)
        .groupBy("plan_segment", "cohort_month", "months_after")
        .agg(
            cohort_size.alias("cohort_size"),
            retained.alias("retained"),
            rate(retained, cohort_size).alias("retention_rate"),
        )
    )
