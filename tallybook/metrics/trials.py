"""Trial metrics: lifecycle dates, open trials and trial-to-paid conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, datediff, when

from tallybook.functions.dates import date_literal
from tallybook.functions.numbers import rate
from tallybook.functions.reuse import memoized
from tallybook.ledger.books import Books
from tallybook.operators.constants import explode_labels
from tallybook.operators.periodic import Measures, in_period, aggregate_by_period
from tallybook.operators.reshape import alias_columns
from tallybook.periods import DAY, Calendar
from tallybook.rules import Rules

CONVERSION_COLUMNS = ("trials_ended", "trials_converted", "trial_rate")
OPEN_TRIAL_COLUMNS = ("open_trials", "first_start", "last_start")


@memoized
def conversion_measures() -> Measures:
    """Return conversion measures over subscription facts. A converted trial ends on its first payment date."""
    ended = count_if(in_period("trial_end"))
    converted = count_if(in_period("trial_end") & col("first_paid_date").isNotNull())
    return {
        "trials_ended": ended,
        "trials_converted": converted,
        "trial_rate": rate(converted, ended),
    }


@memoized
def open_trial_measures(calendar: Calendar, rules: Rules) -> Measures:
    """Return open-trial measures over subscription facts.

    If no trial is open, the date range falls back to the possible start dates of an open default-length trial.
    """
    first_start, last_start = (
        when(col("trial_open"), col(name))
        for name in ("trial_start", "last_trial.start")
    )
    earliest_possible_start = calendar.today - (rules.default_trial_days - 1) * DAY
    return {
        "open_trials": count_if("trial_open"),
        "first_start": coalesce(
            F.min(first_start), date_literal(earliest_possible_start)
        ),
        "last_start": coalesce(F.max(last_start), date_literal(calendar.yesterday)),
    }


def trials(books: Books) -> DataFrame:
    """Return the facts for subscriptions that began with a trial."""
    return books.subscriptions.filter("has_trial")


def trial_lifecycle(books: Books) -> DataFrame:
    """Return the start, first payment and end dates of each trial."""
    return trials(books).select(
        "subscription_id", "plan_segment", "trial_start", "first_paid_date", "trial_end"
    )


def trial_duration(books: Books) -> DataFrame:
    """Return the number of days from start to first payment for each converted trial."""
    converted = trials(books).filter("ever_paid")
    trial_days = datediff("first_paid_date", "trial_start")
    return converted.select(
        "subscription_id",
        "trial_start",
        "first_paid_date",
        trial_days.alias("trial_days"),
    )


def trial_conversion(books: Books) -> DataFrame:
    """Return the number of trials that ended in each period and their conversion rate."""
    return aggregate_by_period(trials(books), books.calendar, conversion_measures())


def segment_trial_conversion(books: Books) -> DataFrame:
    """Compute ``trial_conversion`` for each tracked segment, using only that segment's rows."""
    group_keys = ["plan_segment"]
    segments = explode_labels("plan_segment", books.rules.segments)
    segment_trials = books.subscriptions_by(*group_keys).filter("has_trial")
    return aggregate_by_period(
        segment_trials,
        books.calendar,
        conversion_measures(),
        by=group_keys,
        groups=segments,
    )


def open_trials(books: Books) -> DataFrame:
    """Return a single row with the count of running, unpaid trials and the range of their start dates."""
    return books.subscriptions.agg(
        *alias_columns(open_trial_measures(books.calendar, books.rules))
    )
