"""Trial-to-paid conversion scoring, used to prioritize follow-up."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallybook.functions.dates import date_literal
from tallybook.ledger.books import Books
from tallybook.metrics.trials import trials
from tallybook.models import propensity
from tallybook.rules import OrderType

# To avoid target leakage, no feature is derived from access dates or from orders after the trial.
FEATURES = ("plan_segment", "device_type", "has_phone", "has_address")


def score_trials(
    books: Books, contacts: DataFrame, address_links: DataFrame, since: date
) -> DataFrame:
    """Return the conversion probability and outcome to date for each trial started on or after ``since``.

    The model is trained on the trials started before ``since``.
    """
    all_trials = trials(books).select(
        "subscription_id", "user_id", "plan_segment", "trial_start", "ever_paid"
    )
    labelled_trials = books.with_latest_order(
        all_trials, OrderType.TRIAL
    ).withColumnRenamed("ever_paid", "converted")
    examples = propensity.with_contact_flags(
        books, labelled_trials, contacts, address_links
    )
    is_recent = col("trial_start") >= date_literal(since)
    scored = propensity.score(
        examples.filter(~is_recent), examples.filter(is_recent), FEATURES, "converted"
    )
    return scored.select("subscription_id", "trial_start", "converted", "score")
