"""Churn risk scoring for paying subscriptions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat_ws, count, datediff, unix_date

from tallybook.functions import billing, devices
from tallybook.functions.dates import date_literal
from tallybook.ledger.books import Books
from tallybook.models import propensity
from tallybook.operators.constants import explode_dates
from tallybook.operators.reshape import position_in
from tallybook.periods import DAY
from tallybook.rules import PaymentClass
from tallybook.storage.scratch import stage

FEATURES = (
    "plan_segment",
    "billing_phase",
    "tenure",
    "discounted",
    "device",
    "has_phone",
    "has_address",
)


def score_churn_risk(
    books: Books,
    contacts: DataFrame,
    address_links: DataFrame,
    cutoff: date,
    horizon_days: int = 90,
    training_cutoffs: int = 4,
) -> DataFrame:
    """Return the churn probability and actual outcome for each paying subscription active at ``cutoff``.

    Churn means losing access within the horizon. The model is trained on earlier cutoffs, spaced one
    horizon apart, whose outcomes were all known by ``cutoff``.
    """
    cutoffs = [
        cutoff - offset * horizon_days * DAY for offset in range(training_cutoffs + 1)
    ]
    examples = _build_labelled_examples(books, cutoffs, horizon_days)
    examples = stage(
        propensity.with_contact_flags(books, examples, contacts, address_links),
        "churn-examples",
    )
    is_current = col("cutoff") == date_literal(cutoff)
    scored = propensity.score(
        examples.filter(~is_current), examples.filter(is_current), FEATURES, "churned"
    )
    return scored.select("subscription_id", "churned", "score")


def _build_labelled_examples(
    books: Books, cutoffs: Sequence[date], horizon_days: int
) -> DataFrame:
    """Build one labelled example per cutoff and paying subscription active at that cutoff.

    To avoid target leakage, access dates determine only the selected rows and the label, never a feature.
    """
    payments = books.clean.filter(billing.has_class(PaymentClass.PAID)).select(
        "subscription_id",
        "user_id",
        "plan_segment",
        "subscribed_date",
        "discount",
        position_in("device_type", devices.DEVICE_TYPES).alias("device"),
        billing.cycle_days().alias("cycle_days"),
        billing.access_end().alias("access_end"),
    )
    payment_history = (
        payments.select("*", explode_dates("cutoff", cutoffs))
        .filter("subscribed_date < cutoff AND cutoff <= access_end")
        .groupBy(
            "subscription_id",
            "cutoff",
            "user_id",
            "plan_segment",
            "cycle_days",
            "access_end",
        )
        .agg(
            count("*").alias("payments"),
            F.max("subscribed_date").alias("last_paid"),
            bool_or(col("discount") > 0).alias("discounted"),
            # Pack the date and device into one integer; a struct would force a sort-based aggregation.
            F.max(unix_date("subscribed_date") * 10 + col("device")).alias(
                "last_day_and_device"
            ),
        )
    )
    days_to_billing = col("cycle_days") - datediff("cutoff", "last_paid")
    phase = propensity.bucketize(days_to_billing, (0, horizon_days))
    return payment_history.select(
        "subscription_id",
        "user_id",
        "cutoff",
        (datediff("access_end", "cutoff") < horizon_days).alias("churned"),
        "plan_segment",
        concat_ws("/", "cycle_days", phase).alias("billing_phase"),
        propensity.bucketize(col("payments"), (2, 3, 5, 9, 15)).alias("tenure"),
        "discounted",
        (col("last_day_and_device") % 10).alias("device"),
    )
