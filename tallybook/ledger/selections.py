"""Select the ledger rows used by metrics and rosters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from tallybook.functions import billing
from tallybook.ledger.books import Books
from tallybook.operators.reshape import tag_matches
from tallybook.operators.sequences import first_per_key
from tallybook.rules import OrderType, PaymentClass


def cohort_orders(books: Books) -> DataFrame:
    """Return one row per clean order and ``cohort`` it belongs to.

    'ever_paid' contains all orders of subscriptions that have paid, 'trial_paid' the paid orders of
    subscriptions that had a trial, and 'free_user_paid' the paid orders of users who have been on a free plan.
    """
    free_subscriptions = books.subscriptions_by("user_id").filter("ever_free")
    free_users = free_subscriptions.groupBy("user_id").agg(lit(True).alias("ever_free"))
    paid_subscriptions = books.subscriptions.filter("ever_paid").select(
        "subscription_id", "user_id", "has_trial"
    )
    orders = books.clean_with(
        books.joins.by_user(paid_subscriptions, free_users).drop("user_id")
    )
    is_paid = billing.has_class(PaymentClass.PAID)
    cohort_conditions = {
        "ever_paid": lit(True),
        "trial_paid": is_paid & col("has_trial"),
        "free_user_paid": is_paid & col("ever_free"),
    }
    tagged = tag_matches(orders, "cohort", cohort_conditions)
    return tagged.select(
        "cohort", "order_identifier", "subscription_id", "user_id", "subscribed_date"
    )


def latest_orders(books: Books) -> DataFrame:
    """Return each subscription's latest clean row (``kind`` 'any') and latest Trial row (``kind`` 'trial')."""
    tagged = tag_matches(
        books.clean,
        "kind",
        {"any": lit(True), "trial": billing.has_type(OrderType.TRIAL)},
    )
    newest_first = [
        desc(name)
        for name in ("subscribed_date", "subscribed_time", "order_identifier")
    ]
    return first_per_key(tagged, ["subscription_id", "kind"], newest_first)
