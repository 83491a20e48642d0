"""Payment recovery metrics for failed renewals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    isnull,
    median,
    when,
)

from tallybook.functions.dates import truncate_to_month
from tallybook.functions.numbers import rate
from tallybook.ledger.books import Books
from tallybook.ledger.subscription_log import failed_renewals


def payment_recovery(books: Books, subscription_changes: DataFrame) -> DataFrame:
    """Return failed renewals recovered within the grace period, and days to recovery, per segment and failure month.

    Only subscriptions first paid before the failure date count. ``unpaid`` includes those still in the grace period.
    """
    subscriptions = books.subscriptions.select(
        "subscription_id", "plan_segment", "first_paid_date"
    )
    failures = failed_renewals(subscription_changes, books.rules).join(
        subscriptions, "subscription_id"
    )
    is_recovered = col("paid_on") <= col("deadline")
    days_to_recovery = when(is_recovered, datediff("paid_on", "failed_on"))
    return (
        failures.filter("first_paid_date < failed_on")
        .groupBy("plan_segment", truncate_to_month("failed_on").alias("month"))
        .agg(
            count("*").alias("failed_renewals"),
            count_if(is_recovered).alias("recovered"),
            count_if(~is_recovered).alias("paid_late"),
            count_if(isnull("paid_on")).alias("unpaid"),
            rate(count_if(is_recovered), count("*")).alias("recovery_rate"),
            avg(days_to_recovery).alias("mean_days"),
            median(days_to_recovery).alias("median_days"),
        )
    )
