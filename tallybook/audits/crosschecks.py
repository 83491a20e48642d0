"""Cross-checks and reconciliation for the reported metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tallybook.functions import billing
from tallybook.functions.dates import between_dates, truncate_to_month
from tallybook.functions.numbers import (
    MONEY_TYPE,
    round_to_cents,
    rate,
    sum_counts,
    sum_money,
)
from tallybook.ledger.books import Books, SourceBooks
from tallybook.metrics.activity import active_snapshots
from tallybook.metrics.churn import renewal_states
from tallybook.metrics.figures import overall_figures
from tallybook.operators.constants import constant_table, explode_dates, explode_labels
from tallybook.operators.reshape import melt, pivot_labels, tag_matches, union_all
from tallybook.periods import month_starts
from tallybook.rules import FREE_SEGMENT, OrderType, PaymentClass, Status

RECONCILED_METRICS = (
    "active_now",
    *("churn_events", "churn_base"),
    *("active_at_start", "churned", "renewed"),
    *("open_trials", "trials_ended", "trials_converted"),
    *("free_base", "free_converted"),
    *("cash", "mrr", "refunds"),
)


def active_subscription_details(books: Books) -> DataFrame:
    """Return active subscriptions and the date column that determines their access, ordered by ``paid_till``."""
    governed_by = when(billing.in_grace_period(), "end_date").otherwise("paid_till")
    return (
        books.subscriptions.filter(
            billing.is_active_now(col("access_end"), books.calendar)
        )
        .select(
            "subscription_id",
            "paid_till",
            "end_date",
            "access_end",
            governed_by.alias("governed_by"),
        )
        .orderBy("paid_till", "subscription_id")
    )


def active_by_payment_class(books: Books) -> DataFrame:
    """Count active subscriptions and sum the monthly amounts of all their orders by payment class.

    A subscription is counted under every payment class it has had.
    """
    payment_classes = (PaymentClass.FREE, PaymentClass.PAID, PaymentClass.TRIAL)
    active_orders = books.clean.filter(
        (col("curr_status") == Status.ACTIVE)
        & col("trial_check").isin(*payment_classes)
    )
    return (
        union_all(
            [
                active_orders,
                constant_table(
                    books.spark, explode_labels("trial_check", payment_classes)
                ),
            ]
        )
        .groupBy("trial_check")
        .agg(
            count_distinct("subscription_id").alias("unique_subs"),
            sum_money("mrr_amount").alias("mrr_amount_sum"),
        )
    )


def snapshot_bases(books: Books) -> DataFrame:
    """Compute denominators from this year's snapshots, their running means, and the paid base's renewal share."""
    calendar = books.calendar
    segments = books.rules.segments
    is_free = col("plan_segment") == FREE_SEGMENT
    segment_counts = (
        active_snapshots(books)
        .groupBy("snapshot_date", "plan_segment")
        .agg(
            count("*").alias("subs"),
            count_distinct(when(is_free, col("user_id"))).alias("users"),
        )
    )
    segment_filters = {name: col("plan_segment") == name for name in segments}
    populations = {"paid": ~is_free, "free_users": is_free, **segment_filters}
    population_size = when(col("population") == "free_users", col("users")).otherwise(
        col("subs")
    )
    monthly_renewals = (
        books.clean.filter(billing.has_type(OrderType.RENEWAL))
        .filter(
            between_dates("subscribed_date", calendar.year_start, calendar.yesterday)
        )
        .groupBy(truncate_to_month("subscribed_date").alias("snapshot_date"))
        .agg(
            count_distinct("subscription_id").alias("renewing"),
            lit("paid").alias("population"),
        )
    )
    months = explode_dates(
        "snapshot_date", month_starts(calendar.year_start, calendar.today)
    )
    grid = constant_table(
        books.spark, explode_labels("population", populations), months
    )
    bases = (
        union_all(
            [
                tag_matches(segment_counts, "population", populations),
                monthly_renewals,
                grid,
            ]
        )
        .groupBy("population", "snapshot_date")
        .agg(
            sum_counts(population_size).alias("base"),
            sum_counts("renewing").alias("renewing"),
        )
    )
    paid_renewals = when(col("population") == "paid", col("renewing"))
    return bases.select(
        "population",
        "snapshot_date",
        "base",
        avg("base")
        .over(Window.partitionBy("population").orderBy("snapshot_date"))
        .alias("mean_base"),
        paid_renewals.alias("renewing"),
        rate(paid_renewals, col("base")).alias("renewal_share"),
    )


def reconciliation(books: SourceBooks) -> DataFrame:
    """Compare month-to-date headline metrics with and without the product, QA and segment filters."""
    books_by_side = {
        "kpi_value": books,
        "source_value": books.with_rules(books.rules.unfiltered()),
    }
    metrics = union_all(
        overall_figures(side_books.with_stored_facts()).withColumn("side", lit(name))
        for name, side_books in books_by_side.items()
    )
    metric_values = melt(
        metrics.filter(col("period") == "mtd"), ["side"], RECONCILED_METRICS, MONEY_TYPE
    )
    gap = (col("source_value") - col("kpi_value")).cast(MONEY_TYPE)
    return pivot_labels(
        metric_values, ["metric"], "side", list(books_by_side)
    ).withColumn("gap", gap)


def bucket_checks(books: Books) -> DataFrame:
    """Check that each set of buckets sums to its expected total."""
    is_new = billing.has_type(OrderType.NEW)
    is_paid = billing.has_class(PaymentClass.PAID)
    order_types = (OrderType.TRIAL, OrderType.NEW, OrderType.RENEWAL)
    order_checks = {
        "order_types": (
            count("*"),
            sum(count_if(billing.has_type(order_type)) for order_type in order_types),
        ),
        "one_new_per_subscription": (
            count_distinct(when(is_new, col("subscription_id"))),
            count_if(is_new),
        ),
        "segment_cash": (
            sum_money("total_amt", is_paid),
            sum(
                sum_money("total_amt", is_paid & (col("plan_segment") == name))
                for name in books.rules.segments
            ),
        ),
    }
    in_pool, churned, renewed = renewal_states(books.calendar)
    statuses = (Status.ACTIVE, Status.INACTIVE)
    subscription_checks = {
        "active_or_not": (
            count("*"),
            sum(count_if(col("curr_status") == status) for status in statuses),
        ),
        "renewal_states": (
            count_if(in_pool),
            count_if(churned)
            + count_if(renewed)
            + count_if(in_pool & ~churned & ~renewed),
        ),
    }
    results = _evaluate_checks(books.clean, order_checks).unionByName(
        _evaluate_checks(books.subscriptions, subscription_checks)
    )
    return results.withColumn("holds", col("whole") == col("parts"))


def _evaluate_checks(
    df: DataFrame, checks: dict[str, tuple[Column, Column]]
) -> DataFrame:
    """Evaluate all checks in a single aggregation over ``df`` and return one row per check."""
    results = (
        struct(
            lit(name).alias("check_name"),
            round_to_cents(total).alias("whole"),
            round_to_cents(bucket_sum).alias("parts"),
        )
        for name, (total, bucket_sum) in checks.items()
    )
    return df.agg(array(*results).alias("checks")).select(inline("checks"))
