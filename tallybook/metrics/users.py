"""Approximate user metrics computed from bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
)

from tallybook.functions.dates import (
    between_dates,
    explode_date_range,
    truncate_to_month,
)
from tallybook.functions.numbers import sum_counts, sum_money
from tallybook.ledger.books import Books
from tallybook.metrics.revenue import payments
from tallybook.operators.constants import constant_table, explode_labels
from tallybook.operators.reshape import explode_rows
from tallybook.periods import DAY
from tallybook.rules import OVERALL_SEGMENT

# 2^13 registers: at most 8 KB per sketch, for a standard error of about 1.2%.
SKETCH_PRECISION = 13
# The relative rank error of an approximate percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def rolling_users(books: Books, days: int = 30) -> DataFrame:
    """Estimate distinct ordering users over a trailing ``days``-day window, per day, overall and per segment.

    Orders are scanned once and aggregated into a HyperLogLog sketch per day and segment. Only the
    sketches are replicated across the windows that contain them. The order count is exact.
    """
    start_date = books.calendar.history_start
    end_date = books.calendar.yesterday
    daily_sketches = (
        books.clean.filter(
            between_dates("subscribed_date", start_date - (days - 1) * DAY, end_date)
        )
        .groupBy("subscribed_date", "plan_segment")
        .agg(
            hll_sketch_agg("user_id", SKETCH_PRECISION).alias("users"),
            count("*").alias("orders"),
        )
    )
    window_sketches = (
        # Co-locate adjacent days so that partial aggregation merges their replicated sketches before the shuffle.
        daily_sketches.repartition(truncate_to_month("subscribed_date"))
        .withColumn(
            "day",
            explode(sequence("subscribed_date", date_add("subscribed_date", days - 1))),
        )
        .filter(between_dates("day", start_date, end_date))
        .select("day", _explode_segment_and_overall(), "users", "orders")
    )
    segments = explode_labels("segment", (OVERALL_SEGMENT, *books.rules.segments))
    date_spine = constant_table(
        books.spark, explode_date_range(start_date, end_date).alias("day"), segments
    )
    return (
        window_sketches.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("day", "segment")
        .agg(
            coalesce(hll_sketch_estimate(hll_union_agg("users")), lit(0)).alias(
                "unique_users"
            ),
            sum_counts("orders").alias("total_transactions"),
        )
    )


def user_value_quantiles(
    books: Books, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Return approximate percentiles of lifetime cash per paying user, overall and per segment."""
    user_totals = (
        payments(books)
        .filter(col("user_id").isNotNull())
        .select("user_id", "total_amt", _explode_segment_and_overall())
        .groupBy("segment", "user_id")
        .agg(sum_money("total_amt").alias("cash"))
    )
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = user_totals.groupBy("segment").agg(
        count("*").alias("users"),
        percentile_approx("cash", fractions, QUANTILE_ACCURACY).alias("cash"),
    )
    percentile_rows = (
        {
            "percentile": lit(percentile),
            "paying_users": col("users"),
            "lifetime_cash": col("cash")[index],
        }
        for index, percentile in enumerate(percentiles)
    )
    return summaries.select("segment", explode_rows(percentile_rows))


def _explode_segment_and_overall() -> Column:
    return explode(array(lit(OVERALL_SEGMENT), "plan_segment")).alias("segment")
