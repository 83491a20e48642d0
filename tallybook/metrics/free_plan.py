"""Free-to-paid conversion. Measured per user, since upgrading usually creates a new subscription."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    bool_or,
    col,
    count_if,
    date_add,
    date_sub,
    explode,
    expr,
    isnotnull,
    when,
)

from tallybook.functions.dates import date_literal, month_index
from tallybook.functions.numbers import rate, sum_counts, whole_mean
from tallybook.functions.reuse import memoized
from tallybook.ledger.books import Books
from tallybook.operators.periodic import (
    Measures,
    count_snapshot_days,
    mask_includes_period,
    aggregate_by_period,
    period_mask,
)
from tallybook.periods import Calendar, month_number
from tallybook.rules import Rules

FREE_COLUMNS = ("free_base", "free_converted", "free_rate")

_MONTHS_PER_BLOCK = 62


def free_conversion(books: Books) -> DataFrame:
    """Return the number of free-plan users at the start of each period and the share who paid during it.

    For long periods, the base is the average over their month starts, and any user who was ever on
    the free plan can count as converted.
    """
    return aggregate_by_period(
        _build_user_histories(books), books.calendar, _free_conversion_measures()
    )


def _build_user_histories(books: Books) -> DataFrame:
    """Build per-user bitmasks of the month and period starts spent on the free plan, and the periods with a payment.

    A user's free spells can overlap or have gaps, so their months are ORed into a bitmask indexed
    backwards from the latest month. This needs only one fixed-width aggregation. History that does
    not fit in one mask continues in additional rows, numbered by ``block``.
    """
    spells = books.subscriptions_by("user_id", "paid_till").withColumns(
        _free_spell_columns(books.calendar, books.rules)
    )
    blocks = expr(
        f"sequence(0, greatest(0, int(months_since_start / {_MONTHS_PER_BLOCK})))"
    )
    since_start_mask = _latest_months_mask("months_since_start")
    since_end_mask = _latest_months_mask("months_since_end")
    return (
        spells.withColumn("block", explode(blocks))
        .groupBy("user_id", "block")
        .agg(
            bool_or("ever_free").alias("ever_free"),
            F.min("first_free_date").alias("first_free_date"),
            bit_or(since_start_mask.bitwiseAND(bitwise_not(since_end_mask))).alias(
                "free_months"
            ),
            bit_or("free_at_start").alias("free_at_start"),
            bit_or("paid_in").alias("paid_in"),
        )
    )


@memoized
def _free_spell_columns(calendar: Calendar, rules: Rules) -> dict[str, Column]:
    """Return columns over subscription facts that describe the free-plan interval. ``end_date`` is ignored."""
    if rules.use_access_dates:
        first_day, last_day = col("first_free_date"), date_sub("paid_till", 1)
    else:
        first_day, last_day = date_add("first_free_date", 1), date_literal(date.max)
    latest_month = month_number(calendar.yesterday)
    period_starts = (date_literal(period.start) for period in calendar.periods)
    return {
        "free_at_start": period_mask(
            start.between(first_day, last_day) for start in period_starts
        ),
        "months_since_start": when(
            first_day <= last_day, latest_month - month_index(date_sub(first_day, 1))
        ),
        "months_since_end": latest_month - month_index(last_day),
    }


@memoized
def _free_conversion_measures() -> Measures:
    has_user_id = isnotnull("user_id")
    is_averaged = col("averaged")
    is_first_user_row = has_user_id & (col("block") == 0)
    free_at_start = is_first_user_row & mask_includes_period("free_at_start")
    free_months = bit_count(
        col("free_months").bitwiseAND(
            _latest_months_mask("last_month - first_month + 1")
        )
    )
    free_snapshot_count = when(is_averaged, free_months).otherwise(
        free_at_start.cast("int")
    )
    is_eligible = when(is_averaged, is_first_user_row & col("ever_free")).otherwise(
        free_at_start
    )

    base = whole_mean(
        sum_counts(free_snapshot_count, has_user_id),
        count_snapshot_days(col("first_free_date")),
    )
    converted = when(
        base > 0, count_if(is_eligible & mask_includes_period("paid_in"))
    ).otherwise(0)
    return {
        "free_base": base,
        "free_converted": converted,
        "free_rate": rate(converted, base),
    }


def _latest_months_mask(count_expr: str) -> Column:
    """Return a bitmask of the latest ``count_expr`` months (a SQL expression) within the row's block, or 0 if null."""
    months_in_block = f"least(greatest({count_expr} - block * {_MONTHS_PER_BLOCK}, 0), {_MONTHS_PER_BLOCK})"
    return expr(f"shiftleft(1L, {months_in_block}) - 1")
