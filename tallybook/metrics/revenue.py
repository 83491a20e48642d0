"""Revenue recognition and restatement by calendar month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_distinct,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from tallybook.functions import billing
from tallybook.functions.dates import date_literal, truncate_to_month
from tallybook.functions.numbers import MONEY_TYPE, round_to_cents, sum_money
from tallybook.ledger.books import Books
from tallybook.ledger.totals import cash_movements
from tallybook.rules import PaymentClass


def payments(books: Books) -> DataFrame:
    """Return the clean PAID orders dated before the report date."""
    is_before_report_date = col("subscribed_date") <= date_literal(
        books.calendar.yesterday
    )
    return books.clean.filter(
        billing.has_class(PaymentClass.PAID) & is_before_report_date
    )


def mrr_recognition(books: Books) -> DataFrame:
    """Return cash received, recognized revenue and deferred revenue per segment and month.

    A yearly payment is recognized in twelve equal monthly amounts. Amounts are summed in twelfths and
    divided only at the end, to avoid rounding error.
    """
    is_yearly = billing.is_yearly()
    schedule = payments(books).select(
        "plan_segment",
        "subscription_id",
        "total_amt",
        truncate_to_month("subscribed_date").alias("paid_in"),
        (col("total_amt") * when(is_yearly, 1).otherwise(12))
        .cast(MONEY_TYPE)
        .alias("twelfths"),
        explode(sequence(lit(0), when(is_yearly, 11).otherwise(0))).alias(
            "months_later"
        ),
    )
    monthly = schedule.groupBy(
        "plan_segment", add_months("paid_in", "months_later").alias("month")
    ).agg(
        sum_money("total_amt", col("months_later") == 0).alias("cash"),
        sum_money("twelfths").alias("twelfths"),
        count_distinct("subscription_id").alias("paying_subs"),
    )
    deferred = F.sum(col("cash") * 12 - col("twelfths")).over(
        Window.partitionBy("plan_segment").orderBy("month")
    )
    return monthly.select(
        "plan_segment",
        "month",
        "cash",
        round_to_cents(col("twelfths") / 12).alias("recognized"),
        round_to_cents(deferred / 12).alias("deferred"),
        "paying_subs",
    )


def revenue_restatement(before: Books, after: Books) -> DataFrame:
    """Compare monthly cash and refunds between two ledger snapshots, including the change in net revenue."""

    def tag_cash_movements(books: Books, is_after: bool) -> DataFrame:
        return cash_movements(books.totals()).withColumn("is_after", lit(is_after))

    is_after = col("is_after")
    monthly = (
        tag_cash_movements(before, False)
        .unionByName(tag_cash_movements(after, True))
        .filter("cash != 0 OR refunds != 0")
        .groupBy(truncate_to_month("day").alias("month"))
        .agg(
            sum_money("cash", ~is_after).alias("cash_before"),
            sum_money("cash", is_after).alias("cash_after"),
            sum_money("refunds", ~is_after).alias("refunds_before"),
            sum_money("refunds", is_after).alias("refunds_after"),
        )
    )
    net_change = expr("(cash_after - refunds_after) - (cash_before - refunds_before)")
    return monthly.withColumn("net_change", net_change.cast(MONEY_TYPE))
