"""Order counts and revenue per period: the metrics that are additive across days.

The ledger is pre-aggregated to daily totals, whose size depends on the date range rather than order volume,
and then rolled up by period. Column pruning means that only the selected measures are computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallybook.functions import billing
from tallybook.functions.dates import month_index
from tallybook.functions.numbers import (
    MONEY_TYPE,
    round_to_cents,
    sum_counts,
    sum_money,
)
from tallybook.functions.reuse import memoized
from tallybook.ledger.books import Books
from tallybook.ledger.totals import CLASS_COUNTS, DAY_COLUMNS, TYPE_COUNTS
from tallybook.operators.periodic import Measures, in_period, aggregate_by_period
from tallybook.rules import PaymentClass

REVENUE_COLUMNS = ("cash", "mrr", "refunds", "net_cash")
CANCELLATION_COLUMNS = ("cancelled_orders", "total_refunded")


@memoized
def flow_measures() -> Measures:
    """Return order count and revenue measures over ``Books.totals``.

    MRR includes monthly payments in full, plus one twelfth of every yearly payment that still covers
    a month of the period. Refunds are attributed to the refund date, not the order date.
    """
    ordered_in_period = in_period("subscribed_date")
    cancelled_in_period = in_period("coalesce(refund_date, subscribed_date)")
    accrues_in_period = month_index("subscribed_date").between(
        col("first_month") - 11, col("last_month")
    )
    cash = sum_money("cash", ordered_in_period)
    refunds = sum_money("refunds", in_period("refund_date"))
    return {
        **{
            name: sum_counts(name, ordered_in_period)
            for name in ("total_transactions", *TYPE_COUNTS, *CLASS_COUNTS)
        },
        "cash": cash,
        "mrr": round_to_cents(
            cash
            - sum_money("yearly_cash", ordered_in_period)
            + sum_money("yearly_cash", accrues_in_period) / 12
        ),
        "refunds": refunds,
        "net_cash": (cash - refunds).cast(MONEY_TYPE),
        "cancelled_orders": sum_counts("cancelled_orders", cancelled_in_period),
        "total_refunded": sum_money("total_refunded", cancelled_in_period),
    }


def order_flows(books: Books) -> DataFrame:
    """Return all business-wide flow measures per period."""
    return aggregate_by_period(books.totals(), books.calendar, flow_measures())


def type_counts(books: Books) -> DataFrame:
    """Count clean orders by lifecycle type and by payment class."""
    return order_flows(books).select("period", *TYPE_COUNTS, *CLASS_COUNTS)


def cash_and_mrr(books: Books) -> DataFrame:
    """Return cash collected and monthly recurring revenue per period."""
    return order_flows(books).select("period", "cash", "mrr")


def net_revenue(books: Books) -> DataFrame:
    """Return cash minus refunds. By business definition, a refunded order is both excluded from cash and subtracted."""
    return order_flows(books).select("period", *REVENUE_COLUMNS)


def gross_revenue(books: Books) -> DataFrame:
    """Return revenue from payments of every status, minus refunds, so that a refunded order is deducted only once.

    Cash is broken down by status; the settled portion equals ``cash`` in the other reports.
    """
    is_paid = billing.has_class(PaymentClass.PAID)
    daily_totals = books.scoped.groupBy(*DAY_COLUMNS).agg(
        sum_money("total_amt", is_paid).alias("cash"),
        sum_money("total_amt", is_paid & billing.is_yearly()).alias("yearly_cash"),
        sum_money("total_amt", is_paid & billing.is_settled(books.rules)).alias(
            "settled"
        ),
        sum_money("total_amt", is_paid & billing.is_cancelled(books.rules)).alias(
            "cancelled"
        ),
        sum_money("refund_amount", col("refund_amount") > 0).alias("refunds"),
    )
    base_measures = flow_measures()
    settled, cancelled = (
        sum_money(name, in_period("subscribed_date"))
        for name in ("settled", "cancelled")
    )
    measures = {
        "gross_cash": base_measures["cash"],
        "gross_mrr": base_measures["mrr"],
        "settled_cash": settled,
        "reversed_cash": cancelled,
        "other_cash": round_to_cents(base_measures["cash"] - settled - cancelled),
        "refunds": base_measures["refunds"],
        "net_cash": base_measures["net_cash"],
    }
    return aggregate_by_period(daily_totals, books.calendar, measures)


def cancellations(books: Books) -> DataFrame:
    """Return the count of cancelled and refunded orders and the amount refunded, by refund date where available."""
    return order_flows(books).select("period", *CANCELLATION_COLUMNS)
