"""Daily totals: the ledger's additive measures, pre-aggregated to a table whose size depends only on the calendar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr

from tallybook.functions import billing
from tallybook.functions.numbers import sum_money
from tallybook.functions.reuse import memoized
from tallybook.operators.reshape import alias_columns
from tallybook.rules import OrderType, PaymentClass, Rules

DAY_COLUMNS = ("subscribed_date", "refund_date")
PLAN_COLUMNS = ("subscription_name", "plan_segment")
TYPE_COUNTS = {
    "trials": OrderType.TRIAL,
    "new_subs": OrderType.NEW,
    "renewals": OrderType.RENEWAL,
}
CLASS_COUNTS = {
    "paid": PaymentClass.PAID,
    "free": PaymentClass.FREE,
    "trial_class": PaymentClass.TRIAL,
}


def daily_totals(
    scoped: DataFrame, rules: Rules, by: Sequence[str | Column] = ()
) -> DataFrame:
    """Aggregate order counts and amounts of scoped ledger rows by order date and refund date."""
    return scoped.groupBy(*by, *DAY_COLUMNS).agg(*_totals(rules))


def cash_movements(totals: DataFrame, *keys: str) -> DataFrame:
    """Unpivot ``daily_totals`` to one ``day`` column: orders and cash by order date, refunds by refund date."""
    movements = expr(
        "stack(2, subscribed_date, total_transactions, cash, NULL, refund_date, NULL, NULL, refunds)"
    )
    unpivoted = totals.select(
        *keys, movements.alias("day", "total_transactions", "cash", "refunds")
    )
    return unpivoted.filter(
        "day IS NOT NULL AND (total_transactions > 0 OR refunds > 0)"
    )


@memoized
def _totals(rules: Rules) -> list[Column]:
    is_settled = billing.is_settled(rules)
    is_cancelled = billing.is_cancelled(rules)
    is_paid = is_settled & billing.has_class(PaymentClass.PAID)
    return alias_columns(
        {
            "total_transactions": count_if(is_settled),
            **{
                name: count_if(is_settled & billing.has_type(label))
                for name, label in TYPE_COUNTS.items()
            },
            **{
                name: count_if(is_settled & billing.has_class(label))
                for name, label in CLASS_COUNTS.items()
            },
            "cash": sum_money("total_amt", is_paid),
            "yearly_cash": sum_money("total_amt", is_paid & billing.is_yearly()),
            "refunds": sum_money("refund_amount", col("refund_amount") > 0),
            "cancelled_orders": count_if(is_cancelled),
            "total_refunded": sum_money("refund_amount", is_cancelled),
        }
    )
