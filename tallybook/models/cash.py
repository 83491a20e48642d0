"""Daily cash forecast based on the billing schedule.

The forecast has two components. *Scheduled* cash is paid one billing cycle after the subscription's previous
payment, so the amount due on each future day is already known and only the renewal rate has to be estimated.
*Unscheduled* cash, such as first payments and a reseller's daily orders, is modelled as a level with weekly
seasonality. Renewal rate, level and seasonality are estimated from the full history with exponential decay.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    dayofweek,
    explode,
    expr,
    lag,
    lead,
    lit,
    sequence,
    try_divide,
    when,
)

from tallybook.functions import billing
from tallybook.functions.conditions import is_true
from tallybook.functions.dates import date_literal, explode_date_range
from tallybook.functions.numbers import sum_money
from tallybook.ledger.books import Books
from tallybook.operators.constants import constant_table
from tallybook.operators.reshape import explode_rows, union_all
from tallybook.periods import DAY
from tallybook.rules import PaymentClass

_BILLING_CYCLE_DAYS = (billing.MONTHLY_CYCLE_DAYS, billing.YEARLY_CYCLE_DAYS)


@dataclass(frozen=True)
class ForecastSettings:
    """Forecast parameters. Each half-life is the age, in days, at which an observation's weight is halved.

    Attributes:
        level_half_life: Half-life for the level of unscheduled cash, which drifts with growth and season.
        renewal_half_life: Half-life for the renewal rate, the fraction of cash due that is paid.
        rhythm_half_life: Half-life for weekly seasonality, which is stable.
        tolerance_days: How early or late a payment may be and still count as scheduled.
    """

    level_half_life: float = 7
    renewal_half_life: float = 90
    rhythm_half_life: float = 365
    tolerance_days: int = 3


def cash_forecast(
    books: Books,
    trained_through: date,
    days: int = 28,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Return forecast and actual cash for each of the ``days`` days after ``trained_through``."""
    if days > min(_BILLING_CYCLE_DAYS):
        raise ValueError(
            f"cash falling due is known only {min(_BILLING_CYCLE_DAYS)} days ahead"
        )
    daily = _daily_cash(
        _payment_totals(books, settings),
        trained_through + DAY,
        trained_through + days * DAY,
    )

    # An unpartitioned window is safe here: there is one row per calendar day, regardless of ledger size.
    global_window = Window.partitionBy()
    weekday_window = Window.partitionBy(dayofweek("day"))
    age_days = datediff(date_literal(trained_through), "day")

    def weighted_ratio(
        numerator: str, denominator: str, half_life: float, window=global_window
    ) -> Column:
        weight = when(age_days >= 0, F.pow(0.5, age_days / half_life))
        return try_divide(
            *(
                F.sum(weight * expr(amount)).over(window)
                for amount in (numerator, denominator)
            )
        )

    def forecast_renewals(cycle: int) -> Column:
        renewal_rate = weighted_ratio(
            f"renewed_{cycle}", f"due_{cycle}", settings.renewal_half_life
        )
        return coalesce(renewal_rate, lit(1.0)) * col(f"due_{cycle}")

    means = (
        weighted_ratio("unscheduled", "1", settings.rhythm_half_life, window)
        for window in (weekday_window, global_window)
    )
    daily = daily.withColumn("rhythm", coalesce(try_divide(*means), lit(1.0)))
    level = coalesce(
        weighted_ratio("unscheduled", "rhythm", settings.level_half_life), lit(0.0)
    )
    forecast = sum(map(forecast_renewals, _BILLING_CYCLE_DAYS)) + level * col("rhythm")
    return daily.select("day", "actual_cash", forecast.alias("forecast_cash")).filter(
        age_days < 0
    )


def _daily_cash(payments: DataFrame, forecast_start: date, end_date: date) -> DataFrame:
    """Return total, unscheduled and per-cycle due and renewed cash per day, from the first payment to ``end_date``."""
    paid_and_due = explode_rows(
        [
            {"day": col("subscribed_date"), "due": lit(False)},
            {
                "day": when(~col("premature"), date_add("subscribed_date", "cycle")),
                "due": lit(True),
            },
        ]
    )
    forecast_days = constant_table(
        payments.sparkSession, explode_date_range(forecast_start, end_date).alias("day")
    )
    is_due = col("due")
    cycle = col("cycle")
    is_scheduled = col("scheduled")
    sparse_daily = (
        union_all([payments.select("*", paid_and_due), forecast_days])
        .filter(col("day") <= date_literal(end_date))
        .groupBy("day")
        .agg(
            sum_money("cash", ~is_due).alias("actual_cash"),
            sum_money("cash", ~is_due & ~is_scheduled).alias("unscheduled"),
            *(
                sum_money("cash", is_due & (cycle == length)).alias(f"due_{length}")
                for length in _BILLING_CYCLE_DAYS
            ),
            *(
                sum_money("cash", ~is_due & is_scheduled & (cycle == length)).alias(
                    f"renewed_{length}"
                )
                for length in _BILLING_CYCLE_DAYS
            ),
        )
    )
    gap_days = coalesce(
        datediff(lead("day").over(Window.orderBy("day")), "day") - 1, lit(0)
    )
    dense_daily = sparse_daily.withColumn("quiet", gap_days).withColumn(
        "later", explode(sequence(lit(0), "quiet"))
    )
    amount_exprs = (
        f"if(later = 0, {name}, 0) AS {name}" for name in sparse_daily.columns[1:]
    )
    return dense_daily.selectExpr("date_add(day, later) AS day", *amount_exprs)


def _payment_totals(books: Books, settings: ForecastSettings) -> DataFrame:
    """Sum cash by day, billing cycle and timing relative to the end of the previous payment's cycle.

    A payment within the tolerance of that due date is ``scheduled``. An earlier one is ``premature`` and does
    not start a new cycle.
    """
    daily_payments = (
        books.clean.filter(billing.has_class(PaymentClass.PAID))
        .groupBy(
            "subscription_id", "subscribed_date", billing.cycle_days().alias("cycle")
        )
        .agg(F.sum("total_amt").alias("cash"))
    )
    subscription_window = Window.partitionBy("subscription_id").orderBy(
        "subscribed_date", "cycle"
    )
    days_late = datediff(
        "subscribed_date", lag("subscribed_date").over(subscription_window)
    ) - col("cycle")
    timing_flags = {
        "scheduled": is_true(F.abs(days_late) <= settings.tolerance_days),
        "premature": is_true(days_late < -settings.tolerance_days),
    }
    return (
        daily_payments.withColumns(timing_flags)
        .groupBy("subscribed_date", "cycle", *timing_flags)
        .agg(F.sum("cash").alias("cash"))
    )
