"""Month-over-month MRR movements and revenue retention by cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    first,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tallybook.functions import billing
from tallybook.functions.dates import date_literal, month_from_index, month_index
from tallybook.functions.numbers import round_to_cents, rate, sum_counts, sum_money
from tallybook.ledger.books import Books
from tallybook.operators.reshape import explode_rows, alias_columns
from tallybook.periods import month_number
from tallybook.rules import FREE_SEGMENT

MOVEMENTS = ("new", "upgraded", "downgraded", "returned", "lost")


def mrr_movements(books: Books) -> DataFrame:
    """Return opening MRR, movements and closing MRR for each completed month, starting at the first with revenue.

    A subscription's month-end MRR is the monthly amount of its latest charge, or 0 if it has no access or is
    on the free plan. Movements are classified by amount, not plan name: 'new' is the first increase from 0,
    'returned' is any later one, 'lost' is a drop to 0, and all other changes are upgrades or downgrades.
    """
    window = Window.partitionBy("subscription_id").orderBy("month")
    mrr = col("value")
    prev_mrr = round_to_cents(lag("value").over(window))
    had_mrr = F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)) > 0
    movement = (
        when(mrr == 0, "lost")
        .when(prev_mrr == 0, when(had_mrr, "returned").otherwise("new"))
        .otherwise(when(mrr > prev_mrr, "upgraded").otherwise("downgraded"))
    )
    deltas = _monthly_mrr_values(books).select(
        "month", movement.alias("movement"), (mrr - prev_mrr).alias("change")
    )
    measures = {
        f"{name}_mrr": sum_money("change", col("movement") == name)
        for name in MOVEMENTS
    }
    measures |= {
        f"{name}_subs": count_if(col("movement") == name) for name in MOVEMENTS
    }
    totals = (
        total.alias(name)
        for name, total in {**measures, "net": sum_money("change")}.items()
    )
    monthly = deltas.filter("change != 0").groupBy("month").agg(*totals)

    # Only one row per month remains, so an unpartitioned window is safe. Explode each row to fill
    # the months without movements that follow it.
    month_window = Window.orderBy("month")
    gap_months = (
        lead("month", default=month_number(books.calendar.today)).over(month_window)
        - col("month")
        - 1
    )
    spans = monthly.withColumns(
        {
            "closing_mrr": round_to_cents(F.sum("net").over(month_window)),
            "quiet_months": gap_months,
        }
    )
    months = spans.withColumn("later", explode(sequence(lit(0), "quiet_months")))
    months = months.withColumns(
        {name: expr(f"if(later = 0, {name}, 0)") for name in (*measures, "net")}
    )
    return months.select(
        month_from_index(col("month") + col("later")).alias("month"),
        round_to_cents(col("closing_mrr") - col("net")).alias("opening_mrr"),
        *(f"{name}_mrr" for name in (*MOVEMENTS, "closing")),
        *(f"{name}_subs" for name in MOVEMENTS),
    )


def net_revenue_retention(books: Books) -> DataFrame:
    """Return each cohort's MRR as a share of its starting MRR, for every completed month since it started.

    MRR is defined as in ``mrr_movements``. A subscription's cohort is the first month it ended with positive MRR.
    ``net_retention`` includes upgrades and reactivations, so it can exceed 1. ``gross_retention`` caps each
    subscription at its starting MRR.

    Only MRR deltas are aggregated, per cohort and month, which avoids a row per subscription and unchanged month.
    """
    window = Window.partitionBy("subscription_id").orderBy("month")
    mrr = col("value")
    prev_mrr = col("before")
    initial_mrr = col("start.value")
    start = first(when(mrr > 0, struct("month", "value")), ignorenulls=True).over(
        window
    )
    history = _monthly_mrr_values(books).withColumns(
        {"start": start, "before": round_to_cents(lag("value").over(window))}
    )
    is_cohort_month = col("month") == col("start.month")
    deltas = {
        "cohort_size": count_if(is_cohort_month),
        "paying": count_if(mrr > 0) - count_if(prev_mrr > 0),
        "starting_mrr": sum_money(mrr, is_cohort_month),
        "mrr": sum_money(mrr - prev_mrr),
        "kept_mrr": sum_money(least(mrr, initial_mrr) - least(prev_mrr, initial_mrr)),
    }
    cohort = col("start.month").alias("cohort")
    monthly = (
        history.filter(isnotnull("start"))
        .groupBy(cohort, "month")
        .agg(*alias_columns(deltas))
    )

    last_month = month_number(books.calendar.today) - 1
    months_after = explode(
        sequence(col("month") - col("cohort"), last_month - col("cohort"))
    )
    starting_mrr, current_mrr, retained_mrr = map(
        sum_money, ("starting_mrr", "mrr", "kept_mrr")
    )
    totals = {
        "cohort_size": sum_counts("cohort_size"),
        "paying": sum_counts("paying"),
        "starting_mrr": starting_mrr,
        "mrr": current_mrr,
        "net_retention": rate(100 * current_mrr, 100 * starting_mrr),
        "gross_retention": rate(100 * retained_mrr, 100 * starting_mrr),
    }
    exploded = monthly.withColumn("months_after", months_after)
    return exploded.groupBy(
        month_from_index(col("cohort")).alias("cohort_month"), "months_after"
    ).agg(*alias_columns(totals))


def _monthly_mrr_values(books: Books) -> DataFrame:
    """Return each subscription's month-end MRR (``value``) for every ``month`` with an order or an access expiry.

    Orders are pre-aggregated by month, so each window partition holds at most one row per calendar month.
    """
    latest_order = struct(
        "subscribed_date", "subscribed_time", "order_identifier", "plan_segment"
    )
    charge = struct(
        "subscribed_date", "subscribed_time", "order_identifier", "mrr_amount"
    )
    max_columns = {
        "paid_till": col("paid_till"),
        "end_date": col("end_date"),
        "latest": latest_order,
        "charge": when(col("mrr_amount") > 0, charge),
    }
    monthly = (
        books.clean.filter(
            col("subscribed_date") < date_literal(books.calendar.month_start)
        )
        .groupBy("subscription_id", month_index("subscribed_date").alias("ordered"))
        .agg(*(F.max(column).alias(name) for name, column in max_columns.items()))
    )
    window = Window.partitionBy("subscription_id").orderBy("ordered")
    next_month = lead("ordered", default=month_number(books.calendar.today)).over(
        window
    )
    states = monthly.withColumns(
        {
            "next_month": next_month,
            **{name: F.max(name).over(window) for name in max_columns},
        }
    )
    order_month = col("ordered")
    expiry_month = month_index(billing.access_end())
    is_paying = (order_month < expiry_month) & (
        col("latest.plan_segment") != FREE_SEGMENT
    )
    mrr_events = [
        {
            "month": order_month,
            "value": round_to_cents(when(is_paying, col("charge.mrr_amount"))),
        },
        {
            "month": when(is_paying & (expiry_month < col("next_month")), expiry_month),
            "value": round_to_cents(lit(0)),
        },
    ]
    return states.select("subscription_id", explode_rows(mrr_events)).filter(
        isnotnull("month")
    )
