"""Compare period KPIs on edge-case report dates with a day-by-day reference implementation in plain Python."""

from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from tallybook import open_books
from tallybook.metrics.figures import overall_figures
from tallybook.periods import DAY, Period, month_number, month_starts
from tests.support import collect_by_key

REPORT_DATES = [
    "2026-01-01",
    "2026-03-01",
    "2026-03-09",
    "2026-03-31",
    "2025-11-03",
    "2024-03-01",
    "2018-05-05",
]


def access_end(row) -> date:
    if row.paid_till is None:
        return date.min
    return (
        row.end_date
        if row.end_date and row.paid_till <= row.end_date
        else row.paid_till
    )


def base(period: Period, rows: list, get_active_ids) -> int:
    days = [period.start]
    if period.averaged:
        earliest_date = min((row.subscribed_date for row in rows), default=date.max)
        days = month_starts(
            earliest_date if period.name == "lifetime" else period.start, period.end
        )
    return (
        round(Fraction(sum(len(get_active_ids(day)) for day in days), len(days)))
        if days
        else 0
    )


def reference_counts(clean_rows: list, period: Period) -> dict:
    def in_period(day: date) -> bool:
        return period.start <= day <= period.end

    paid_rows = [row for row in clean_rows if row.trial_check == "PAID"]
    free_rows = [row for row in clean_rows if row.trial_check == "FREE"]
    period_rows = [row for row in clean_rows if in_period(row.subscribed_date)]
    paid_subscription_ids = {row.subscription_id for row in paid_rows}
    payer_rows = [
        row for row in clean_rows if row.subscription_id in paid_subscription_ids
    ]

    def get_prior_day_paid_subscriptions(day: date) -> set:
        return {
            row.subscription_id
            for row in payer_rows
            if row.subscribed_date <= day - DAY < access_end(row)
        }

    def get_free_users(day: date) -> set:
        return {
            row.user_id
            for row in free_rows
            if row.paid_till and row.subscribed_date <= day < row.paid_till
        }

    revenue_by_duration = defaultdict(Decimal)
    for row in paid_rows:
        month = month_number(row.subscribed_date)
        is_accruing = (
            month_number(period.start) - 11 <= month <= month_number(period.end)
        )
        if is_accruing if row.duration == "Yearly" else in_period(row.subscribed_date):
            revenue_by_duration[row.duration] += row.total_amt

    free_base = base(period, free_rows, get_free_users)
    eligible_users = (
        {row.user_id for row in free_rows}
        if period.averaged
        else get_free_users(period.start)
    )
    return {
        "unique_users": len({row.user_id for row in period_rows}),
        "unique_subs": len({row.subscription_id for row in period_rows}),
        "renewing_subs": len(
            {
                row.subscription_id
                for row in period_rows
                if row.subscription_type == "Renewal"
            }
        ),
        "cash": sum(
            row.total_amt for row in paid_rows if in_period(row.subscribed_date)
        ),
        "mrr": (
            revenue_by_duration["Monthly"] + revenue_by_duration["Yearly"] / 12
        ).quantize(Decimal("0.01"), ROUND_HALF_UP),
        "churn_events": len(
            {
                row.subscription_id
                for row in payer_rows
                if row.paid_till and in_period(access_end(row))
            }
        ),
        "churn_base": base(period, payer_rows, get_prior_day_paid_subscriptions),
        "free_base": free_base,
        "free_converted": free_base
        and len(
            eligible_users
            & {row.user_id for row in paid_rows if in_period(row.subscribed_date)}
        ),
    }


@pytest.mark.parametrize("today", REPORT_DATES)
@pytest.mark.side_by_side
def test_period_kpis_match_reference(spark, awkward_extract, today):
    books = open_books(spark, awkward_extract, date.fromisoformat(today))
    clean_rows = books.clean.collect()
    kpis_by_period = collect_by_key(overall_figures(books), "period")
    for period in books.calendar.periods:
        expected = reference_counts(clean_rows, period)
        assert {
            name: kpis_by_period[period.name][name] for name in expected
        } == expected, period.name
