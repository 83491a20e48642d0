"""Tests against hand-calculated results, which also validate how the SQL definitions interpret the business rules."""

from datetime import date
from decimal import Decimal

import pytest

from tallybook import Rules, catalog, open_books
from tallybook.metrics.figures import overall_figures
from tallybook.periods import month_start
from tallybook.rosters import lists
from tests.support import assert_same_rows, collect_by_key

LAST_JULY = date(2025, 7, 1)
APRIL = date(2026, 4, 1)
MAY = date(2026, 5, 1)
JUNE = date(2026, 6, 1)


@pytest.fixture(scope="module")
def books(spark, worked_extract):
    return open_books(spark, worked_extract)


@pytest.fixture(scope="module")
def this_month(books):
    return collect_by_key(overall_figures(books), "period")["mtd"]


@pytest.fixture
def rows_of(spark, worked_extract):
    """Return a function that collects a query's rows matching a condition, with decimals converted to floats."""

    def run_query(name: str, condition: str = "true", **options) -> list[tuple]:
        rows = (
            catalog.queries()[name](spark, worked_extract, **options)
            .filter(condition)
            .collect()
        )
        return [
            tuple(
                float(value) if isinstance(value, Decimal) else value for value in row
            )
            for row in rows
        ]

    return run_query


@pytest.mark.parametrize(
    "expected",
    [
        {"unique_users": 6, "unique_subs": 7, "total_transactions": 8},
        {"trials": 5, "new_subs": 1, "renewals": 2},
        {
            "cash": Decimal("9.98"),
            "mrr": Decimal("23.98"),
            "refunds": Decimal("9.99"),
            "net_cash": Decimal("-0.01"),
        },
        {"cancelled_orders": 1, "total_refunded": Decimal("9.99")},
        {"active_now": 8, "active_at_month_start": 6},
        {"churn_events": 2, "churn_base": 5, "churn_rate": 0.4, "retention_rate": 0.6},
        {"active_at_start": 7, "churned": 2, "renewed": 1, "waiting": 4},
        {"trials_ended": 2, "trials_converted": 1, "trial_rate": 0.5, "open_trials": 2},
        {"free_base": 1, "free_converted": 1, "free_rate": 1.0},
    ],
    ids=lambda expected: next(iter(expected)),
)
def test_month_to_date_metrics(this_month, expected):
    assert {name: this_month[name] for name in expected} == expected


def test_drilldown_rosters_list_expected_subscriptions(books):
    ids_by_roster = {}
    for row in lists.build_drilldown_rosters(books).collect():
        ids_by_roster.setdefault(row.roster, set()).add(row.subscription_id)
    assert ids_by_roster == {
        "active_now": {1, 4, 5, 6, 7, 9, 10, 11},
        "active_at_month_start": {1, 2, 3, 4, 5, 10},
        "churned_mtd": {2, 3},
        "churned_trial": {8},
        "open_trials": {7, 15},
    }


def test_days_remaining_is_null_without_end_date(books):
    assert {
        row.subscription_id: row.days_remaining
        for row in lists.open_trials(books).collect()
    } == {7: 3, 15: None}


@pytest.mark.parametrize(
    ("rules", "metric", "expected"),
    [
        (Rules(max_trial_days_left=32), "open_trials", 3),
        (Rules(default_trial_days=2), "trials_ended", 3),
        (Rules(qa_marker=None), "active_now", 9),
        (Rules(paid_plans=("Lite", "Unlimited", "Business")), "cash", Decimal("29.97")),
        (Rules(product="other"), "total_transactions", 0),
        (Rules(settled_statuses=("Confirmed", "Refund")), "churn_base", 6),
        (Rules(time_zone="Asia/Tokyo"), "churn_events", 1),
    ],
)
@pytest.mark.side_by_side
def test_business_rules_are_configurable(
    spark, worked_extract, rules, metric, expected
):
    metrics_df = overall_figures(open_books(spark, worked_extract, rules=rules)).select(
        "period", metric
    )
    assert collect_by_key(metrics_df, "period")["mtd"][metric] == expected


def test_revenue_is_recognized_over_service_period(rows_of):
    expected = [
        *(("Lite Monthly", month, 9.98, 9.98, 0, 2) for month in (MAY, JUNE)),
        *(("Unlimited Monthly", month, 9.99, 9.99, 0, 1) for month in (APRIL, MAY)),
        *(
            ("Lite Yearly", month_start(LAST_JULY, n), 0 if n else 48, 4, 44 - 4 * n, 1)
            for n in range(12)
        ),
    ]
    assert_same_rows(rows_of("mrr_recognition"), expected)


def test_gross_revenue_includes_refunded_order(rows_of):
    expected = [
        ("mtd", 9.98, 23.98, 9.98, 0, 0, 9.99, -0.01),
        ("prev_full", 29.96, 33.96, 19.97, 9.99, 0, 0, 29.96),
    ]
    assert_same_rows(
        rows_of("gross_revenue", "period IN ('mtd', 'prev_full')"), expected
    )


def test_cohort_retention_one_month_after_report_date(rows_of):
    retention_by_cohort = {
        ("Lite Monthly", MAY, 2): [2, 1],
        ("Lite Monthly", JUNE, 1): [1],
        ("Lite Yearly", LAST_JULY, 1): [1] * 12,
        ("Unlimited Monthly", APRIL, 1): [1, 1, 0],
        ("Unlimited Monthly", MAY, 1): [1, 0],
        ("Unlimited Yearly", JUNE, 1): [1],
    }
    expected = [
        (segment, month, months_after, cohort_size, retained, retained / cohort_size)
        for (segment, month, cohort_size), counts in retention_by_cohort.items()
        for months_after, retained in enumerate(counts, 1)
    ]
    assert_same_rows(rows_of("cohort_retention", today=date(2026, 7, 18)), expected)


def test_june_snapshot_bases_and_six_month_averages(rows_of):
    expected = [
        ("paid", JUNE, 5, 11 / 6, 2, 0.4),
        ("free_users", JUNE, 1, 1 / 6, None, None),
        ("Free Monthly", JUNE, 1, 1 / 6, None, None),
        ("Lite Monthly", JUNE, 2, 2 / 6, None, None),
        ("Lite Yearly", JUNE, 1, 1, None, None),
        ("Unlimited Monthly", JUNE, 2, 3 / 6, None, None),
        ("Unlimited Yearly", JUNE, 0, 0, None, None),
    ]
    assert_same_rows(rows_of("snapshot_bases", "month(snapshot_date) = 6"), expected)


def test_reconciliation_gaps_come_from_qa_account_and_untracked_plan(rows_of):
    expected = [
        ("active_now", 8, 10, 2),
        ("churn_base", 5, 6, 1),
        ("active_at_start", 7, 9, 2),
        ("cash", 9.98, 29.97, 19.99),
        ("mrr", 23.98, 43.97, 19.99),
    ]
    assert_same_rows(rows_of("reconciliation", "gap != 0"), expected)
