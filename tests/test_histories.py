"""Tests for subscription history queries, using datasets small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest

from tallybook import Rules
from tallybook.audits.queries import duplicate_charges
from tallybook.ledger.queries import plan_history
from tallybook.ledger.subscription_log import failed_renewals
from tallybook.metrics.queries import (
    churn_causes,
    mrr_movements,
    net_revenue_retention,
    paid_churn,
    payer_survival,
    payment_recovery,
)
from tallybook.sources.extract import Extract
from tests.support import assert_same_rows, collect_by_key, order, utc, write_extract
from tests.worked_example import (
    LITE_MONTHLY,
    LITE_YEARLY,
    TABLES,
    UNLIMITED_MONTHLY,
    make_subscription,
)

UNKNOWN_PLAN = 99


def build_change_log(*changes: tuple[str, str, dict]) -> list[dict]:
    """Assign sequential change IDs, then reverse and duplicate the rows to simulate out-of-order redelivery."""
    rows = [
        {
            "change_id": change_id,
            "change_ts": utc(day),
            "change_type": change_type,
            "delivery_no": 1,
            **state,
        }
        for change_id, (day, change_type, state) in enumerate(changes)
    ]
    return rows[::-1] * 2


def test_orders_are_attributed_to_plan_in_effect_at_order_time(spark, tmp_path):
    def make_plan_change(day: str, plan_id: int, change_type: str = "update") -> tuple:
        return f"2026-{day}", change_type, make_subscription(1, plan_id, None)

    change_log = build_change_log(
        make_plan_change("01-01", LITE_MONTHLY),
        *(
            make_plan_change("01-15", UNLIMITED_MONTHLY),
            make_plan_change("01-15", LITE_MONTHLY),
        ),  # reverted at the same timestamp
        make_plan_change("02-01", UNKNOWN_PLAN),
        make_plan_change("03-01", UNKNOWN_PLAN, "delete"),
        make_plan_change("04-01", LITE_MONTHLY),
    )
    amounts = {
        "2025-12-31": "1",
        "2026-01-01": "2",
        "2026-01-20": "-4",
        "2026-02-01": "8",
        "2026-03-01": "16",
    }
    orders = [order(day, 1, day, amount) for day, amount in amounts.items()]
    data_dir = write_extract(
        tmp_path,
        **{**TABLES, "billing_orders": orders, "subscription_changes": change_log},
    )
    assert_same_rows(
        plan_history(spark, data_dir),
        [
            (
                1,
                utc("2026-01-01"),
                utc("2026-02-01"),
                LITE_MONTHLY,
                "Lite Monthly",
                2,
                2,
            ),
            (1, utc("2026-02-01"), utc("2026-03-01"), UNKNOWN_PLAN, None, 1, 8),
            (1, utc("2026-04-01"), None, LITE_MONTHLY, "Lite Monthly", 0, 0),
        ],
    )


def test_failed_renewals_handle_extended_overdue_and_overlapping_grace_periods(
    spark, tmp_path
):
    def make_update(change_day: int, paid_till_day: int, end_day: int | None) -> tuple:
        change_date, paid_till_date, end_date = (
            day and f"2026-03-{day:02d}" for day in (change_day, paid_till_day, end_day)
        )
        return (
            change_date,
            "update",
            make_subscription(5, LITE_YEARLY, paid_till_date, end_date),
        )

    change_log = build_change_log(
        *(
            make_update(1, 1, 3),
            make_update(2, 1, 6),
            make_update(3, 1, None),
            make_update(6, 10, None),
        ),  # extended, then paid on the deadline
        make_update(10, 10, 12),
        *(
            make_update(11, 8, 13),
            make_update(12, 9, None),
        ),  # paid_till is rolled back; only that newer failure is recovered
        make_update(
            14, 14, 20
        ),  # paid after the deadline, then immediately fails again
    )
    data_dir = write_extract(tmp_path, **TABLES, subscription_changes=change_log)
    failures_df = failed_renewals(
        Extract(spark, data_dir)["subscription_changes"], Rules()
    )
    days_df = failures_df.selectExpr("day(failed_on)", "day(deadline)", "day(paid_on)")
    assert_same_rows(days_df, [(1, 6, 6), (10, 13, 14), (11, 13, 12), (14, 20, None)])
    assert_same_rows(
        payment_recovery(spark, data_dir),
        [("Lite Yearly", date(2026, 3, 1), 4, 2, 1, 1, 0.5, 3, 3)],
    )


def test_duplicate_charges_match_on_second_amount_and_client(spark, tmp_path):
    orders = [
        *(
            order(order_id, 1, f"2026-05-01 10:00:00.{tenths}", "4.99")
            for order_id, tenths in {"b": 0, "Z": 5, "a": 9}.items()
        ),
        order("next second", 1, "2026-05-01 10:00:01", "4.99"),
        order("other amount", 1, "2026-05-01 10:00:00", "5"),
        order("platform only", 1, "2026-05-01 10:00:00", "4.99", client_platform="App"),
        order("browser only", 1, "2026-05-01 10:00:00", "4.99", client_browser="App"),
        order("failed", 1, "2026-05-01 10:00:00", "4.99", order_status="Failed"),
    ]
    duplicates_df = duplicate_charges(
        spark, write_extract(tmp_path, **{**TABLES, "billing_orders": orders})
    )
    assert_same_rows(
        duplicates_df,
        [
            (order_id, "Z", 1, 1, date(2026, 5, 1), 3, Decimal("4.99"))
            for order_id in "ab"
        ],
    )


def test_all_mrr_movement_types_for_single_subscription(spark, tmp_path):
    payments = [
        ("2025-10-05", "5", "2025-12-05"),
        ("2025-12-05", "9", "2026-01-05"),
        ("2026-01-05", "7", "2026-02-28"),
        ("2026-04-30", "6", "2026-06-01"),
    ]
    common_fields = {
        "subscription_id": 1,
        "order_status": "Completed",
        "subscription_name": "Lite",
        "duration": "Monthly",
    }
    rows = [
        {
            **common_fields,
            "subscribed_date": day,
            "total_amt": amount,
            "paid_till": paid_till,
        }
        for day, amount, paid_till in payments
    ]
    monthly_rows = (
        mrr_movements(spark, write_extract(tmp_path, saved_ledger=rows))
        .orderBy("month")
        .collect()
    )
    # Columns: month, opening MRR, new, expansion, contraction, reactivation, churn, closing MRR.
    assert [(row.month.month, *row[1:8]) for row in monthly_rows] == [
        (10, 0, 5, 0, 0, 0, 0, 5),
        (11, 5, 0, 0, 0, 0, 0, 5),
        (12, 5, 0, 4, 0, 0, 0, 9),
        (1, 9, 0, 0, -2, 0, 0, 7),
        (2, 7, 0, 0, 0, 0, -7, 0),
        (3, 0, 0, 0, 0, 0, 0, 0),
        (4, 0, 0, 0, 0, 6, 0, 6),
        (5, 6, 0, 0, 0, 0, 0, 6),
    ]
    assert all(
        row[8:] == tuple(amount != 0 for amount in row[2:7]) for row in monthly_rows
    )


def test_upgrade_increases_net_but_not_gross_retention(spark, tmp_path):
    payments = [
        *(
            (1, "2026-02-05", "5", "2026-03-05"),
            (1, "2026-03-05", "12", "2026-07-05"),
        ),  # upgrades
        *(
            (2, "2026-02-10", "5", "2026-03-10"),
            (2, "2026-05-10", "2.50", "2026-06-10"),
        ),  # reactivates at a lower price
        *(
            (3, "2026-04-01", "4", "2026-04-20"),
            (3, "2026-05-01", "8", "2026-06-01"),
        ),  # first has month-end MRR in May
    ]
    common_fields = {
        "order_status": "Completed",
        "subscription_name": "Lite",
        "duration": "Monthly",
    }
    columns = ("subscription_id", "subscribed_date", "total_amt", "paid_till")
    rows = [common_fields | dict(zip(columns, payment)) for payment in payments]
    february, may = date(2026, 2, 1), date(2026, 5, 1)
    assert_same_rows(
        net_revenue_retention(spark, write_extract(tmp_path, saved_ledger=rows)),
        [
            (february, 0, 2, 2, 10, 10, 1, 1),
            (february, 1, 2, 1, 10, 12, 1.2, 0.5),
            (february, 2, 2, 1, 10, 12, 1.2, 0.5),
            (february, 3, 2, 2, 10, Decimal("14.50"), 1.45, 0.75),
            (may, 0, 1, 1, 8, 8, 1, 1),
        ],
    )


@pytest.fixture
def six_payers(tmp_path) -> str:
    payers = [
        (
            "2026-04-01",
            make_subscription(1, LITE_MONTHLY, "2026-05-01", "2026-04-10"),
        ),  # cancels and churns on day 30
        (
            "2026-04-01",
            make_subscription(2, LITE_MONTHLY, "2026-05-01", "2026-05-08"),
        ),  # grace period ends on day 37
        (
            "2026-04-01",
            make_subscription(3, LITE_MONTHLY, "2026-06-01"),
        ),  # expires on day 61
        (
            "2026-04-01",
            make_subscription(4, LITE_MONTHLY, "2026-06-15", "2026-06-18"),
        ),  # still in the grace period
        (
            "2026-05-15",
            make_subscription(5, LITE_MONTHLY, "2026-07-15"),
        ),  # right-censored after 33 days
        ("2026-04-01", make_subscription(6, LITE_MONTHLY, None)),
    ]
    orders = [
        order(f"order {row['subscription_id']}", row["subscription_id"], day, "5")
        for day, row in payers
    ]
    return write_extract(
        tmp_path,
        **{
            **TABLES,
            "subscriptions": [row for _, row in payers],
            "billing_orders": orders,
        },
    )


def test_churn_causes_sum_to_churn_events(spark, six_payers):
    expected = [
        ("Lite Monthly", date(2026, 5, 1), 2, 1, 1, 0, 0.5),
        ("Lite Monthly", date(2026, 6, 1), 1, 0, 0, 1, 0),
    ]
    assert_same_rows(churn_causes(spark, six_payers), expected)
    assert (
        collect_by_key(paid_churn(spark, six_payers), "period")["lifetime"].churn_events
        == 3
    )


def test_censored_payer_leaves_risk_set_without_churning(spark, six_payers):
    survival_df = payer_survival(spark, six_payers).drop("plan_segment")
    assert_same_rows(
        survival_df, [(30, 5, 1, 4 / 5), (37, 3, 1, 8 / 15), (61, 2, 1, 4 / 15)]
    )
