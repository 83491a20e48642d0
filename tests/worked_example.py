"""Fifteen synthetic subscriptions whose metrics as of 2026-06-18 can be calculated by hand."""

from decimal import Decimal

from tests.support import order, utc

FREE, LITE_MONTHLY, LITE_YEARLY, UNLIMITED_MONTHLY, UNLIMITED_YEARLY, BUSINESS = range(
    6
)

PLANS = [
    {
        "plan_id": plan_id,
        "product": "core",
        "subscription_name": name,
        "duration": duration,
    }
    for plan_id, name, duration in [
        (FREE, "Free", "Monthly"),
        (LITE_MONTHLY, "Lite", "Monthly"),
        (LITE_YEARLY, "Lite", "Yearly"),
        (UNLIMITED_MONTHLY, "Unlimited", "Monthly"),
        (UNLIMITED_YEARLY, "Unlimited", "Yearly"),
        (BUSINESS, "Business", "Monthly"),
    ]
]


def make_subscription(
    subscription_id: int,
    plan_id: int,
    paid_till: str | None,
    end_date: str | None = None,
    user: int | None = None,
):
    return {
        "subscription_id": subscription_id,
        "user_id": user or subscription_id,
        "plan_id": plan_id,
        "created_ts": utc("2025-01-01"),
        "paid_till_ts": utc(paid_till),
        "end_ts": utc(end_date),
    }


SUBSCRIPTIONS = [
    make_subscription(
        1, LITE_MONTHLY, "2026-07-08"
    ),  # trial, first payment and renewal
    make_subscription(
        2, LITE_MONTHLY, "2026-06-17"
    ),  # churned the day before the report date
    make_subscription(
        3, UNLIMITED_MONTHLY, "2026-05-30", "2026-06-03"
    ),  # grace period moves its churn into June
    make_subscription(
        4, UNLIMITED_MONTHLY, "2026-06-25", "2026-06-05"
    ),  # cancelled, but still within its paid period
    make_subscription(5, LITE_YEARLY, "2026-07-10"),  # in its last month of accrual
    make_subscription(6, UNLIMITED_YEARLY, "2027-06-18"),  # ordered on the report date
    make_subscription(7, LITE_MONTHLY, "2026-06-21"),  # open trial
    make_subscription(8, LITE_MONTHLY, "2026-06-09"),  # expired trial
    make_subscription(
        9, LITE_MONTHLY, "2026-07-20"
    ),  # trial that exceeds max_trial_days_left
    make_subscription(10, FREE, "2026-07-05"),
    make_subscription(
        11, LITE_MONTHLY, "2026-07-10", user=10
    ),  # counts as both a trial and a free-to-paid conversion
    make_subscription(12, UNLIMITED_MONTHLY, "2026-06-20"),  # refunded
    make_subscription(13, LITE_MONTHLY, "2026-07-01"),  # QA account
    make_subscription(14, BUSINESS, "2026-07-04"),  # untracked plan
    make_subscription(15, LITE_MONTHLY, None),  # open trial with no end date
]

REFUNDED_IN_JUNE = {
    "order_status": "Refund",
    "refund_amount": Decimal("9.99"),
    "refund_ts": utc("2026-06-02"),
}

ORDERS = [
    order("1a", 1, "2026-05-01", "0", price="4.99"),
    order("1b", 1, "2026-05-08", "4.99"),
    order("1c", 1, "2026-06-08", "4.99"),
    order("2a", 2, "2026-05-17", "4.99"),
    order("3a", 3, "2026-04-30", "9.99"),
    order("4a", 4, "2026-05-25", "9.99"),
    order("5a", 5, "2025-07-10", "48.00"),
    order("6a", 6, "2026-06-18", "120.00"),
    order("7a", 7, "2026-06-14", "0", price="4.99"),
    order("8a", 8, "2026-06-02", "0", price="4.99"),
    order("9a", 9, "2026-06-10", "0", price="4.99"),
    order("10a", 10, "2026-05-05", "0"),
    order("10b", 10, "2026-06-05", "0"),
    order("11a", 11, "2026-06-03", "0", price="4.99"),
    order("11b", 11, "2026-06-10", "4.99"),
    order("12a", 12, "2026-05-20", "9.99", **REFUNDED_IN_JUNE),
    order("13a", 13, "2026-05-01", "4.99"),
    order(
        "13b",
        13,
        "2026-06-01",
        "4.99",
        order_status="Cancelled",
        refund_reason="QA Test",
    ),
    order("14a", 14, "2026-06-04", "19.99"),
    order("15a", 15, "2026-06-15", "0", price="4.99"),
]

TABLES = {"plans": PLANS, "subscriptions": SUBSCRIPTIONS, "billing_orders": ORDERS}
