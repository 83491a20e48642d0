"""Tests for the excluded subscriptions that explain reconciliation gaps. All test orders are synthetic."""

from tallybook import Rules, open_books
from tallybook.audits.exclusions import (
    excluded_subscriptions,
    reconciliation_gap_details,
)
from tests.support import assert_same_rows, order, write_extract


def test_exclusion_reason_comes_from_first_matching_rule(spark, tmp_path):
    plans = {1: ("core", "Lite"), 2: ("core", "Business"), 3: ("fleet", "Business")}
    data_dir = write_extract(
        tmp_path,
        plans=[
            {
                "plan_id": plan_id,
                "product": product,
                "subscription_name": name,
                "duration": "Monthly",
            }
            for plan_id, (product, name) in plans.items()
        ],
        subscriptions=[
            {"subscription_id": sub_id, "plan_id": sub_id % 10}
            for sub_id in (1, 2, 3, 4, 11, 12, 13, 14)
        ],
        billing_orders=[
            order(str(sub_id), sub_id, "2026-06-02", "4.99", refund_reason="Test")
            for sub_id in range(11, 16)
        ],
    )
    expected = [
        (2, "untracked"),
        (3, "other_product"),
        (11, "qa"),
        (12, "qa"),
        (13, "other_product"),
    ]
    assert_same_rows(excluded_subscriptions(open_books(spark, data_dir)), expected)
    assert excluded_subscriptions(
        open_books(spark, data_dir, rules=Rules().unfiltered())
    ).isEmpty()
