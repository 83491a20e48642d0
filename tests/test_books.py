"""Tests that books loaded from a ledger produce the same results as books built from the source tables."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from tallybook import Calendar, LedgerBooks, Rules, open_books
from tallybook.ledger import queries
from tallybook.metrics import activity, figures, free_plan, trials
from tallybook.models.projection import subscriber_projection
from tallybook.operators import joins
from tallybook.rosters import lists
from tallybook.sources.saved_ledger import conform_ledger
from tests.support import assert_same_rows, collect_by_key


def facts(books):
    return books.subscriptions.selectExpr("* EXCEPT (orders_in)", "string(orders_in)")


@pytest.fixture(scope="module")
def lapsing_books(spark):
    """Books with one subscription that pays in January, lapses, and reactivates in April on another plan."""
    columns = "subscription_id, order_status, trial_check, duration, subscription_name, subscribed_date, paid_till"
    common_values = ("1", "Completed", "PAID", "Monthly")
    rows = [
        (*common_values, "Lite", "2026-01-10", "2026-02-10"),
        (*common_values, "Unlimited", "2026-04-10", "2026-05-10"),
    ]
    return LedgerBooks(
        conform_ledger(spark.createDataFrame(rows, columns.split(", "))),
        Calendar(date(2026, 6, 18)),
    )


def test_later_order_does_not_fill_earlier_access_gap(lapsing_books):
    assert_same_rows(
        activity.active_at_month_ends(lapsing_books).select(
            "check_date", "plan_segment"
        ),
        [(date(2026, 1, 31), "Lite Monthly"), (date(2026, 4, 30), "Unlimited Monthly")],
    )


def test_past_months_are_attributed_to_latest_segment(lapsing_books):
    active_counts = [0, 1, 0, 0, 1, 0]
    expected = [
        (date(2026, month, 1), 0, 0, 0, 0, count, 0, count)
        for month, count in enumerate(active_counts, 1)
    ]
    assert_same_rows(activity.active_by_plan(lapsing_books), expected)


def test_projection_uses_observed_transition_rates(lapsing_books):
    """Both plans lapsed after one month. One of the two inactive months transitioned to Unlimited."""
    projection_df = subscriber_projection(lapsing_books, months_ahead=3).filter(
        "expected_subs > 0"
    )
    inactive_shares = [1, 0.5, 0.75, 0.625]
    inactive_rows = [
        (horizon, "Inactive", share) for horizon, share in enumerate(inactive_shares)
    ]
    assert_same_rows(
        projection_df,
        [
            *inactive_rows,
            *(
                (horizon, "Unlimited Monthly", 1 - share)
                for horizon, _, share in inactive_rows[1:]
            ),
        ],
    )


def test_churn_base_is_computed_per_segment(lapsing_books):
    last_month = collect_by_key(
        figures.segment_figures(lapsing_books).filter("period = 'prev_full'"),
        "plan_segment",
    )
    assert (
        last_month["Lite Monthly"].churn_base,
        last_month["Unlimited Monthly"].churn_base,
    ) == (0, 1)


@pytest.fixture(scope="module")
def repeated_trials(spark):
    columns = "subscription_id, subscription_type, subscription_name, subscribed_date, paid_till"
    rows = [
        # An expired trial followed by an active one, with or without an end date.
        *[
            (1, "Trial", "Lite", "2026-02-01", "2026-02-08"),
            (1, "Trial", "Unlimited", "2026-06-14", "2026-06-21"),
        ],
        *[
            (2, "Trial", "Lite", "2026-01-05", "2026-01-12"),
            (2, "Trial", "Lite", "2026-06-15", None),
        ],
        # The earlier trial is still active, and a trial starting on the report date is not counted yet.
        *[
            (3, "Trial", "Lite", "2026-05-30", "2026-06-30"),
            (3, "Trial", "Lite", "2026-06-02", "2026-06-09"),
        ],
        (3, "Trial", "Unlimited", "2026-06-18", "2026-12-31"),
        # One trial has too many days remaining to be valid.
        *[
            (4, "Trial", "Lite", "2026-06-01", "2026-07-20"),
            (4, "Trial", "Lite", "2026-06-16", "2026-06-23"),
        ],
        # Access at the start of the month comes from a complimentary month, not from the trial.
        *[
            (5, "Trial", "Lite", "2026-04-01", "2026-04-08"),
            (5, "Renewal", "Lite", "2026-05-20", "2026-06-20"),
        ],
    ]
    common_columns = {
        "order_status": lit("Completed"),
        "duration": lit("Monthly"),
        "trial_check": lit("TRIAL"),
    }
    ledger_df = conform_ledger(
        spark.createDataFrame(rows, columns.split(", ")).withColumns(common_columns)
    )
    return LedgerBooks(ledger_df, Calendar(date(2026, 6, 18)))


def test_open_trials_are_evaluated_per_row(repeated_trials):
    assert_same_rows(
        trials.open_trials(repeated_trials), [(3, date(2026, 1, 5), date(2026, 6, 15))]
    )
    assert_same_rows(
        lists.open_trials(repeated_trials).select(
            "subscription_id", "trial_start", "days_remaining", "plan_segment"
        ),
        [
            (1, date(2026, 6, 14), 3, "Unlimited Monthly"),
            (2, date(2026, 6, 15), None, "Lite Monthly"),
            (3, date(2026, 6, 2), 0, "Lite Monthly"),
        ],
    )


def test_trials_roster_matches_trial_count(repeated_trials):
    assert (
        collect_by_key(activity.active_by_plan(repeated_trials), "month_start")[
            date(2026, 6, 1)
        ].trials
        == 1
    )
    assert_same_rows(
        lists.active_by_bucket(repeated_trials).select("subscription_id", "bucket"),
        [(3, "Trials")],
    )


def test_conversion_counts_user_with_undated_free_order(spark):
    columns = (
        "subscription_id, user_id, subscription_name, trial_check, subscribed_date"
    )
    rows = [
        (1, 1, "Free", "FREE", "2025-01-01"),
        (2, 2, "Free", "FREE", "n/a"),
        (3, 2, "Lite", "PAID", "2026-02-02"),
    ]
    common_columns = {
        "order_status": lit("Completed"),
        "duration": lit("Monthly"),
        "paid_till": lit("2027-01-01"),
    }
    ledger_df = conform_ledger(
        spark.createDataFrame(rows, columns.split(", ")).withColumns(common_columns)
    )
    conversion_df = free_plan.free_conversion(
        LedgerBooks(ledger_df, Calendar(date(2026, 6, 18)))
    )
    assert collect_by_key(conversion_df, "period")["ytd"] == ("ytd", 1, 1, 1.0)


def test_source_tables_reject_stored_status_mode(spark, worked_extract):
    with pytest.raises(ValueError, match="no stored status"):
        open_books(spark, worked_extract, rules=Rules(use_access_dates=False))
