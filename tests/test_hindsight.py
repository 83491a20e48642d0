"""Tests for point-in-time tables and KPIs. All test data is synthetic."""

from datetime import date, datetime

import pytest

from tallybook import open_books
from tallybook.ledger.as_known import books_as_of, subscriptions_as_of
from tallybook.metrics import churn, flows, hindsight, trials
from tallybook.sources.extract import Extract
from tests.support import assert_same_rows, collect_by_key, write_extract

REPORT_DATES = [date(2026, 3, 1), date(2026, 5, 18), date(2026, 6, 12)]


def read_subscription_history(spark, data_dir: str) -> tuple:
    return (
        Extract(spark, data_dir)["subscription_changes"],
        Extract(spark, data_dir)["subscription_renewals"],
    )


@pytest.fixture(scope="module")
def all_views(spark, awkward_extract) -> dict:
    kpis_df = hindsight.kpis_as_known(
        open_books(spark, awkward_extract),
        *read_subscription_history(spark, awkward_extract),
        REPORT_DATES
    )
    return {(row.report_date, row.basis): row for row in kpis_df.collect()}


def test_as_of_state_combines_latest_change_with_strictly_later_renewals(
    spark, tmp_path
):
    def january_ts(day: int) -> datetime:
        return datetime(2026, 1, day)

    changes = [
        (1, "insert", 10),
        (5, "update", 13),
        (5, "update", 12),
        (7, "delete", 12),
        (8, "insert", 11),
    ]
    renewals = [(1, 31), (2, 21), (3, 20), (3, None), (4, 25), (5, 30), (6, 9), (7, 29)]
    data_dir = write_extract(
        tmp_path,
        subscription_changes=[
            {
                "change_id": change_id,
                "subscription_id": 1,
                "change_ts": january_ts(day),
                "change_type": change_type,
                "paid_till_ts": january_ts(paid_till),
            }
            for change_id, (day, change_type, paid_till) in enumerate(changes)
        ],
        subscription_renewals=[
            {
                "subscription_id": sub_id,
                "renewed_ts": january_ts(day),
                "paid_till_ts": paid_till and january_ts(paid_till),
            }
            for day, paid_till in renewals
            for sub_id in (1, 1, 2)
        ],
    )
    states_df = subscriptions_as_of(
        *read_subscription_history(spark, data_dir),
        [january_ts(day) for day in range(1, 10)]
    )
    actual_df = states_df.selectExpr(
        "explode(sequence(since + 1, until + 1)) AS cutoff", "day(paid_till_ts)"
    )
    assert_same_rows(
        actual_df, {2: 10, 3: 21, 4: 21, 5: 25, 6: 12, 7: 9, 9: 11}.items()
    )


@pytest.mark.parametrize("basis", hindsight.BASES)
@pytest.mark.parametrize("report_date", REPORT_DATES, ids=str)
@pytest.mark.side_by_side
def test_kpi_snapshot_matches_report_for_same_date(
    spark, awkward_extract, all_views, report_date, basis
):
    books = open_books(spark, awkward_extract, report_date)
    if basis == hindsight.AS_KNOWN:
        cutoff = datetime.combine(report_date, hindsight.REFRESH_TIME)
        books = books_as_of(
            books, *read_subscription_history(spark, awkward_extract), cutoff
        )
    books, snapshot, mtd_metrics = (
        books.with_stored_facts(),
        all_views[report_date, basis],
        {},
    )
    for report in (churn.paid_churn, trials.trial_conversion, flows.net_revenue):
        mtd_metrics |= collect_by_key(report(books), "period")["mtd"].asDict()
    assert snapshot[3:] == tuple(mtd_metrics[name] for name in snapshot.__fields__[3:])


def test_partition_count_scales_with_snapshot_count(
    spark, awkward_extract, all_views, monkeypatch
):
    books = open_books(spark, awkward_extract)
    monkeypatch.setattr(
        hindsight, "_FACTS_PER_TASK", books.source_subscriptions.count() / 4
    )
    kpis_df = hindsight.kpis_as_known(
        books, *read_subscription_history(spark, awkward_extract), REPORT_DATES
    )
    assert (
        ", 24), REPARTITION_BY_NUM"
        in kpis_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(kpis_df, all_views.values())
