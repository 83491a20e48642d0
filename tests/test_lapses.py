"""Tests for emitting and retracting trial lapse events. All test orders are synthetic."""

from datetime import date

import pytest

from tallybook import open_books
from tallybook.periods import DAY
from tallybook.streaming.lapses import ANNOUNCED, RETRACTED, TrialLapseStream
from tests.support import (
    assert_same_rows,
    order,
    utc,
    write_extract,
    write_table,
)


def trial(subscription_id: int, day: str) -> dict:
    return order(
        f"trial-{subscription_id}-{day}", subscription_id, day, "0", price="4.99"
    )


def test_lapse_is_emitted_without_new_order_and_retracted_by_late_data(spark, tmp_path):
    paid_till = {
        1: "2026-05-08",
        2: "2026-05-08",
        3: None,
        4: "2026-05-08",
        5: "2026-06-18",
        6: "2026-05-20",
    }
    data_dir = write_extract(
        tmp_path / "extract",
        plans=[
            {
                "plan_id": 1,
                "product": "core",
                "subscription_name": "Lite",
                "duration": "Monthly",
            }
        ],
        subscriptions=[
            {"subscription_id": sub_id, "plan_id": 1, "paid_till_ts": utc(day)}
            for sub_id, day in paid_till.items()
        ],
    )
    job = TrialLapseStream(open_books(spark, data_dir), str(tmp_path / "output"))
    batches = [
        [
            *(trial(sub_id, "2026-05-01") for sub_id in paid_till),
            order("other", 9, "2026-05-20", "4.99"),
        ],
        [
            order("late payment", 1, "2026-05-08", "4.99"),
            order("earlier first order", 2, "2026-04-01", "0"),
            trial(3, "2026-04-20"),
            order(
                "mark",
                4,
                "2026-05-02",
                "4.99",
                order_status="Failed",
                refund_reason="QA test",
            ),
            order("misdated", 9, "2099-01-01", "4.99"),
        ],
    ]
    for batch_id, orders in enumerate(batches):
        write_table(
            tmp_path / "landing" / f"{batch_id}.parquet", "billing_orders", orders
        )
        job.start(str(tmp_path / "landing")).awaitTermination()
    for day in (date(2026, 6, 19), date(2026, 6, 19), date(2026, 1, 1)):
        job.advance(day)

    may_8 = date(2026, 5, 8)
    assert job.report_date() == date(2026, 6, 19)
    assert_same_rows(
        job.log.read().select("report_date", "action", "subscription_id", "trial_end"),
        [
            *((date(2026, 5, 20), ANNOUNCED, sub_id, may_8) for sub_id in (1, 2, 3, 4)),
            *((date(2026, 6, 18), RETRACTED, sub_id, may_8) for sub_id in (1, 2, 3, 4)),
            (date(2026, 6, 18), ANNOUNCED, 3, date(2026, 4, 27)),
            (date(2026, 6, 18), ANNOUNCED, 6, date(2026, 5, 20)),
            (date(2026, 6, 19), ANNOUNCED, 5, date(2026, 6, 18)),
        ],
    )
    assert_same_rows(job.result().select("subscription_id"), [(3,), (5,), (6,)])


def test_log_compaction_preserves_entries_and_report_date(spark, tmp_path):
    trial_end_dates = {day: date(2026, 5, day) for day in range(2, 7)}
    data_dir = write_extract(
        tmp_path / "extract",
        plans=[
            {
                "plan_id": 1,
                "product": "core",
                "subscription_name": "Lite",
                "duration": "Monthly",
            }
        ],
        subscriptions=[
            {"subscription_id": sub_id, "plan_id": 1, "paid_till_ts": utc(str(day))}
            for sub_id, day in trial_end_dates.items()
        ],
    )
    orders = [trial(sub_id, "2026-05-01") for sub_id in trial_end_dates]
    first_job, second_job, restarted_job = (
        TrialLapseStream(open_books(spark, data_dir), f"{tmp_path}/output", 2)
        for _ in range(3)
    )
    for batch_id, job in enumerate((first_job, second_job)):
        write_table(
            tmp_path / "landing" / f"{batch_id}.parquet",
            "billing_orders",
            orders[batch_id::2],
        )
        job.start(str(tmp_path / "landing")).awaitTermination()
    for day in trial_end_dates.values():
        second_job.advance(day + DAY)
        assert len(second_job.log.current()) <= 2
    assert len(second_job.log.tags()) <= 4
    assert restarted_job.report_date() == date(2026, 5, 7)
    entries = (
        restarted_job.log.read()
        .orderBy("step")
        .select("report_date", "action", "subscription_id")
        .collect()
    )
    assert entries == [
        (day + DAY, ANNOUNCED, sub_id) for sub_id, day in trial_end_dates.items()
    ]
