import json
from datetime import date
from decimal import Decimal

import pytest

from tallybook import Rules, open_saved_books
from tallybook.reports.signals import AlertThresholds, load_alert_thresholds
from tallybook.sources.extract import Extract
from tallybook.sources.saved_ledger import (
    CONFORMED_SCHEMA,
    conform_ledger,
    read_saved_ledger,
)
from tests.support import write_table


def test_error_lists_all_missing_source_tables(spark, tmp_path):
    write_table(tmp_path / "plans.parquet", "plans", [])
    with pytest.raises(
        FileNotFoundError, match=": subscriptions, billing_orders, .*contacts$"
    ):
        Extract(spark, str(tmp_path)).require()


def test_missing_source_column_raises(spark, tmp_path):
    write_table(tmp_path / "plans.parquet", "subscriptions", [])
    with pytest.raises(
        ValueError, match="plans lacks columns: product, subscription_name, duration"
    ):
        Extract(spark, str(tmp_path))["plans"]


def test_missing_access_dates_error_suggests_status_rule(
    spark, small_extract, tmp_path
):
    no_dates_df = Extract(spark, small_extract)["saved_ledger"].drop(
        "paid_till", "end_date"
    )
    no_dates_df.write.parquet(str(tmp_path / "saved_ledger.parquet"))
    with pytest.raises(ValueError, match="no paid_till column.*use_access_dates"):
        open_saved_books(spark, str(tmp_path))
    assert not open_saved_books(
        spark, str(tmp_path), rules=Rules(use_access_dates=False)
    ).spells.isEmpty()


def test_missing_saved_ledger_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="saved ledger not found"):
        read_saved_ledger(spark, str(tmp_path / "absent.parquet"))


def test_legacy_csv_is_conformed_to_schema(spark, tmp_path, caplog):
    path = tmp_path / "ledger.csv"
    path.write_text(
        " subscription_id ,trial _check,plan_status,subscription_name,duration,total_amt,subscribed_date,my.notes\r\n"
        "7,PAID,Active, Lite ,YEARLY,99.90,03/04/2025,ignored\r\n"
    )
    ledger_df = read_saved_ledger(spark, str(path), "csv")
    row = ledger_df.first()
    assert ledger_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in CONFORMED_SCHEMA
    ]
    assert (row.subscription_id, row.trial_check, row.curr_status) == (
        7,
        "PAID",
        "Active",
    )
    assert (row.subscription_name, row.plan_segment, row.mrr_amount) == (
        " Lite ",
        "Lite YEARLY",
        Decimal("8.33"),
    )
    assert (row.subscribed_date, row.paid_till, row.discount) == (
        date(2025, 3, 4),
        None,
        0,
    )
    assert "paid_till" in caplog.text


def test_existing_columns_are_not_overwritten(spark, tmp_path):
    record = {
        "plan_status": "old",
        "curr_status": "new",
        "plan_segment": "Own",
        "mrr_amount": 1.5,
        "total_amt": 9,
    }
    (tmp_path / "ledger.json").write_text(json.dumps(record))
    row = read_saved_ledger(spark, str(tmp_path / "ledger.json"), "json").first()
    assert (row.curr_status, row.plan_segment, row.mrr_amount) == (
        "new",
        "Own",
        Decimal("1.50"),
    )


def test_already_typed_values_are_preserved(spark):
    typed_df = spark.sql(
        "SELECT DATE'2025-03-04' AS subscribed_date, 4.5D AS total_amt, double('NaN') AS discount"
    )
    row = conform_ledger(typed_df).first()
    assert (row.subscribed_date, row.total_amt, row.discount) == (
        date(2025, 3, 4),
        Decimal("4.50"),
        0,
    )


def test_alert_thresholds_use_defaults_when_table_is_missing(spark, tmp_path):
    assert load_alert_thresholds(Extract(spark, str(tmp_path))) == AlertThresholds()


def test_invalid_alert_threshold_is_skipped_with_warning(
    spark, awkward_extract, caplog
):
    assert load_alert_thresholds(Extract(spark, awkward_extract)) == AlertThresholds(
        churn_rate_bad=0.5, free_conv_warn=0
    )
    assert "churn_rate_bad" in caplog.text
