import json
import logging
import re
from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count, desc, expr

from tallybook import Rules, cli, open_books
from tallybook.functions.text import label_to_column_name
from tallybook.ledger.profiles import user_profiles
from tallybook.plans import daily_refresh as job
from tallybook.plans import controls, inputs
from tallybook.rosters import lists
from tallybook.sources.extract import Extract
from tallybook.storage.publishing import Publisher
from tests.support import read_files_recursively, collect_by_key

TODAY = date(2026, 6, 18)


def build_settings(data_dir: str, output_dir: Path) -> job.RefreshSettings:
    return job.RefreshSettings(
        inputs.ExtractInput(data_dir), str(output_dir), TODAY, retry_delay_seconds=0
    )


@pytest.fixture(scope="module")
def from_stored_ledger(spark, awkward_extract, tmp_path_factory):
    store_dir, reports_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("store", "reports")
    )
    date_args = ["--report-date", str(TODAY)]
    assert (
        cli.main(
            [
                "store-ledger",
                "--data",
                awkward_extract,
                "--output",
                store_dir,
                *date_args,
            ]
        )
        == 0
    )
    assert (
        cli.main(
            [
                "refresh",
                "--ledger",
                f"{store_dir}/ledger",
                "--output",
                reports_dir,
                "--retry-delay",
                "0",
                *date_args,
            ]
        )
        == 0
    )
    return reports_dir


def test_saved_ledger_roster_counts_match_metrics(spark, awkward_extract, tmp_path):
    ledger_input = inputs.LedgerInput(f"{awkward_extract}/saved_ledger.parquet")
    output_dir = str(tmp_path)
    assert (
        job.refresh(
            spark, job.RefreshSettings(ledger_input, output_dir, TODAY, retries=0)
        )
        is job.Outcome.PUBLISHED
    )
    mtd = collect_by_key(
        job.read_output(spark, output_dir, "overall_figures"), "period"
    )["mtd"]
    by_plan = collect_by_key(
        job.read_output(spark, output_dir, "active_by_plan"), "month_start"
    )[date(2026, 6, 1)]
    assert Counter(
        row.roster for row in job.published_rosters(spark, output_dir).collect()
    ) == Counter(
        {
            bucket: by_plan[label_to_column_name(bucket)]
            for bucket in ("Trials", *Rules().segments)
        },
        open_trials=mtd.open_trials,
        paid_churn=mtd.churn_events,
        trial_churn=mtd.trials_ended - mtd.trials_converted,
    )


def test_control_checks_pass_for_status_based_ledger_with_all_plans(
    spark, awkward_extract, tmp_path
):
    ledger_path = f"{awkward_extract}/saved_ledger.parquet"
    rules = Rules(tracked_only=False, use_access_dates=False)
    settings = job.RefreshSettings(
        inputs.LedgerInput(ledger_path), str(tmp_path), TODAY, rules, retries=0
    )
    assert job.refresh(spark, settings) is job.Outcome.PUBLISHED


def test_refresh_fails_when_ledger_is_missing(spark, tmp_path, caplog):
    assert (
        cli.main(
            [
                "refresh",
                "--ledger",
                str(tmp_path / "absent"),
                "--output",
                str(tmp_path / "reports"),
            ]
        )
        == 2
    )
    assert "ledger not found" in caplog.text
    assert list(tmp_path.iterdir()) == []


def test_rejects_adjustment_for_unknown_table(spark, worked_extract, tmp_path):
    with pytest.raises(ValueError, match="cannot be adjusted: rooster"):
        job.refresh(
            spark,
            replace(
                build_settings(worked_extract, tmp_path),
                adjustments={"rooster": lambda df: df},
            ),
        )


def test_sort_sampling_does_not_double_count_observed_rows(spark, tmp_path):
    sorted_df = spark.range(1000).orderBy(desc("id"))
    metrics = {"rows": count("*"), "none": expr("sum(NULL)")}
    totals = controls.save_and_observe(
        sorted_df,
        metrics,
        lambda observed_df: observed_df.write.parquet(f"{tmp_path}/rows"),
    )
    assert totals == {"rows": 1000, "none": 0}


def test_refresh_fails_after_two_retries(spark, worked_extract, tmp_path, monkeypatch):
    monkeypatch.setattr(inputs, "user_profiles", lambda *_: 1 / 0)
    assert (
        cli.main(
            [
                "refresh",
                "--data",
                worked_extract,
                "--output",
                str(tmp_path),
                "--retry-delay",
                "0",
            ]
        )
        == 1
    )
    assert len(list(tmp_path.glob("_leases/*.ended"))) == 3
    assert Publisher(spark, str(tmp_path)).current() == {}


def test_refresh_is_skipped_while_another_run_is_active(
    spark, worked_extract, tmp_path
):
    with Publisher(spark, str(tmp_path)).run("other inputs"):
        files_before = read_files_recursively(tmp_path)
        assert (
            job.refresh(spark, build_settings(worked_extract, tmp_path))
            is job.Outcome.SKIPPED
        )
        assert read_files_recursively(tmp_path) == files_before


def test_dry_run_validates_sources_without_writing(
    spark, worked_extract, tmp_path, caplog
):
    arguments = [
        "refresh",
        "--dry-run",
        "--output",
        str(tmp_path / "reports"),
        "--data",
    ]
    assert cli.main([*arguments, worked_extract]) == 0
    assert cli.main([*arguments, str(tmp_path)]) == 2
    assert "source tables missing" in caplog.text
    assert list(tmp_path.iterdir()) == []


def test_small_roster_prefilters_profiles_to_its_members(spark, awkward_extract):
    books = open_books(spark, awkward_extract)
    profiles_df = user_profiles(Extract(spark, awkward_extract))
    filtered_df = job._build_roster(
        lambda _, profiles: profiles, lists.open_trials, books, profiles_df
    )
    all_user_ids, member_ids, filtered_ids = (
        {row.user_id for row in df.collect()}
        for df in (profiles_df, lists.open_trials(books), filtered_df)
    )
    assert filtered_ids == all_user_ids & member_ids != all_user_ids
