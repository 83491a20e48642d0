from datetime import date

import pytest

from tallybook import catalog, cli
from tallybook.plans.order_store import OrderStore
from tallybook.storage.tables import VersionedFolder
from tests.support import assert_matches_reference


def test_lists_every_query_with_description(capsys):
    assert cli.main(["list-queries"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(catalog.queries())


def test_history_start_date_is_configurable(spark, awkward_extract, tmp_path):
    command = [
        "query",
        "daily_active_series",
        "--data",
        awkward_extract,
        "--output",
        str(tmp_path),
    ]
    assert (
        cli.main(
            [*command, "--report-date", "2026-06-18", "--history-start", "2019-01-01"]
        )
        == 0
    )
    series_df = spark.read.parquet(*VersionedFolder(spark, str(tmp_path)).current())
    min_dates = series_df.selectExpr(
        "min(day)", "min(day) FILTER (WHERE active > 0)"
    ).first()
    assert min_dates == (date(2019, 1, 1), date(2019, 2, 1))


def test_merge_changes_is_idempotent(spark, small_extract, tmp_path):
    for _ in range(2):
        assert (
            cli.main(
                ["merge-changes", "--data", small_extract, "--output", str(tmp_path)]
            )
            == 0
        )
    assert_matches_reference(
        OrderStore(spark, str(tmp_path / "orders")).read(),
        "order_changes_merge",
        small_extract,
    )


def test_stream_reports_missing_data_argument(spark, tmp_path, caplog):
    assert (
        cli.main(
            [
                "stream",
                "period-kpis",
                "--landing",
                str(tmp_path),
                "--output",
                str(tmp_path),
            ]
        )
        == 2
    )
    assert "--data" in caplog.text


@pytest.mark.parametrize(
    ("stream", "landing", "table", "counted"),
    [
        ("hourly-changes", "order_changes", "hourly_changes", "cancellations > 0"),
        ("trial-conversions", "billing_orders", "trials", "true"),
    ],
)
def test_rules_file_applies_to_streams_without_source_tables(
    spark, awkward_extract, tmp_path, stream, landing, table, counted
):
    (tmp_path / "rules.toml").write_text(
        'settled_statuses = ["none"]\ncancelled_statuses = ["none"]'
    )
    arguments = f"--landing {awkward_extract}/{landing}.parquet --output {tmp_path} --rules {tmp_path}/rules.toml"
    assert cli.main(["stream", stream, *arguments.split()]) == 0
    assert (
        spark.read.parquet(*VersionedFolder(spark, str(tmp_path / table)).current())
        .filter(counted)
        .isEmpty()
    )
