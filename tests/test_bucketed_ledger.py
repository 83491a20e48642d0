"""Tests for the ledger bucketed by subscription. The data is skewed: one subscription has a third of the rows."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallybook import Calendar, cli
from tallybook.ledger.queries import order_ledger
from tallybook.periods import DEFAULT_REPORT_DATE

NUM_BUCKETS = 8
CALENDAR = Calendar(DEFAULT_REPORT_DATE)


@pytest.fixture(scope="module")
def store(spark, awkward_extract, tmp_path_factory) -> str:
    """Write the bucketed ledger and return its path. Drop its catalog entry to simulate a new session."""
    output_dir = tmp_path_factory.mktemp("store") / "it's here"
    command = [
        "store-ledger",
        "--data",
        awkward_extract,
        "--output",
        str(output_dir),
        "--buckets",
        str(NUM_BUCKETS),
    ]
    assert cli.main([*command, "--report-date", str(CALENDAR.today)]) == 0
    for table in spark.sql("SHOW TABLES LIKE 'tallybook_*'").collect():
        spark.sql(f"DROP TABLE {table.tableName}")
    return str(output_dir / "ledger")


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_subscription_does_not_skew_file_sizes(spark, store):
    file_row_counts = {
        subset: [
            pq.read_metadata(file).num_rows
            for file in Path(store).glob(f"*/{subset}/*.parquet")
        ]
        for subset in ("ordinary", "hot")
    }
    mean_bucket_rows = sum(map(sum, file_row_counts.values())) / NUM_BUCKETS
    assert len(file_row_counts["ordinary"]) == NUM_BUCKETS
    assert (
        max(map(max, file_row_counts.values()))
        < 1.2 * mean_bucket_rows
        < sum(file_row_counts["hot"]) / 2
    )
