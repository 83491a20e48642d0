"""Tests for the sort order and file output of delivered reports."""

import csv
import gzip
from pathlib import Path

import pytest

from tallybook import catalog
from tallybook.ledger.queries import order_ledger


@pytest.mark.parametrize(
    ("name", "column", "newest_first"),
    [
        ("active_case_audit", "paid_till", False),
    ],
)
@pytest.mark.side_by_side
def test_rosters_are_sorted_by_date(spark, data_root, name, column, newest_first):
    dates = [
        row[column]
        for row in catalog.queries()[name](spark, str(data_root / "sf0.01")).collect()
    ]
    assert len(set(dates)) > 1
    assert dates == sorted(dates, reverse=newest_first)
