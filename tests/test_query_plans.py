"""Tests for the physical plan properties that determine performance at scale."""

import re
import threading

import pytest
from pyspark.sql import DataFrameWriter

from tallybook import catalog
from tests.support import find_unused_work_folders

QUERIES = catalog.queries()


@pytest.fixture
def plan_of(spark, small_extract, session_settings, large_table_plans, monkeypatch):
    """Return a function that gets the physical plans of a query's intermediate writes, followed by its final plan."""
    session_settings(
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    captured = threading.local()

    def capture_plan(df) -> DataFrameWriter:
        captured.plans += df._jdf.queryExecution().executedPlan().toString()
        return DataFrameWriter(df)

    def explain(name: str) -> str:
        captured.plans = ""
        capture_plan(QUERIES[name](spark, small_extract))
        return captured.plans

    monkeypatch.setattr(type(spark.range(0)), "write", property(capture_plan))
    return explain


def find_order_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "billing_orders" in line
    ]


@pytest.mark.parametrize(
    "name", catalog.queries("ledger", "metrics", "rosters", "reports", "audits")
)
@pytest.mark.side_by_side
def test_plan_has_no_python_udfs_or_cross_joins(plan_of, name):
    assert not re.findall(
        r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan_of(name)
    )


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("paid_churn", 1),
        ("free_conversion", 1),
        ("segment_renewals", 1),
        ("average_active_base", 1),
        ("source_quality_audit", 1),
        ("kpis_as_known", 1),
        ("order_ledger", 2),
        ("cash_and_mrr", 2),
        ("threshold_signals", 2),
        ("type_counts", 3),
    ],
)
@pytest.mark.side_by_side
def test_unused_order_scans_are_pruned(plan_of, name, scans):
    assert len(find_order_scans(plan_of(name))) == scans


@pytest.mark.parametrize(
    ("name", "sets_of_rules"),
    [
        ("reconciliation", 2),
    ],
)
@pytest.mark.side_by_side
def test_combined_report_scans_orders_twice_per_rule_set(plan_of, name, sets_of_rules):
    assert len(find_order_scans(plan_of(name))) == 2 * sets_of_rules


def test_roster_semi_joins_orders_before_sorting(plan_of):
    plan = plan_of("renewal_risk_roster")
    assert "SortAggregate" not in plan
    assert re.search(r"WindowGroupLimit .*Partial.*LeftSemi", plan, re.DOTALL)


def test_churn_prunes_columns_and_avoids_sort_aggregate(plan_of):
    plan = plan_of("paid_churn")
    scanned_columns = set(
        re.findall(r"(\w+):", find_order_scans(plan)[0].partition("ReadSchema: ")[2])
    )
    assert scanned_columns == {
        "subscription_id",
        "order_status",
        "order_ts",
        "total_amt",
        "refund_reason",
    }
    assert "SortAggregate" not in plan


def test_status_filter_is_pushed_down(plan_of):
    assert any(
        "In(order_status, [Completed,Confirmed])" in scan
        for scan in find_order_scans(plan_of("period_slices"))
    )


def test_order_labelling_uses_salted_join_instead_of_window(plan_of):
    plan = plan_of("order_lifecycle")
    assert "Window" not in plan
    assert re.search(r"hashpartitioning\(subscription_id#\d+L, _salt", plan)


def test_latest_order_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of("latest_order"))


@pytest.mark.parametrize(
    "name", ["plan_history", "linked_accounts", "order_diff", "churn_risk_model"]
)
@pytest.mark.side_by_side
def test_query_cleans_up_unused_intermediate_tables(spark, small_extract, name):
    assert find_unused_work_folders(lambda: QUERIES[name](spark, small_extract)) == []
