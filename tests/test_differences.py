"""Tests for diffing two versions of a table. All test data is synthetic."""

import unicodedata

import pytest

from tallybook import cli
from tallybook.operators import hash_tree, joins
from tallybook.plans.order_store import OrderStore
from tallybook.sources.extract import Extract
from tallybook.storage.tables import VersionedFolder
from tests.support import assert_same_rows

SCHEMA = "key string, first string, second string, amount int"


def copies(spark, row_count: int, every: int):
    """Return before and after DataFrames that differ by one update, delete and insert per ``every`` rows."""
    before_df = spark.range(row_count).selectExpr("id", "id % 7 AS value")
    after_df = before_df.selectExpr(
        f"if(id % {every} = 1, -id, id) AS id",
        f"value + int(id % {every} = 0) AS value",
    )
    return before_df, after_df


def test_diff_distinguishes_similar_values(spark):
    composed, decomposed = (unicodedata.normalize(form, "é") for form in ("NFC", "NFD"))
    pairs = {
        "same": ((None, "", None), (None, "", None)),
        "blank": ((None, "a", None), ("", "a", 0)),
        "moved": (("a", None, 1), (None, "a", 1)),
        "shifted": (("ab", "c", 1), ("a", "bc", 1)),
        "spelling": (("a", composed, 1), ("A ", decomposed, 1)),
        None: (("a", "b", 1), ("a", "b", 2)),
    }
    before_rows, after_rows = (
        [(key, *pair[side]) for key, pair in pairs.items()] for side in (0, 1)
    )
    null_values = (None, None, None)
    diff_df = hash_tree.find_differing_rows(
        spark.createDataFrame([*before_rows, ("old", *null_values)], SCHEMA),
        spark.createDataFrame([*after_rows, ("new", *null_values)], SCHEMA).select(
            "amount", "second", "first", "key"
        ),
        "key",
    )
    assert_same_rows(
        diff_df.selectExpr("key", "change", "array_join(changed_columns, ' ')"),
        [
            ("blank", "changed", "first amount"),
            *(
                (key, "changed", "first second")
                for key in ("moved", "shifted", "spelling")
            ),
            (None, "changed", "amount"),
            ("old", "removed", None),
            ("new", "added", None),
        ],
    )


def test_hash_tree_comparison_prunes_most_unchanged_rows(spark):
    before_df, after_df = copies(spark, 100_000, every=20_000)
    comparison = hash_tree.compare_hash_trees(
        before_df, after_df, "id", level_nodes=256
    )
    row_counts = [level.rows for level in comparison.levels]
    assert len(row_counts) >= 3 and row_counts == sorted(row_counts, reverse=True)
    assert comparison.levels[-1].nodes == 15
    assert 10 <= comparison.suspects(after_df).count() <= 60


@pytest.mark.parametrize("every", [3, 500])
@pytest.mark.side_by_side
def test_diff_matches_full_outer_join_when_broadcast_is_disabled(
    spark, session_settings, every
):
    session_settings({joins.BROADCAST_LIMIT_SETTING: "0"})
    before_df, after_df = copies(spark, 3000, every)
    expected_df = (
        before_df.toDF("id", "was")
        .join(after_df.toDF("id", "now"), "id", "full")
        .filter("NOT was <=> now")
    )
    assert_same_rows(
        hash_tree.find_differing_rows(before_df, after_df, "id").select(
            "id", "before.value", "after.value"
        ),
        expected_df,
    )


def test_comparison_stops_at_first_level_for_identical_tables(spark):
    before_df, _ = copies(spark, 1000, 3)
    assert [
        level.nodes
        for level in hash_tree.compare_hash_trees(
            before_df, before_df.repartition(3), "id"
        ).levels
    ] == [0]


def test_order_diff_gaps_sum_to_difference_between_store_and_extract(
    spark, awkward_extract, tmp_path, capsys
):
    for command in ("merge-changes", "diff-orders"):
        assert (
            cli.main([command, "--data", awkward_extract, "--output", str(tmp_path)])
            == 0
        )
    assert "order_status" in capsys.readouterr().out

    total_exprs = (
        "sum(total_amt) FILTER (WHERE total_amt > 0 AND order_status IN ('Confirmed', 'Completed'))",
        "sum(refund_amount) FILTER (WHERE refund_amount > 0)",
    )
    store_df = OrderStore(spark, f"{tmp_path}/orders").read()
    extract_df = Extract(spark, awkward_extract)["billing_orders"]
    gaps = [
        after - before
        for before, after in zip(
            *(df.selectExpr(*total_exprs).first() for df in (store_df, extract_df))
        )
    ]
    diff_df = spark.read.parquet(
        *VersionedFolder(spark, f"{tmp_path}/order_diff").current()
    )
    assert (
        all(gaps)
        and list(diff_df.selectExpr("sum(cash_gap)", "sum(refund_gap)").first()) == gaps
    )
