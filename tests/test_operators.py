import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, lit, repeat, spark_partition_id, when

from tallybook.operators import joins
from tallybook.operators.components import connected_components
from tallybook.operators.pruning import prefilter_by_keys
from tallybook.operators.sequences import (
    write_with_row_numbers,
    find_value_changes,
    with_previous_value,
)
from tallybook.storage.paths import StoragePath
from tests.support import assert_same_rows

PRESERVE_PARTITIONS_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def generate_skewed_rows(spark, row_count: int):
    """Return a skewed DataFrame in which a third of the rows have key 7 and a few have a null key."""
    return spark.range(row_count).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 50 > 0 THEN id % 5000 END AS key"
    )


def labels(spark):
    return spark.range(0, 4000).selectExpr("id AS key", "id * 2 AS label")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = generate_skewed_rows(spark, 6000)
    hot_keys = {7: 20, 4500: 3, -1: 2, None: 5}
    joined_df = joins.salted_join(
        skewed_df, labels(spark), ["key"], how, hot_keys=hot_keys, spread_by=["id"]
    )
    assert_same_rows(joined_df, skewed_df.join(labels(spark), "key", how))


def test_salted_right_join_keeps_each_unmatched_row_once(spark):
    skewed_df = generate_skewed_rows(spark, 600)
    lookup_df = labels(spark)
    flagged_df = lookup_df.withColumn(
        "has_rows", col("key").isin({row.key for row in skewed_df.collect()} - {None})
    )
    joined_df = joins.salted_right_join(
        skewed_df,
        flagged_df,
        "key",
        "has_rows",
        hot_keys={7: 9, 8: 9, 9: 9},
        spread_by=["id"],
    )
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "right"))


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="cannot be of type 'full'"):
        joins.salted_join(
            labels(spark),
            labels(spark),
            ["key"],
            "full",
            hot_keys={7: 2},
            spread_by=["key"],
        )


@pytest.mark.parametrize(
    ("max_table_rows", "strategy"),
    [(None, "SortMergeJoin"), (4000, "ShuffledHashJoin")],
)
def test_lookup_distributes_hot_key_across_partitions(
    spark, session_settings, capsys, max_table_rows, strategy
):
    session_settings(
        {**PRESERVE_PARTITIONS_SETTINGS, joins.BROADCAST_LIMIT_SETTING: "50000"}
    )
    skewed_df = generate_skewed_rows(spark, 120_000)
    assert list(joins.find_hot_keys(skewed_df, "key")) == [7]
    joined_df = joins.lookup(
        skewed_df,
        labels(spark),
        "key",
        "left",
        spread_by=["id"],
        max_table_rows=max_table_rows,
    )
    joined_df.explain()
    assert strategy in capsys.readouterr().out
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 120_000
    assert max(partition_sizes) < 0.2 * 120_000


def test_fits_in_memory_requires_small_table_with_fixed_width_columns(spark):
    assert joins.fits_in_memory(labels(spark), 4000)
    assert not joins.fits_in_memory(labels(spark), 10**9)
    assert not joins.fits_in_memory(
        labels(spark).withColumn("label", lit("text of any length")), 1
    )


def test_is_broadcastable_measures_tables_with_string_columns(spark, session_settings):
    session_settings({joins.BROADCAST_LIMIT_SETTING: "1000000"})
    assert joins.is_broadcastable(spark.range(10).withColumn("name", lit("short")))
    assert not joins.is_broadcastable(
        spark.range(10).withColumn("name", repeat(lit("x"), 200_000))
    )
    assert not joins.is_broadcastable(spark.range(joins.MAX_MEASURED_ROWS + 1))


def test_null_is_detected_as_hot_key(spark):
    df = spark.range(50_000).selectExpr("if(id % 2 = 0, id, NULL) AS key")
    assert list(joins.find_hot_keys(df, "key")) == [None]


def test_salt_counts_scale_with_key_frequency_not_partition_count(
    spark, session_settings
):
    session_settings({"spark.sql.shuffle.partitions": "2000"})
    skewed_df = spark.range(60_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 30 = 1 THEN 8 ELSE id END AS key"
    )
    salt_counts = joins.find_hot_keys(skewed_df, "key")
    assert salt_counts == joins.find_hot_keys(skewed_df, "key")
    assert salt_counts[7] > 5 * salt_counts[8]
    assert sum(salt_counts.values()) < 60_000 / 100


def test_salted_join_does_not_broadcast_replicated_rows(spark, capsys):
    skewed_df = generate_skewed_rows(spark, 600)
    joined_df = joins.salted_join(
        skewed_df, labels(spark), ["key"], "left", hot_keys={7: 9}, spread_by=["id"]
    )
    joined_df.collect()
    joined_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def reference_component_roots(edges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    roots = {}
    for root in sorted(neighbours):
        frontier = [root]
        while frontier:
            node = frontier.pop()
            if node not in roots:
                roots[node] = root
                frontier.extend(neighbours[node])
    return [(node, root) for node, root in roots.items() if node != root]


def test_connected_components_handles_long_chains_hubs_and_random_edges(spark):
    rng = random.Random(3)
    edges = [
        *pairwise(rng.sample(range(1000, 1500), 500)),
        *pairwise(range(2000, 2200)),
        *((9999, leaf) for leaf in range(3000, 3400)),
        *((rng.randrange(-50, 300), rng.randrange(300)) for _ in range(200)),
        (5000, 5000),
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges * 2, "a long, b long")),
        reference_component_roots(edges),
    )


def test_value_changes_are_detected_across_partition_boundaries(
    spark, session_settings
):
    session_settings(PRESERVE_PARTITIONS_SETTINGS)
    rng = random.Random(5)
    rows = [
        (
            rng.choice([1, 1, rng.randrange(40)]),
            rng.choice([None, *range(300)]),
            rng.choice("aab"),
        )
        for _ in range(2000)
    ]
    sorted_rows = sorted(
        rows, key=lambda row: (row[0], -1 if row[1] is None else row[1], row[2])
    )
    expected = [
        (key, before, after)
        for (key, _, before), (next_key, _, after) in pairwise(sorted_rows)
        if key == next_key and before != after
    ]
    df = spark.createDataFrame(rows, "key long, step long, value string")
    assert_same_rows(find_value_changes(df, "key", ["step"], "value"), expected)


def test_previous_value_is_forward_filled_across_all_null_partitions(
    spark, session_settings
):
    session_settings(PRESERVE_PARTITIONS_SETTINGS)
    df = spark.range(1000).selectExpr("int(id >= 900) AS key", "id")
    filled_df = with_previous_value(
        df, "key", ["id"], when(col("id").isin(5, 600), col("id"))
    )
    sorted_rows = sorted(
        filled_df.withColumn("task", spark_partition_id()).collect(),
        key=lambda row: row.place,
    )
    assert [row.previous for row in sorted_rows] == [None] * 6 + [5] * 595 + [
        600
    ] * 299 + [None] * 100
    assert max(Counter(row.task for row in sorted_rows).values()) < 1.1 * 1000 / 8


@pytest.mark.parametrize(
    ("keys", "rows_left"), [(0, 0), (35, 35), (300, 300), (3000, 4000)]
)
def test_prefilter_applies_only_when_key_set_is_small(
    spark, session_settings, keys, rows_left
):
    session_settings({joins.BROADCAST_LIMIT_SETTING: "50000"})
    filtered_df = prefilter_by_keys(labels(spark), spark.range(keys).toDF("key"), "key")
    assert_same_rows(filtered_df, labels(spark).filter(col("key") < rows_left))


@pytest.mark.parametrize(
    ("span", "numbers", "following"),
    [(None, [0, 1, 2, 3], 4), ("id", [0, 1, 3, 6], 10)],
)
def test_rows_are_numbered_across_partitions(spark, tmp_path, span, numbers, following):
    numbered_df, total = write_with_row_numbers(
        spark.range(1, 5, numPartitions=3),
        "number",
        StoragePath(spark, f"{tmp_path}/rows"),
        span,
    )
    assert ([row.number for row in numbered_df.orderBy("id").collect()], total) == (
        numbers,
        following,
    )
