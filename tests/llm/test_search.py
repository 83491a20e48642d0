import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tallybook.llm import queries, search
from tallybook.llm.arrays import element_row_indices
from tallybook.llm.ball_tree import NO_ID, NO_SCORE, BallTree, TopKResults
from tests.llm.support import query_reference_rows, add_colliding_columns
from tests.support import assert_same_rows

VECTOR_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_search(
    query_rows: list[tuple], corpus: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        scored = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in corpus
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return results


def test_nearest_embeddings_match_reference(spark, corpus_dir):
    expected = query_reference_rows("nearest_embeddings", corpus_dir, "embeddings")
    assert_same_rows(queries.nearest_embeddings(spark, corpus_dir), expected)


@pytest.mark.parametrize("k", [1, 40])
@pytest.mark.side_by_side
def test_handles_ties_and_skew_across_shards_and_blocks(spark, k):
    vectors = np.random.default_rng(k).integers(-2, 3, (300, 4)).tolist()
    corpus = [
        (vec_id, vector if vec_id % 3 else [2, 2, -1, 0])
        for vec_id, vector in enumerate(vectors, -150)
    ]
    query_rows = [*corpus[::10], (1000, [0, 0, 0, 0])]
    dfs = (spark.createDataFrame(rows, VECTOR_SCHEMA) for rows in (query_rows, corpus))
    assert_same_rows(
        search.top_k(*dfs, k, shard_rows=25, block_rows=12, leaf_size=3),
        brute_force_search(query_rows, corpus, k),
    )


def test_handles_edge_case_rows(spark):
    valid = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, [-1, -1, 5]),
        (5, [2**31 - 1, 1]),
        (6, [2**31 - 1, 2]),
    ]
    invalid = [(None, [1, 1]), (7, None), (8, [1, None])]
    df = add_colliding_columns(spark.createDataFrame(valid + invalid, VECTOR_SCHEMA))
    assert_same_rows(search.top_k(df, df, 20), brute_force_search(valid, valid, 20))
    assert search.top_k(df, df.limit(0), 3).isEmpty()
    assert search.top_k(df.limit(0), df, 3).isEmpty()


def test_searches_all_finite_vectors_and_raises_only_if_returned_score_overflows(spark):
    vectors = [(0, [1.0, 0.0]), (1, [5e7, 0.0]), (2, [1.0, 1e30]), (3, [-1e30, 0.0])]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    df = df.withColumn("embedding", search.quantize("embedding", 64))
    assert_same_rows(
        search.top_k(df.limit(1), df, 2), [(0, 1, 1, 204_800_000_000), (0, 2, 2, 4096)]
    )
    with pytest.raises(Exception, match="the score of 0 with 3 overflows"):
        search.top_k(df.limit(1), df, 3)


def test_prunes_shards_of_distant_clusters(spark):
    vectors = 1000 * np.eye(8, dtype=int).repeat(60, axis=0) + np.random.default_rng(
        0
    ).integers(-9, 10, (480, 8))
    corpus = list(enumerate(vectors.tolist()))
    index = search.build_index(
        spark.createDataFrame(corpus, VECTOR_SCHEMA), shard_rows=40, leaf_size=8
    )
    distant_shards = np.flatnonzero(
        index.clusters.centres[element_row_indices(index.clusters.bounds), 0] < 500
    ).tolist()
    assert len(distant_shards) > 0.75 * index.clusters.bounds[-1]
    # Deliberately corrupt the distant shards' trees so that loading one fails the test.
    corrupted_df = index.trees.withColumn(
        "tree", when(col("shard").isin(distant_shards), lit(b"")).otherwise(col("tree"))
    )
    result_df = replace(index, trees=corrupted_df).search(
        spark.createDataFrame(corpus[:60:7], VECTOR_SCHEMA), 3
    )
    assert_same_rows(result_df, brute_force_search(corpus[:60:7], corpus, 3))


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [
        [0.99, -0.01, 0.0],
        None,
        [None],
        [math.nan],
        [1.0, math.inf],
        [-math.inf],
    ]
    df = spark.createDataFrame([(vector,) for vector in vectors], "vector array<float>")
    assert [row[0] for row in df.select(search.quantize("vector", 64)).collect()] == [
        [63, -1, 0],
        *[None] * 5,
    ]


def test_bounds_prune_tree_and_score_threshold_prunes_further():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-100, 100, (20, 8)).repeat(100, axis=0) + rng.integers(
        -3, 4, (2000, 8)
    )
    tree = BallTree(np.arange(2000), vectors, leaf_size=16)
    query_ids = np.arange(0, 2000, 50)

    def count_scores(min_score: int) -> int:
        return tree.search(
            vectors[query_ids],
            query_ids,
            TopKResults(
                5, np.full(len(query_ids), min_score), np.full(len(query_ids), NO_ID)
            ),
        )

    assert (
        0
        == count_scores(10**6)
        < count_scores(35_000)
        < count_scores(NO_SCORE)
        < len(query_ids) * 2000 / 4
    )
