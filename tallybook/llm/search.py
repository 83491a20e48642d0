"""Exact top-k inner product search for any number of queries and corpus vectors.

Vectors are clustered, each cluster is hash-partitioned into bounded-size shards, and each shard's ball tree is built
once and persisted. A query first searches one shard of its best-scoring cluster. The other shards are searched in
rounds of growing size, skipping any whose cluster cannot reach the query's current k-th score.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    format_string,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    row_number,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tallybook.llm.arrays import (
    as_list,
    sizes_to_offsets,
    element_row_indices,
    record,
    row_slices,
)
from tallybook.llm.ball_tree import (
    NO_ID,
    NO_SCORE,
    TOO_HIGH,
    TOO_LOW,
    BallTree,
    TopKResults,
    pad_radii,
)
from tallybook.llm.frames import geometric_ranges
from tallybook.llm.tasks import (
    Batches,
    make_chunked_udf,
    map_batches,
    group_sorted_batches,
)
from tallybook.operators.constants import nested_literal
from tallybook.operators.joins import get_shuffle_partitions
from tallybook.storage.paths import StoragePath
from tallybook.storage.scratch import (
    materialize,
    new_work_folder,
    stage,
    stage_and_clean_up,
    work_scope,
)

# Maximum elements in one matrix: a shard, the clustering sample, or a query-by-shard matrix.
_MAX_CELLS = 1 << 22
_MAX_CLUSTERS = 512
_SAMPLED_PER_CLUSTER = 32
_CLUSTERING_STEPS = 5
_TREE_CHUNK_BYTES = 1 << 16
_SEARCH_ROUND_GROWTH_FACTOR = 8


def quantize(vector: Column | str, scale: int) -> Column:
    """Multiply each component by ``scale`` and round down.

    Returns null if the vector is null or has a null or non-finite component. The results stay doubles because
    they may not fit in a long.
    """

    def scale_and_floor(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**52, floor(scaled).cast("double")).otherwise(
            scaled
        )

    return when(_is_finite(vector), transform(vector, scale_and_floor))


@dataclass(frozen=True)
class Clusters:
    """The bounding ball of each cluster. Cluster ``n`` owns the shards in ``range(bounds[n], bounds[n + 1])``."""

    centres: np.ndarray
    radii: np.ndarray
    bounds: np.ndarray

    def best(self, queries: pa.Array) -> pa.Array:
        return pa.array(
            (self.matrix(queries) @ self.centres.T).argmax(axis=1), pa.int32()
        )

    def promising_shards(self, shards: range, queries: pa.StructArray) -> pa.ListArray:
        """Return, for each query, the ``shards`` that could hold a vector scoring at least its ``floor_score``."""
        vectors = self.matrix(queries.field("vector")).astype(np.float64)
        upper_bounds = (
            vectors @ self.centres.T
            + np.linalg.norm(vectors, axis=1, keepdims=True) * self.radii
        )
        is_candidate = (
            upper_bounds >= queries.field("floor_score").to_numpy()[:, None]
        )[:, element_row_indices(self.bounds)[shards]]
        offsets = pa.array(sizes_to_offsets(is_candidate.sum(axis=1)), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, pa.array(shards.start + np.nonzero(is_candidate)[1], pa.int32())
        )

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        return _to_padded_matrix(vectors, self.centres.shape[1])


@dataclass(frozen=True)
class VectorIndex:
    """A sharded vector index. ``trees`` is a materialized table of each ``shard``'s ball tree, in numbered chunks."""

    clusters: Clusters
    trees: DataFrame

    def search(
        self,
        queries_df: DataFrame,
        k: int,
        key: str = "vec_id",
        vector_col: str = "embedding",
        block_rows: int = 4096,
    ) -> DataFrame:
        """Search the index as in ``top_k``. A task loads a shard's tree once and processes its queries in blocks."""
        if min(k, block_rows) < 1:
            raise ValueError("k and block_rows must be positive")
        run_search = partial(
            self._search,
            _select_valid_vectors(queries_df, key, vector_col),
            k,
            block_rows,
        )
        return stage_and_clean_up(queries_df.sparkSession, run_search, "top-k")

    def _search(self, queries_df: DataFrame, k: int, block_rows: int) -> DataFrame:
        clusters = self.clusters
        shard_count = int(self.clusters.bounds[-1])
        splitter = _make_row_splitter(max(shard_count, clusters.centres.shape[1]))
        assigned_df = stage(
            queries_df.withColumn(
                "cluster", make_chunked_udf(clusters.best, "int", splitter)("vector")
            ),
            "queries",
        )
        initial_shard = _assign_shard(clusters.bounds)
        rank = col("rank")

        def probe_shards(probes_df: DataFrame, shards: range) -> DataFrame:
            trees_df = self.trees.filter(col("shard").between(shards[0], shards[-1]))
            combined_df = trees_df.unionByName(probes_df, allowMissingColumns=True)
            partitioned_df = combined_df.repartitionById(
                min(len(shards), get_shuffle_partitions(combined_df)), "shard"
            )
            partitioned_df = partitioned_df.sortWithinPartitions(
                "shard", asc_nulls_last("piece")
            )
            schema = "row_number long, query_id long, vec_id long, score long"
            return map_batches(
                partitioned_df, partial(_search_shards, clusters, k, block_rows), schema
            )

        def select_top_k(candidates_df: DataFrame) -> DataFrame:
            candidate_rank = row_number().over(
                Window.partitionBy("row_number").orderBy(desc("score"), "vec_id")
            )
            return stage(
                candidates_df.withColumn("rank", candidate_rank).filter(rank <= k),
                "leaders",
            )

        top_k_df = select_top_k(
            probe_shards(
                _with_kth_thresholds(assigned_df, None).withColumn(
                    "shard", initial_shard
                ),
                range(shard_count),
            )
        )
        for shard_range in geometric_ranges(
            shard_count if shard_count > 1 else 0,
            _SEARCH_ROUND_GROWTH_FACTOR,
            first=_SEARCH_ROUND_GROWTH_FACTOR,
        ):
            candidate_shards_udf = make_chunked_udf(
                partial(clusters.promising_shards, shard_range), "array<int>", splitter
            )
            thresholds_df = _with_kth_thresholds(
                assigned_df, top_k_df.filter(rank == k)
            )
            routed_df = thresholds_df.withColumn(
                "shard", candidate_shards_udf(struct("vector", "floor_score"))
            )
            probes_df = routed_df.withColumn("shard", explode("shard")).filter(
                col("shard") != initial_shard
            )
            top_k_df = select_top_k(
                probe_shards(probes_df, shard_range).unionByName(top_k_df.drop("rank"))
            )
        overflow_error = raise_error(
            format_string(
                "the score of %d with %d overflows 64 bits", "query_id", "vec_id"
            )
        )
        score = when(col("score").isin(TOO_LOW, TOO_HIGH), overflow_error).otherwise(
            col("score")
        )
        return top_k_df.select("query_id", "rank", "vec_id", score.alias("score"))


def top_k(
    queries_df: DataFrame,
    corpus_df: DataFrame,
    k: int,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    shard_rows: int = 32_768,
    block_rows: int = 4096,
    leaf_size: int = 512,
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both DataFrames need an integer ``key`` and an integer-valued ``vector``; other columns are ignored. A query never
    matches rows with its own key, and ties are broken by the smaller key. A query with fewer than ``k`` candidates
    returns all of them, possibly none. Duplicate rows count as separate queries and separate candidates. Shorter
    vectors are zero-padded. Rows are skipped if the key, the vector or any component is null or non-finite. Components
    may have any magnitude; an error is raised only if a score that belongs in the result overflows 64 bits.
    """

    def build_and_search() -> DataFrame:
        return build_index(corpus_df, key, vector, shard_rows, leaf_size).search(
            queries_df, k, key, vector, block_rows
        )

    return stage_and_clean_up(corpus_df.sparkSession, build_and_search, "top-k")


def build_index(
    corpus_df: DataFrame,
    key: str = "vec_id",
    vector_col: str = "embedding",
    shard_rows: int = 32_768,
    leaf_size: int = 512,
) -> VectorIndex:
    """Build an index over all vectors that can be reused across searches.

    Centroids are fitted on a sample of at most 16,384 vectors. They affect only where a vector is stored, never the
    search results. Each cluster is hash-partitioned into its shards by row, so duplicate vectors spread evenly.
    """
    if min(shard_rows, leaf_size) < 1:
        raise ValueError("the sizes must be positive")
    spark = corpus_df.sparkSession
    output_path = StoragePath(spark, new_work_folder(spark, "ball-trees"))
    with work_scope():
        vectors_df = _select_valid_vectors(corpus_df, key, vector_col)
        vector_count, dim = vectors_df.agg(
            count("*"), greatest(F.max(F.size("vector")), lit(1))
        ).first()
        shard_rows = min(shard_rows, 1 + _MAX_CELLS // dim)
        centres = _fit_centroids(
            vectors_df,
            vector_count,
            dim,
            min(_MAX_CLUSTERS, math.ceil(vector_count / shard_rows)),
        )
        assign_cluster_udf = make_chunked_udf(
            partial(_assign_clusters, centres),
            "cluster int, distance double",
            _make_row_splitter(centres.size),
        )
        assigned_df = stage(
            vectors_df.select("*", assign_cluster_udf("vector").alias("at")).select(
                *vectors_df.columns, "at.*"
            ),
            "vectors",
        )

        sizes = np.zeros(len(centres), np.int64)
        radii = np.zeros(len(centres))
        for cluster, size, radius in (
            assigned_df.groupBy("cluster").agg(count("*"), F.max("distance")).collect()
        ):
            sizes[cluster], radii[cluster] = size, radius
        clusters = Clusters(
            centres,
            pad_radii(radii, centres),
            sizes_to_offsets(np.maximum(1, -(-sizes // shard_rows))),
        )
        sharded_df = assigned_df.withColumn("shard", _assign_shard(clusters.bounds))
        partitioned_df = sharded_df.repartitionById(
            min(int(clusters.bounds[-1]), get_shuffle_partitions(corpus_df)), "shard"
        )
        build_trees = partial(_build_trees, clusters, leaf_size)
        schema = "shard int, piece int, tree binary"
        trees_df = map_batches(
            partitioned_df.sortWithinPartitions("shard", "row_number"),
            build_trees,
            schema,
        )
        return VectorIndex(clusters, materialize(trees_df, output_path))


def _select_valid_vectors(df: DataFrame, key: str, vector_col: str) -> DataFrame:
    is_integral = isinstance(df.schema[vector_col].dataType.elementType, IntegralType)
    components = col(vector_col).cast("array<long>" if is_integral else "array<double>")
    typed_df = df.select(col(key).cast("long").alias("id"), components.alias("vector"))
    valid_df = typed_df.filter(isnotnull("id") & _is_finite("vector"))
    return valid_df.withColumn("row_number", monotonically_increasing_id())


def _is_finite(vector: Column | str) -> Column:
    return forall(vector, lambda component: F.abs(component.cast("double")) < math.inf)


def _fit_centroids(
    vectors_df: DataFrame, vector_count: int, dim: int, max_clusters: int
) -> np.ndarray:
    """Run k-means on a sample, with farthest-first initialization."""
    if max_clusters <= 1:
        return np.zeros((1, dim))
    sample_size = min(_SAMPLED_PER_CLUSTER * max_clusters, 1 + _MAX_CELLS // dim)
    sample_table = (
        vectors_df.select("vector")
        .sample(min(1.0, sample_size / vector_count), seed=0)
        .limit(sample_size)
        .toArrow()
    )
    sample = (
        _to_padded_matrix(sample_table["vector"], dim).astype(np.float64)
        if len(sample_table)
        else np.zeros((1, dim))
    )
    seed_indices = []
    distances = np.full(len(sample), np.inf)
    while len(seed_indices) < max_clusters and distances.max() > 0:
        seed_indices.append(distances.argmax())
        distances = np.minimum(
            distances, np.linalg.norm(sample - sample[seed_indices[-1]], axis=1)
        )
    centres = sample[seed_indices]
    for _ in range(_CLUSTERING_STEPS):
        cluster_ids = _nearest_centroid_ids(sample, centres)
        centres = np.array(
            [
                sample[cluster_ids == cluster].mean(axis=0)
                for cluster in np.unique(cluster_ids)
            ]
        )
    return centres


def _nearest_centroid_ids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (
        (2 * points @ centres.T - np.square(centres).sum(axis=1))
        .argmax(axis=1)
        .astype(np.int32)
    )


def _assign_clusters(centres: np.ndarray, vectors: pa.Array) -> pa.StructArray:
    points = _to_padded_matrix(vectors, centres.shape[1]).astype(np.float64)
    cluster_ids = _nearest_centroid_ids(points, centres)
    return record(
        cluster=cluster_ids,
        distance=np.linalg.norm(points - centres[cluster_ids], axis=1),
    )


def _assign_shard(bounds: np.ndarray) -> Column:
    start, stop = (
        nested_literal(bounds.tolist(), "array<int>")[col("cluster") + offset]
        for offset in (0, 1)
    )
    return (start + pmod(xxhash64("row_number"), stop - start)).cast("int")


def _with_kth_thresholds(
    queries_df: DataFrame, kth_results_df: DataFrame | None
) -> DataFrame:
    """Add each query's current k-th result as a pruning threshold, defaulting to a sentinel that any result beats."""
    if kth_results_df is None:
        return queries_df.withColumns(
            {"floor_score": lit(NO_SCORE), "floor_id": lit(NO_ID)}
        )
    joined_df = queries_df.join(kth_results_df.hint("merge"), "row_number", "left")
    threshold_cols = {
        "floor_score": coalesce("score", lit(NO_SCORE)),
        "floor_id": coalesce("vec_id", lit(NO_ID)),
    }
    return joined_df.withColumns(threshold_cols).select(
        *queries_df.columns, *threshold_cols
    )


def _build_trees(clusters: Clusters, leaf_size: int, batches: Batches) -> Batches:
    schema = pa.schema({"shard": pa.int32(), "piece": pa.int32(), "tree": pa.binary()})
    for shard, shard_batches in group_sorted_batches(batches, "shard"):
        shard_table = pa.Table.from_batches(shard_batches)
        tree_bytes = pickle.dumps(
            BallTree(
                shard_table["id"].to_numpy(),
                clusters.matrix(shard_table["vector"]),
                leaf_size,
            )
        )
        tree_chunks = [
            tree_bytes[start : start + _TREE_CHUNK_BYTES]
            for start in range(0, len(tree_bytes), _TREE_CHUNK_BYTES)
        ]
        yield pa.record_batch(
            [[shard] * len(tree_chunks), range(len(tree_chunks)), tree_chunks],
            schema=schema,
        )


def _search_shards(
    clusters: Clusters, k: int, block_rows: int, batches: Batches
) -> Batches:
    """Search each shard's ball tree. Its serialized chunks must precede its queries. Empty shards have no tree."""
    for _, shard_batches in group_sorted_batches(batches, "shard"):
        tree_chunks, tree = [], None
        for batch in shard_batches:
            tree_chunks += as_list(batch["tree"].drop_null())
            for block in (
                row_slices(block_rows, batch.filter(batch["tree"].is_null()))
                if tree_chunks
                else ()
            ):
                tree = tree or pickle.loads(b"".join(tree_chunks))
                row_numbers = block["row_number"].to_numpy()
                query_ids = block["id"].to_numpy()
                results = TopKResults(
                    k, block["floor_score"].to_numpy(), block["floor_id"].to_numpy()
                )
                tree.search(clusters.matrix(block["vector"]), query_ids, results)
                query_indices, ids, scores = results.newcomers()
                matches = {
                    "row_number": row_numbers[query_indices],
                    "query_id": query_ids[query_indices],
                    "vec_id": ids,
                    "score": scores,
                }
                yield pa.record_batch(matches)


def _make_row_splitter(cells_per_row: int) -> Callable:
    return partial(row_slices, 1 + _MAX_CELLS // cells_per_row)


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to a matrix with ``dim`` columns, zero-padding or truncating each row.

    Truncating a query is safe: no indexed vector is longer than ``dim``, so extra components add 0 to the score.
    """
    vectors = pc.list_slice(vectors, 0, dim)
    components = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dim), components.dtype)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        components
    )
    return matrix
