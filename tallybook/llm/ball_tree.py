"""Batched branch-and-bound maximum inner-product search over one shard's integer vectors.

Uses the bound from Ram and Gray, "Maximum Inner-Product Search Using Cone Trees" (2012): no vector in a
ball scores higher than the centre's score plus the radius times the query norm.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NO_SCORE = np.iinfo(np.int64).min + 1
NO_ID = np.iinfo(np.int64).max
# Sentinels for scores that overflow int64.
TOO_LOW = NO_SCORE + 1
TOO_HIGH = np.iinfo(np.int64).max

# Bounds are computed in floating point, so each radius is padded by far more than any rounding error.
_RADIUS_TOLERANCE = 1e-9
_EXACT_IN_FLOAT, _EXACT_IN_LONG = 2.0**52, 2.0**62


@dataclass(frozen=True)
class _BallNode:
    centre: np.ndarray
    radius: float
    members: np.ndarray
    children: tuple[_BallNode, ...]


def pad_radii(radii: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return radii + _RADIUS_TOLERANCE * (radii + np.linalg.norm(centres, axis=-1))


class TopKResults:
    """The running top ``k`` results per query, ordered by score descending, then id ascending.

    Args:
        floor_scores, floor_ids: Each query's k-th result from other shards. Every slot is initialised with
            it, so only better candidates are accepted and pruning applies from the first step.
    """

    def __init__(self, k: int, floor_scores: np.ndarray, floor_ids: np.ndarray) -> None:
        self.k = k
        self.scores = np.repeat(floor_scores[:, None], k, axis=1)
        self.ids = np.repeat(floor_ids[:, None], k, axis=1)
        self._floor_scores = floor_scores[:, None]
        self._floor_ids = floor_ids[:, None]

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge a score matrix, with one row per query index and one column per id, into the top k."""
        is_candidate = scores >= self.scores[query_indices, -1:]
        if np.count_nonzero(is_candidate) > 2 * self.k * len(query_indices):
            is_candidate &= (
                scores >= np.partition(scores, -self.k, axis=1)[:, [-self.k]]
            )
        rows, columns = np.divmod(np.flatnonzero(is_candidate), len(ids))
        hit_queries = query_indices[rows]
        hit_scores = scores[rows, columns]
        hit_ids = ids[columns]
        is_better = (hit_scores != NO_SCORE) & (
            (hit_scores > self.scores[hit_queries, -1])
            | (hit_ids < self.ids[hit_queries, -1])
        )
        updated = np.unique(hit_queries[is_better])
        hit_queries = np.append(np.repeat(updated, self.k), hit_queries[is_better])
        hit_scores = np.append(self.scores[updated], hit_scores[is_better])
        hit_ids = np.append(self.ids[updated], hit_ids[is_better])
        order = np.lexsort((hit_ids, -hit_scores, hit_queries))
        top_indices = order[
            np.searchsorted(hit_queries[order], updated)[:, None] + np.arange(self.k)
        ]
        self.scores[updated], self.ids[updated] = (
            hit_scores[top_indices],
            hit_ids[top_indices],
        )

    def newcomers(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and score of every current top-k result that ranks above the floor."""
        is_new = (self.scores != self._floor_scores) | (self.ids != self._floor_ids)
        return np.nonzero(is_new)[0], self.ids[is_new], self.scores[is_new]


class BallTree:
    """A ball tree. Nodes are halved along the axis between two distant points, so duplicate vectors split too."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> None:
        self._ids = ids
        self._vectors = vectors
        self._leaf_size = leaf_size
        self._root = self._build(np.arange(len(ids)))

    def search(
        self, queries: np.ndarray, excluded_ids: np.ndarray, top_k: TopKResults
    ) -> int:
        """Update ``top_k`` with each query's best matches and return the number of scores computed.

        Each query visits the child with the higher bound first, and prunes any node whose bound is below
        its current k-th score. Queries that follow the same path are batched into one matrix.
        """
        float_queries = queries.astype(np.float64)
        query_norms = np.linalg.norm(float_queries, axis=1)

        def upper_bound(node: _BallNode, active: np.ndarray) -> np.ndarray:
            return (
                float_queries[active] @ node.centre + query_norms[active] * node.radius
            )

        def visit(node: _BallNode, active: np.ndarray, bounds: np.ndarray) -> int:
            active = active[bounds >= top_k.scores[active, -1]]
            if not len(active):
                return 0
            if not node.children:
                ids = self._ids[node.members]
                max_magnitude = query_norms[active].max() * (
                    np.linalg.norm(node.centre) + node.radius
                )
                scores = _exact_matmul(
                    queries[active], self._vectors[node.members].T, max_magnitude
                )
                scores[excluded_ids[active, None] == ids] = NO_SCORE
                top_k.offer(active, scores, ids)
                return scores.size
            left, right = node.children
            left_bounds = upper_bound(left, active)
            right_bounds = upper_bound(right, active)
            left_first = left_bounds >= right_bounds
            return (
                visit(left, active[left_first], left_bounds[left_first])
                + visit(right, active, right_bounds)
                + visit(left, active[~left_first], left_bounds[~left_first])
            )

        query_indices = np.arange(len(queries))
        return visit(self._root, query_indices, upper_bound(self._root, query_indices))

    def _build(self, members: np.ndarray) -> _BallNode:
        points = self._vectors[members].astype(np.float64)
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        radius = pad_radii(distances.max(), centre)
        if len(members) <= self._leaf_size:
            return _BallNode(centre, radius, members, ())
        left_pivot = points[distances.argmax()]
        right_pivot = points[np.linalg.norm(points - left_pivot, axis=1).argmax()]
        halves = np.array_split(
            members[np.argsort(points @ (right_pivot - left_pivot))], 2
        )
        return _BallNode(centre, radius, members[:0], tuple(map(self._build, halves)))


def _exact_matmul(
    left: np.ndarray, right: np.ndarray, max_magnitude: float
) -> np.ndarray:
    """Multiply integer matrices in the fastest dtype that is exact for sums up to ``max_magnitude``."""
    if max_magnitude < _EXACT_IN_LONG:
        dtype = np.float64 if max_magnitude < _EXACT_IN_FLOAT else np.int64
        return (
            left.astype(dtype, copy=False) @ right.astype(dtype, copy=False)
        ).astype(np.int64)
    to_python_int = np.frompyfunc(int, 1, 1)
    return (
        (to_python_int(left) @ to_python_int(right))
        .clip(TOO_LOW, TOO_HIGH)
        .astype(np.int64)
    )
