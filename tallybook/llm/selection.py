"""Find a table's exact k-th smallest key without a sort or shuffle, using the weighted median of medians.

Each partition reports the median and count of its remaining keys, and the weighted median of those medians is the
pivot. At least half of the remaining keys lie in partitions whose median is at most the pivot, and half of those are
at most their own median. The same holds above the pivot, so each iteration discards at least a quarter of the keys,
whichever side holds the target (Saukas and Song, "Efficient Selection Algorithms on Distributed Memory Computers", 1998).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from tallybook.llm.tasks import Batches, map_batches
from tallybook.storage.scratch import materialize, temporary_folder

# A task with more keys than this splits them into several logical partitions.
MAX_KEYS_PER_PARTITION = 1 << 20
# Rematerialize the remaining keys whenever they shrink by this factor, to keep the total scan cost linear.
_REWRITE_FACTOR = 16
_BELOW, _EQUAL, _ABOVE = range(3)

Key = tuple[int, ...]


class PivotStep(NamedTuple):
    """A pivot and the number of keys remaining when it was chosen."""

    pivot: Key
    remaining: int


def kth_smallest(keys_df: DataFrame, k: int) -> Key:
    """Return the ``k``-th smallest row (1-based) in lexicographic order.

    ``keys_df`` must be materialized and contain only non-null long columns. Duplicate rows are allowed.
    """
    *_, last_step = steps(keys_df, k)
    return last_step.pivot


def steps(keys_df: DataFrame, k: int) -> Iterator[PivotStep]:
    """Yield the pivot of each iteration. The last one is the k-th smallest key.

    A single pass per pivot counts the keys on each side of it and computes the medians of both sides.
    """
    key_cols = keys_df.columns
    medians = _collect_partition_medians(keys_df, lit(_EQUAL))[_EQUAL]
    materialized_count = _size(medians)
    if not 1 <= k <= materialized_count:
        raise ValueError(f"there is no key number {k} among {materialized_count}")
    bound_filters: dict[int, Column] = {}
    with temporary_folder(keys_df.sparkSession, "selection") as temp_dir:
        while True:
            remaining_df, remaining_count = keys_df, _size(medians)
            for condition in bound_filters.values():
                remaining_df = remaining_df.filter(condition)
            if remaining_count * _REWRITE_FACTOR <= materialized_count:
                materialized_df = materialize(
                    remaining_df, temp_dir / str(remaining_count)
                )
                keys_df = remaining_df = materialized_df.coalesce(
                    1 + remaining_count * _REWRITE_FACTOR // MAX_KEYS_PER_PARTITION
                )
                bound_filters, materialized_count = {}, remaining_count

            pivot = _weighted_median(medians)
            yield PivotStep(pivot, remaining_count)
            medians_by_side = _collect_partition_medians(
                remaining_df, _side(key_cols, pivot)
            )
            below_count, equal_count = _size(medians_by_side[_BELOW]), _size(
                medians_by_side[_EQUAL]
            )
            if below_count < k <= below_count + equal_count:
                return
            side, k = (
                (_BELOW, k)
                if k <= below_count
                else (_ABOVE, k - below_count - equal_count)
            )
            bound_filters[side], medians = (
                _side(key_cols, pivot) == side,
                medians_by_side[side],
            )


def is_key_at_most(key_cols: Sequence[str], key: Key) -> Column:
    """Return a predicate that is true where ``key_cols`` are lexicographically less than or equal to ``key``."""
    return _side(key_cols, key) != _ABOVE


def _side(key_cols: Sequence[str], key: Key) -> Column:
    when_clauses = (
        f"WHEN `{name}` != {value}L THEN if(`{name}` < {value}L, {_BELOW}, {_ABOVE})"
        for name, value in zip(key_cols, key)
    )
    return expr(f"CASE {' '.join(when_clauses)} ELSE {_EQUAL} END")


def _collect_partition_medians(
    keys_df: DataFrame, side: Column
) -> list[list[tuple[Key, int]]]:
    """Collect each partition's median and key count, grouped by side of the pivot."""
    schema = "side long, median array<long>, size long"
    partition_stats = map_batches(
        keys_df.select(side.alias("_side"), "*"),
        partial(_compute_partition_medians, MAX_KEYS_PER_PARTITION),
        schema,
    ).collect()
    return [
        [
            (tuple(row.median), row.size)
            for row in partition_stats
            if row.side == side_id
        ]
        for side_id in (_BELOW, _EQUAL, _ABOVE)
    ]


def _size(medians: list[tuple[Key, int]]) -> int:
    return sum(size for _, size in medians)


def _weighted_median(medians: list[tuple[Key, int]]) -> Key:
    sorted_medians, sizes = zip(*sorted(medians))
    total = sum(sizes)
    return next(
        key
        for key, cumulative_size in zip(sorted_medians, accumulate(sizes))
        if 2 * cumulative_size >= total
    )


def _compute_partition_medians(partition_keys: int, batches: Batches) -> Batches:
    for table in _buffer_partitions(partition_keys, batches):
        sides, *columns = (column.to_numpy() for column in table.columns)
        for side in np.unique(sides).tolist():
            keys = np.stack([column[sides == side] for column in columns])
            yield pa.record_batch(
                {
                    "side": [side],
                    "median": [_lexicographic_median(keys)],
                    "size": [keys.shape[1]],
                }
            )


def _buffer_partitions(partition_keys: int, batches: Batches) -> Iterator[pa.Table]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= partition_keys:
            yield pa.Table.from_batches(pending)
            pending = []
    if pending:
        yield pa.Table.from_batches(pending)


def _lexicographic_median(keys: np.ndarray) -> list[int]:
    """Return the median key of a matrix with one key per column, selecting one field at a time in linear time."""
    median_index = (keys.shape[1] - 1) // 2
    for field in range(len(keys)):
        value = np.partition(keys[field], median_index)[median_index]
        median_index -= np.count_nonzero(keys[field] < value)
        keys = keys[:, keys[field] == value]
    return keys[:, 0].tolist()
