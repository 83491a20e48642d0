"""Many-to-one joins that handle heavily skewed join keys.

Adaptive query execution splits a skewed partition only if both sides of the join come directly from a
shuffle. The lookup side is nearly always an aggregate or another join here, so hot keys are salted
explicitly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    create_map,
    desc,
    explode,
    grouping,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType

BROADCAST_LIMIT_SETTING = "spark.tallybook.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# A key is hot if it alone would fill a quarter of an average shuffle partition and has enough sampled rows
# for a reliable estimate. Keys outside the top 1,000 each account for under 0.1% of the rows.
HOT_KEY_PARTITION_FRACTION = 0.25
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 5
MAX_HOT_KEYS = 1000
# Salts are hash-partitioned, so several per partition are needed for an even distribution.
SALTS_PER_PARTITION = 8
# Maximum row count for which a table's string size is measured row by row.
MAX_MEASURED_ROWS = 10_000

_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampNTZType)
_BYTES_PER_FIELD = 8
_BYTES_PER_ENTRY = 32
_SALT_COLUMN = "_salt"

# Maps each hot key value to its salt count.
HotKeys = Mapping[Hashable, int]


def find_hot_keys(rows: DataFrame, key: str) -> HotKeys:
    """Return the hot values of ``key``, including null, with salt counts proportional to their frequency.

    Frequencies are estimated from a seeded sample of the key column. They affect only partitioning, never
    the join result. A key's salt count is capped at its sampled row count, so replication stays within
    about 1% of the input rows regardless of the number of partitions.
    """
    sampled = rows.select(key).sample(fraction=SAMPLE_FRACTION, seed=0)
    counts = sampled.rollup(key).agg(
        F.count("*").alias("_rows"), grouping(key).alias("_is_total")
    )
    top_counts = (
        counts.orderBy(desc("_is_total"), desc("_rows"), key)
        .limit(1 + MAX_HOT_KEYS)
        .collect()
    )
    if not top_counts:
        return {}
    total, *key_counts = top_counts
    rows_per_partition = total["_rows"] / get_shuffle_partitions(rows)
    threshold = max(MIN_SAMPLED_ROWS, HOT_KEY_PARTITION_FRACTION * rows_per_partition)
    rows_per_salt = max(1, rows_per_partition / SALTS_PER_PARTITION)
    return {
        row[key]: math.ceil(row["_rows"] / rows_per_salt)
        for row in key_counts
        if row["_rows"] >= threshold
    }


def fits_in_memory(table: DataFrame, max_rows: float) -> bool:
    """Return whether a hash table of ``max_rows`` rows of ``table`` is guaranteed to fit the broadcast limit.

    Always false with variable-width columns such as strings, because a row count does not bound their size.
    """
    is_fixed_width = all(
        isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in table.schema
    )
    return is_fixed_width and _is_within_broadcast_limit(table, max_rows)


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a materialized table, including its strings, is small enough to broadcast.

    Tables with more than ``MAX_MEASURED_ROWS`` rows are rejected without a full scan.
    """
    row_text = concat_ws("", *(col(name).cast("string") for name in table.columns))
    row_sizes = [
        size
        for (size,) in table.select(octet_length(row_text)).take(MAX_MEASURED_ROWS + 1)
    ]
    return len(row_sizes) <= MAX_MEASURED_ROWS and _is_within_broadcast_limit(
        table, len(row_sizes), sum(row_sizes)
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    hot_keys: HotKeys,
    spread_by: Sequence[str],
    strategy: str = "merge",
) -> DataFrame:
    """Shuffle-join ``rows`` to ``table``, salting the hot values of ``on[0]``.

    Only the ``table`` rows with hot keys are replicated. The salt is a deterministic hash of the
    ``spread_by`` columns, so a retried task sends every row to the same partition.

    The join ``strategy`` is always hinted. Spark's size estimates ignore the replication and use a scan's
    compressed size, so without a hint it might broadcast either side.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a salted join copies its right side, so it cannot be of type {how!r}"
        )
    if not hot_keys:
        return rows.join(table.hint(strategy), list(on), how)
    num_salts = _salt_count(col(on[0]), hot_keys)
    replicated = _replicate_per_salt(table.filter(isnotnull(on[0])), num_salts)
    return (
        _add_salt(rows, num_salts, spread_by)
        .join(replicated.hint(strategy), [*on, _SALT_COLUMN], how)
        .drop(_SALT_COLUMN)
    )


def salted_right_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    has_match_col: str,
    *,
    hot_keys: HotKeys,
    spread_by: Sequence[str],
) -> DataFrame:
    """Perform a salted right outer join, keeping the unmatched rows of ``table``.

    A key can be unmatched for one salt and matched for another, so ``table`` must flag the keys that
    have a match in the boolean column named by ``has_match_col``.
    """
    num_salts = _salt_count(col(key), hot_keys)
    salted = _add_salt(rows.withColumn("_is_row", lit(True)), num_salts, spread_by)
    replicated = _replicate_per_salt(
        table, when(col(has_match_col), num_salts).otherwise(1)
    )
    joined = salted.join(replicated.hint("merge"), [key, _SALT_COLUMN], "right")
    return joined.filter(col("_is_row") | ~col(has_match_col)).drop(
        _SALT_COLUMN, "_is_row", has_match_col
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    max_table_rows: int | None = None,
    hot_keys: Callable[[], HotKeys] | None = None,
) -> DataFrame:
    """Join ``rows`` to the lookup ``table``, which must have one row per ``key``.

    The table is broadcast if ``max_table_rows`` guarantees that it fits in memory. Otherwise the join is
    salted, and uses a shuffle hash join to avoid sorting ``rows`` if each partition of the table fits.

    Args:
        spread_by: Columns hashed to compute the salt. They should distinguish rows with the same key.
        max_table_rows: A known upper bound on the row count of ``table``.
        hot_keys: Returns the keys to salt, if they are known or cheaper to find than by sampling ``rows``.
    """
    max_rows = math.inf if max_table_rows is None else max_table_rows
    if fits_in_memory(table, max_rows):
        return rows.join(broadcast(table), key, how)
    strategy = (
        "shuffle_hash"
        if fits_in_memory(table, max_rows / get_shuffle_partitions(rows))
        else "merge"
    )
    resolved_hot_keys = hot_keys() if hot_keys else find_hot_keys(rows, key)
    return salted_join(
        rows,
        table,
        [key],
        how,
        hot_keys=resolved_hot_keys,
        spread_by=spread_by,
        strategy=strategy,
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _salt_count(key: Column, hot_keys: HotKeys) -> Column:
    """Return the salt count for ``key``. The ``isin`` check lets non-hot keys skip the map lookup."""
    num_salts = when(key.isNull(), hot_keys.get(None, 1))
    if non_null_keys := {
        value: count for value, count in hot_keys.items() if value is not None
    }:
        num_salts = num_salts.when(
            key.isin(*non_null_keys),
            create_map(*map(lit, chain(*non_null_keys.items())))[key],
        )
    return num_salts.otherwise(1)


def _add_salt(
    rows: DataFrame, num_salts: Column, spread_by: Sequence[str]
) -> DataFrame:
    return rows.withColumn(
        _SALT_COLUMN, pmod(xxhash64(*spread_by), num_salts).cast("int")
    )


def _replicate_per_salt(table: DataFrame, num_salts: Column) -> DataFrame:
    return table.withColumn(_SALT_COLUMN, explode(sequence(lit(0), num_salts - 1)))


def _is_within_broadcast_limit(
    table: DataFrame, rows: float, text_bytes: int = 0
) -> bool:
    limit_bytes = int(
        table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )
    return (
        rows * (_BYTES_PER_ENTRY + _BYTES_PER_FIELD * len(table.columns)) + text_bytes
        <= limit_bytes
    )
