"""Predicate pushdown and semi-join filters that prune a large table to the keys in a batch."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import broadcast, col, xxhash64

from tallybook.operators.joins import fits_in_memory

# Maximum number of keys to push down as a filter, which lets Parquet skip non-matching pages of a sorted table.
MAX_PUSHDOWN_KEYS = 200
# For longer IN lists, Parquet pushdown uses only the min/max range.
_MAX_IN_LIST_SIZE = 10


def collect_if_small(df: DataFrame) -> list[Row] | None:
    """Collect all rows, or return None if there are more than ``MAX_PUSHDOWN_KEYS``."""
    rows = df.take(MAX_PUSHDOWN_KEYS + 1)
    return rows if len(rows) <= MAX_PUSHDOWN_KEYS else None


def pushdown_isin(column: str, values: Iterable) -> Column:
    """Build an ``isin`` predicate as a binary search over short IN lists, so every value is pushed down to the scan."""
    key = col(column)
    sorted_values = sorted(set(values) - {None})
    if len(sorted_values) <= _MAX_IN_LIST_SIZE:
        return key.isin(sorted_values)
    lower = sorted_values[: len(sorted_values) // 2]
    upper = sorted_values[len(sorted_values) // 2 :]
    return ((key < upper[0]) & pushdown_isin(column, lower)) | (
        (key >= upper[0]) & pushdown_isin(column, upper)
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df``, without a shuffle, to a superset of the rows whose key is in the materialized ``keys_df``.

    Small key sets are pushed down to the scan. Larger ones are broadcast as hashes if they are guaranteed to fit
    in memory. Otherwise ``df`` is returned unfiltered, so the caller must still join to get the exact result.
    """
    if (keys := collect_if_small(keys_df.select(key))) is not None:
        return df.filter(pushdown_isin(key, (value for (value,) in keys)))
    hashes_df = keys_df.select(xxhash64(key).alias("_wanted"))
    if not fits_in_memory(hashes_df, keys_df.count()):
        return df
    return df.join(broadcast(hashes_df), xxhash64(key) == col("_wanted"), "left_semi")
