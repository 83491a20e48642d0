"""Helpers for reshaping DataFrames: union, explode, pivot and unpivot."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def explode_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator expression that emits one row per mapping. All mappings must have the same column names."""
    return inline(array(*(struct(*alias_columns(row)) for row in rows)))


def tag_matches(
    df: DataFrame, label_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return each row once per matching condition, labelled in ``label_col``, using a single scan."""
    labels = array(*(when(condition, label) for label, condition in conditions.items()))
    return df.select(
        explode(labels.cast("array<string>")).alias(label_col), "*"
    ).filter(col(label_col).isNotNull())


def melt(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str], value_type: str
) -> DataFrame:
    """Unpivot the metric columns into ``metric`` and ``value``, one row per key and metric. Null values are kept."""
    value_cols = [col(metric).cast(value_type).alias(metric) for metric in metrics]
    return df.select(*keys, *value_cols).unpivot(
        list(keys), list(metrics), "metric", "value"
    )


def pivot_labels(
    df: DataFrame, keys: Sequence[str], label_col: str, labels: Sequence[str]
) -> DataFrame:
    """Pivot ``value`` into one column for each of ``labels``, with one row per key.

    Assumes at most one row per key and label, so it needs one aggregation where ``pivot`` would plan two.
    """
    pivot_cols = [
        F.max(when(col(label_col) == label, col("value"))).alias(label)
        for label in labels
    ]
    return df.groupBy(*keys).agg(*pivot_cols)


def position_in(value: Column | str, order: Sequence[str]) -> Column:
    """Return the 1-based position of ``value`` in ``order``."""
    value = col(value) if isinstance(value, str) else value
    return array_position(lit(list(order)), value).cast("int")
