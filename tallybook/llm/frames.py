"""Helpers for adding columns to a caller's DataFrame without column name collisions."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, struct, when, xxhash64

from tallybook.operators.joins import find_hot_keys
from tallybook.operators.reshape import alias_columns

ROW_COLUMN = "row"

# Parquet cannot store an empty struct, so this field is added when there are no columns to nest.
_PLACEHOLDER_FIELD = "_enclosed_row"


def nest_columns(
    rows: DataFrame, without: str | None = None, /, **extra_columns: Column
) -> DataFrame:
    """Nest all columns of ``rows`` except ``without`` in a struct, so ``extra_columns`` cannot collide with them."""
    input_columns = [
        rows[_quote_identifier(name)] for name in rows.columns if name != without
    ] or [lit(True).alias(_PLACEHOLDER_FIELD)]
    return rows.select(
        struct(*input_columns).alias(ROW_COLUMN), *alias_columns(extra_columns)
    )


def unnest_columns(
    nested_df: DataFrame, /, *output_names: str, **computed_columns: Column
) -> DataFrame:
    """Restore the nested columns and append the output columns, which replace nested columns of the same name."""
    replaced_names = {name.lower() for name in (*output_names, *computed_columns)}
    field_names = nested_df.schema[ROW_COLUMN].dataType.names
    retained_names = (
        []
        if field_names == [_PLACEHOLDER_FIELD]
        else [name for name in field_names if name.lower() not in replaced_names]
    )
    return nested_df.select(
        *(col(ROW_COLUMN)[name].alias(name) for name in retained_names),
        *output_names,
        *alias_columns(computed_columns),
    )


def with_struct_fields(rows: DataFrame, struct_column: Column) -> DataFrame:
    """Add each field of ``struct_column`` to ``rows`` as a top-level column."""
    nested_df = nest_columns(rows, record=struct_column).select(ROW_COLUMN, "record.*")
    return unnest_columns(nested_df, *nested_df.columns[1:])


def draw(keys_df: DataFrame, *content_columns: str) -> Column:
    """Return a hash of ``key`` and ``content_columns`` for sharding rows evenly, independent of partitioning.

    Duplicate rows would all hash to the same shard. To avoid that skew, rows whose key is hot in ``keys_df`` are
    salted with their partition ID, so their hashes do depend on partitioning.
    """
    hot_key_hashes = find_hot_keys(
        keys_df.select(xxhash64("key").alias("hashed")), "hashed"
    )
    salts = (
        [when(xxhash64("key").isin(*hot_key_hashes), spark_partition_id())]
        if hot_key_hashes
        else []
    )
    return xxhash64("key", *content_columns, *salts)


def geometric_ranges(count: int, factor: int, first: int = 1) -> Iterator[range]:
    """Split ``range(count)`` into consecutive ranges whose lengths start at ``first`` and grow by ``factor``."""
    start, size = 0, first
    while start < count:
        yield range(start, min(start + size, count))
        start, size = start + size, size * factor


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
