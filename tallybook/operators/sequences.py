"""Order-dependent operations for skewed data, where a single key's rows may not fit in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    when,
)

from tallybook.operators.constants import nested_literal
from tallybook.operators.joins import get_shuffle_partitions
from tallybook.operators.reshape import union_all
from tallybook.storage.paths import StoragePath
from tallybook.storage.scratch import materialize, stage

# ``monotonically_increasing_id`` stores the row number in this many low bits, and the partition ID in the bits above.
ROW_BITS = 33


def write_with_row_numbers(
    df: DataFrame, output_col: str, path: StoragePath, span_col: str | None = None
) -> tuple[DataFrame, int]:
    """Write ``df`` to ``path``. Return it with 0-based row numbers in ``output_col``, and the next unused number.

    Numbers follow the input order. Each task numbers its own rows as it writes them, so only one count per
    partition is collected, and a task that is retried later reads the same numbers.

    Args:
        span_col: A positive integer column. Each row reserves that many numbers and is assigned the first.
    """
    span = col(span_col) if span_col else lit(1)
    expanded_df = df.withColumn(
        "_step", explode(sequence(lit(1), span)) if span_col else span
    )
    indexed_df = (
        expanded_df.withColumn(output_col, monotonically_increasing_id())
        .filter("_step = 1")
        .drop("_step")
    )
    indexed_df.write.parquet(str(path), compression="zstd")
    stored_df = df.sparkSession.read.schema(indexed_df.schema).parquet(str(path))
    partition_id = shiftright(output_col, ROW_BITS).cast("int")
    counts = dict(stored_df.groupBy(partition_id).agg(F.sum(span)).collect())
    offsets = [
        0,
        *accumulate(counts.get(i, 0) for i in range(max(counts, default=0) + 1)),
    ]
    local_index = col(output_col).bitwiseAND((1 << ROW_BITS) - 1)
    return (
        stored_df.withColumn(
            output_col,
            nested_literal(offsets, "array<long>")[partition_id] + local_index,
        ),
        offsets[-1],
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``.

    Spark also applies the rank-one filter on the map side, so a hot key shuffles only one row per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def with_previous_value(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    value: Column,
    path: StoragePath | None = None,
) -> DataFrame:
    """Add ``previous``, the last non-null ``value`` in the key's preceding rows, and ``place``, an increasing sort ID.

    Range partitioning splits large keys into evenly sized chunks, which are materialized to keep their boundaries
    stable. Each chunk is then seeded with a carry-in row holding the last non-null value of the preceding chunks.

    Args:
        path: Where to materialize the chunks. Defaults to a scratch directory.
    """
    added_cols = {
        "place": monotonically_increasing_id(),
        "_chunk": spark_partition_id(),
        "previous": value,
    }
    indexed_df = df.orderBy(key, *order_by).withColumns(added_cols)
    stored_df = (
        materialize(indexed_df, path) if path else stage(indexed_df, "sequences")
    )

    def lag_non_null(
        input_df: DataFrame, partition_cols: Sequence[str], sort_col: str
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(sort_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return input_df.withColumn(
            "previous", last("previous", ignorenulls=True).over(window)
        )

    has_value = isnotnull("previous")
    last_non_null = max_by("previous", when(has_value, col("place"))).alias("previous")
    carry_in_df = lag_non_null(
        stored_df.groupBy(key, "_chunk").agg(last_non_null), [key], "_chunk"
    ).filter(has_value)
    chunked_df = union_all([stored_df, carry_in_df]).repartitionById(
        get_shuffle_partitions(df), "_chunk"
    )
    return (
        lag_non_null(chunked_df, [key, "_chunk"], "place")
        .filter(isnotnull("place"))
        .drop("_chunk")
    )


def aggregate_preceding_rows(
    df: DataFrame,
    key: str,
    chunk_col: str,
    order_col: str,
    output_col: str,
    value: Column,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Add ``output_col``, the ``agg_func`` of ``value`` over the key's preceding rows, or null if there are none.

    ``df`` must be materialized and split into chunks of bounded size. Rows are ordered by ``chunk_col``, then by the
    non-null ``order_col``. Each chunk is seeded with a carry-in row holding the aggregate of the preceding chunks,
    so ``agg_func`` must be able to re-aggregate its own results, as ``sum``, ``min`` and ``max`` can.
    """

    def add_running_aggregate(
        input_df: DataFrame, partition_cols: Sequence[str], sort_col: str
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(sort_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return input_df.withColumn(output_col, agg_func(output_col).over(window))

    values_df = df.withColumn(output_col, value)
    carry_in_df = add_running_aggregate(
        values_df.groupBy(key, chunk_col).agg(agg_func(output_col).alias(output_col)),
        [key],
        chunk_col,
    )
    return add_running_aggregate(
        union_all([values_df, carry_in_df]), [key, chunk_col], order_col
    ).filter(isnotnull(order_col))


def find_value_changes(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Return ``key``, ``before`` and ``after`` for each change in the non-null ``value_col`` between consecutive rows.

    A key's rows are ordered by ``order_by`` (nulls first), then by ``value_col``. Range partitioning splits large
    keys into evenly sized chunks. Consecutive rows are compared within each chunk, and then only the first
    row of each chunk is regrouped by key to detect changes across chunk boundaries.
    """
    columns = [key, *order_by, value_col]
    chunked_df = (
        df.select(*columns)
        .distinct()
        .repartitionByRange(*columns)
        .withColumn("_chunk", spark_partition_id())
    )

    chunk_window = Window.partitionBy(key, "_chunk").orderBy(*order_by, value_col)
    full_chunk_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidates_df = chunked_df.select(
        key,
        "_chunk",
        lag(value_col).over(chunk_window).alias("before"),
        col(value_col).alias("after"),
        last(value_col).over(full_chunk_window).alias("_chunk_end"),
    ).filter(~col("before").eqNullSafe(col("after")))

    # Rows that already have a previous value stay partitioned by chunk, to avoid skew on hot keys.
    boundary_window = Window.partitionBy(
        key, when(col("before").isNotNull(), col("_chunk"))
    ).orderBy("_chunk")
    before = coalesce("before", lag("_chunk_end").over(boundary_window))
    return candidates_df.select(key, before.alias("before"), "after").filter(
        col("before") != col("after")
    )
