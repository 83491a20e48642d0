"""Helpers for exactly-once aggregation despite duplicate deliveries and replayed batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, current_timestamp, lit

from tallybook.operators.reshape import union_all
from tallybook.storage.tables import Table


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it. Requires update output mode.

    A streaming ``dropDuplicates`` shuffles every duplicate of a row to the same task, whereas an aggregation
    combines duplicates on the map side first. ``current_timestamp`` identifies the micro-batch: it is
    constant across the batch's rows and does not change on replay.

    Every distinct row stays in the state store, so pass only narrow columns such as an ID or a digest.
    """
    grouped = stream_df.withColumn("_batch", current_timestamp()).groupBy(
        *stream_df.columns
    )
    return (
        grouped.agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def add_to_totals(
    table: Table, increments: DataFrame, key_columns: Sequence[str], tag: str
) -> None:
    """Add ``increments`` to the non-key columns of a small totals table and commit the result with ``tag``."""
    sum_exprs = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in table.schema.names
        if name not in key_columns
    )
    table.replace(
        union_all([table.read(), increments]).groupBy(*key_columns).agg(*sum_exprs),
        tag=tag,
    )
