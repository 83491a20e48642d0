"""Exact distinct user and subscription counts for any date range, from stored bitmaps instead of an orders scan.

Distinct counts are not additive across days, but sets can be unioned. For each day and segment, the summary stores
a bitmap of the ids that ordered. Ids may be any 64-bit numbers, so they are first mapped to dense indexes, sorted by
segment and first order. Ids that order together then share bitmaps, and a cohort needs none before its first day.

Aligned 8-day and 64-day rollups are stored as well, so a one-year range reads about twenty bitmaps instead of 365.
Each set is split into pages of 32,768 members that are unioned independently, so no task holds a whole set.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
    collect_list,
    explode,
    expr,
    floor,
    inline,
    isnotnull,
    lit,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from tallybook.functions.conditions import any_of
from tallybook.functions.numbers import sum_counts
from tallybook.ledger.books import Books
from tallybook.operators.constants import (
    constant_table,
    explode_labels,
    explode_records,
)
from tallybook.operators.joins import lookup
from tallybook.operators.reshape import explode_rows, union_all
from tallybook.operators.sequences import write_with_row_numbers
from tallybook.rules import DEFAULT_RULES, OVERALL_SEGMENT
from tallybook.storage.scratch import materialize, temporary_folder
from tallybook.storage.tables import Table

# The lengths of the stored blocks, in days.
BLOCK_SPAN_DAYS = (1, 8, 64)
# Maps each distinct-count metric to the id column it counts.
DISTINCT_ID_COLUMNS = {"unique_users": "user_id", "unique_subs": "subscription_id"}

_BITMAP_FIELDS = "block int, plan_segment string, counted string, page bigint, members binary, orders bigint, span int"
_EPOCH = date(1970, 1, 1)

DayRange = tuple[date, date]


class RangeSummary:
    """A table of pre-aggregated bitmaps. Block ``n`` of a span starts ``n * span`` days after 1970-01-01."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = Table(
            spark, path, StructType.fromDDL(_BITMAP_FIELDS), {"compression": "zstd"}
        )

    def replace(self, books: Books) -> None:
        """Rebuild the summary from all clean orders, overwriting the existing one."""
        with temporary_folder(books.spark, "range-summary") as temp_dir:
            sorted_members = _aggregate_member_days(books.clean).orderBy(
                "counted", array_min("days"), "id"
            )
            members, _ = write_with_row_numbers(
                sorted_members, "number", temp_dir / "members"
            )
            levels = [materialize(_build_daily_bitmaps(members), temp_dir / "1")]
            for span in BLOCK_SPAN_DAYS[1:]:
                levels.append(
                    materialize(
                        _roll_up_bitmaps(levels[-1], span), temp_dir / str(span)
                    )
                )
            self._table.replace(
                union_all(levels).orderBy("span", "block", "counted", "page"),
                partition_by=["span"],
            )

    def count(
        self,
        ranges: Iterable[DayRange],
        segments: Sequence[str] = DEFAULT_RULES.segments,
    ) -> DataFrame:
        """Count distinct users, distinct subscriptions and orders for each distinct range and ``segment``.

        Ranges are inclusive, and those without orders return zeros. 'Overall' deduplicates ids across segments.

        Raises:
            FileNotFoundError: If no summary has been stored, since returning zeros would be incorrect.
        """
        spark = self._table.spark
        if not self._table.exists():
            raise FileNotFoundError(f"no summary has been stored in {self._table.path}")
        requested = [
            {"first_day": first, "last_day": last}
            for first, last in dict.fromkeys(ranges)
        ]
        block_specs = [
            {**bounds, "span": span, "block": block}
            for bounds in requested
            for span, block in get_covering_blocks(**bounds)
        ]
        range_blocks = constant_table(
            spark,
            explode_records(
                block_specs, "first_day: date, last_day: date, span: int, block: int"
            ),
        )
        range_blocks = range_blocks.select("first_day", "last_day", _block_key())
        bitmaps = (
            self._table.read()
            .filter(_block_pruning_filter(block_specs))
            .select("*", _block_key())
        )
        blocks = lookup(
            bitmaps,
            range_blocks,
            "block_key",
            spread_by=["page"],
            max_table_rows=len(block_specs),
        )

        keys = ("first_day", "last_day", "segment")
        segment = explode(array(lit(OVERALL_SEGMENT), "plan_segment"))
        page_counts = (
            blocks.withColumn("segment", segment)
            .filter(col("segment").isin(OVERALL_SEGMENT, *segments))
            .groupBy(*keys, "counted", "page")
            .agg(
                bitmap_count(bitmap_or_agg("members")).alias("members"),
                F.sum("orders").alias("orders"),
            )
        )
        all_ranges = explode_records(requested, "first_day: date, last_day: date")
        grid = constant_table(
            spark, all_ranges, explode_labels("segment", (OVERALL_SEGMENT, *segments))
        )
        distinct_counts = (
            sum_counts("members", col("counted") == name).alias(name)
            for name in DISTINCT_ID_COLUMNS
        )
        order_count = sum_counts("orders", col("counted") == "unique_subs").alias(
            "total_transactions"
        )
        return (
            union_all([page_counts, grid])
            .groupBy(*keys)
            .agg(*distinct_counts, order_count)
        )


def get_covering_blocks(first_day: date, last_day: date) -> Iterator[tuple[int, int]]:
    """Yield ``(span, block)`` for the fewest stored blocks that exactly cover the inclusive date range."""
    day, stop = (first_day - _EPOCH).days, (last_day - _EPOCH).days + 1
    while day < stop:
        span = max(
            span for span in BLOCK_SPAN_DAYS if day % span == 0 and day + span <= stop
        )
        yield span, day // span
        day += span


def _aggregate_member_days(orders: DataFrame) -> DataFrame:
    """Return one row per user and per subscription with its ``days``, an array bounded by dates, not order volume."""
    ids = explode_rows(
        {"counted": lit(name), "id": col(column)}
        for name, column in DISTINCT_ID_COLUMNS.items()
    )
    dated = orders.select(
        "plan_segment", unix_date("subscribed_date").alias("block"), ids
    ).filter("block IS NOT NULL")
    daily = dated.groupBy(*dated.columns).agg(F.count("*").alias("orders"))
    return daily.groupBy("counted", "id").agg(
        collect_list(struct("plan_segment", "block", "orders")).alias("days")
    )


def _build_daily_bitmaps(members: DataFrame) -> DataFrame:
    """Build one-day bitmaps. A null id sets no bit, but its orders are counted. Spark's bitmap inputs are 1-based."""
    page = bitmap_bucket_number(col("number") + 1)
    bit = bitmap_bit_position(col("number") + 1)
    daily = members.select(
        "counted",
        page.alias("page"),
        when(isnotnull("id"), bit).alias("bit"),
        inline("days"),
    )
    return daily.groupBy("block", "plan_segment", "counted", "page").agg(
        bitmap_construct_agg("bit").alias("members"),
        F.sum("orders").alias("orders"),
        lit(1).alias("span"),
    )


def _roll_up_bitmaps(bitmaps: DataFrame, span: int) -> DataFrame:
    block = floor(col("block") * col("span") / span).cast("int").alias("block")
    return bitmaps.groupBy(block, "plan_segment", "counted", "page").agg(
        bitmap_or_agg("members").alias("members"),
        F.sum("orders").alias("orders"),
        lit(span).alias("span"),
    )


def _block_pruning_filter(block_specs: list[dict]) -> Column:
    """Build a min/max predicate on the blocks of each span, so the scan can skip files."""
    blocks = {
        span: [spec["block"] for spec in block_specs if spec["span"] == span]
        for span in BLOCK_SPAN_DAYS
    }
    return any_of(
        expr(f"span = {span} AND block BETWEEN {min(ids)} AND {max(ids)}")
        for span, ids in blocks.items()
        if ids
    )


def _block_key() -> Column:
    return (col("block") * (BLOCK_SPAN_DAYS[-1] + 1) + col("span")).alias("block_key")
