"""Compare distinct counts from stored bitmaps with counts computed directly from the orders."""

from datetime import date
from types import SimpleNamespace

from hypothesis import given, settings, strategies
from tallybook.metrics.ranges import BLOCK_SPAN_DAYS, RangeSummary, get_covering_blocks
from tallybook.periods import DAY
from tests.support import assert_same_rows

EPOCH = date(1970, 1, 1)


@settings(deadline=None, database=None, derandomize=True)
@given(first=strategies.integers(-300, 300), length=strategies.integers(-2, 500))
def test_date_range_is_covered_exactly_with_bounded_block_count(first, length):
    blocks = list(
        get_covering_blocks(EPOCH + first * DAY, EPOCH + (first + length - 1) * DAY)
    )
    assert [
        span * block + day for span, block in blocks for day in range(span)
    ] == list(range(first, first + length))
    assert len(blocks) <= 28 + length / BLOCK_SPAN_DAYS[-1]


def test_distinct_counts_are_exact_across_bitmap_pages(spark, tmp_path):
    """IDs span the full 64-bit range. One user has a third of the orders, and some orders have a null user or date."""
    clean_df = spark.range(90_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -9223372036854775808 WHEN id % 50 > 0 THEN xxhash64(id % 70001) END AS user_id",
        "if(id = 5, 9223372036854775807, xxhash64(id % 40009, 1)) AS subscription_id",
        "elt(int(1 + pmod(hash(id), 3)), 'A', 'B', 'C') AS plan_segment",
        "if(id % 97 = 0, NULL, date_from_unix_date(int(pmod(hash(id, 1), 150)) - 70)) AS subscribed_date",
    )
    summary = RangeSummary(spark, str(tmp_path))
    summary.replace(SimpleNamespace(spark=spark, clean=clean_df))
    day_offsets = [
        (-999, 999),
        (-64, 63),
        (3, 3),
        (3, 3),
        (9, 2),
        (500, 600),
        (-71, -9),
        (-13, 77),
        (1, 70),
    ]
    ranges = [(EPOCH + start * DAY, EPOCH + end * DAY) for start, end in day_offsets]

    orders = [tuple(row) for row in clean_df.dropna(subset="subscribed_date").collect()]
    expected = []
    for start, end in set(ranges):
        for segment in ("Overall", "A", "B", "Unsold"):
            rows = [
                row
                for row in orders
                if start <= row[3] <= end and segment in ("Overall", row[2])
            ]
            user_ids, subscription_ids = (
                {row[column] for row in rows} - {None} for column in (0, 1)
            )
            expected.append(
                (start, end, segment, len(user_ids), len(subscription_ids), len(rows))
            )
    counts_df = summary.count(ranges, ["A", "B", "Unsold"])
    assert_same_rows(counts_df, expected)
    assert all(str(tmp_path) in file for file in counts_df.inputFiles())
