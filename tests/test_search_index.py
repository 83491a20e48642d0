"""Compare trigram index lookups with a full-scan search. All test data is synthetic."""

import pytest

from tallybook import cli
from tallybook.rosters import lists
from tallybook.rosters.search_index import BLOCK_BITS, SearchIndex
from tests.awkward_data import NOTES
from tests.support import assert_same_rows

NAMES = [
    *NOTES,
    None,
    "Zoë ÅNGSTRÖM",
    "İstanbul",
    "ΟΔΥΣΣΕΥΣ",
    "Straße",
    "100% a.b",
    "abcXbcd",
    "quick brown fox jumps",
]
SEARCH_TERMS = [
    *(
        "",
        "z",
        "%",
        "sh",
        "ß",
        "🙁",
        "金 🙁",
        "ë å",
        "ångström",
        "İSTANBUL",
        "istanbul",
        "ευς",
        "Σ",
        "abcd",
        "a.b",
    ),
    *(
        "o\nl",
        'QUOTED", ',
        "\\",
        "8#hash",
        "ps",
        "quick brown fox JUMPS",
        "quick brown fix jumps",
        "absent",
    ),
]


@pytest.fixture(scope="module")
def indexed(spark, tmp_path_factory):
    """Return the full-scan results and an index with one row per block, so adjacent rows cannot mask a missed match."""
    roster_df = spark.createDataFrame(
        list(enumerate(NAMES, 1)), "id int, name string"
    ).repartitionById(len(NAMES), "id")
    index = SearchIndex(spark, str(tmp_path_factory.mktemp("index")))
    index.replace(roster_df)
    return lists.search(roster_df, SEARCH_TERMS).collect(), index


@pytest.mark.parametrize("term", SEARCH_TERMS)
@pytest.mark.side_by_side
def test_index_search_matches_full_scan(indexed, term):
    full_scan_rows, index = indexed
    assert_same_rows(
        index.search([term]), [row for row in full_scan_rows if row.term == term]
    )


def test_block_is_skipped_unless_one_row_has_all_trigrams(spark, tmp_path):
    index = SearchIndex(spark, str(tmp_path))
    index.replace(
        spark.range(0, 40_000, numPartitions=4).selectExpr(
            "concat('user-', id, '!') AS name"
        )
    )
    matches_df = index.search(["R-31415!"])
    assert_same_rows(matches_df, [("R-31415!", "user-31415!")])
    metrics = (
        matches_df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics()
    )
    assert metrics.apply("numFiles").value() == 1
    assert metrics.apply("numOutputRows").value() <= 2 << BLOCK_BITS


def test_reindexing_overwrites_index_and_accepts_empty_roster(
    spark, worked_extract, empty_extract, tmp_path, capsys
):
    search_args = ["search", "active_roster", "yearly", "--output", str(tmp_path)]
    assert cli.main(search_args) == 2
    for data_dir, expect_match in {worked_extract: True, empty_extract: False}.items():
        index_args = [
            "--data",
            data_dir,
            "--output",
            str(tmp_path),
            "--report-date",
            "2026-06-18",
        ]
        assert (
            cli.main(["index-roster", "active_roster", *index_args])
            == cli.main(search_args)
            == 0
        )
        assert ("Yearly" in capsys.readouterr().out) == expect_match
