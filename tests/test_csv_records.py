"""Tests for reading CSV files split across tasks. All files are synthetic, and most are deliberately malformed."""

import csv
import io
import random
import re

import pytest
from pyspark.sql.functions import col, substring_index, transform

from tallybook.operators import joins
from tallybook.sources.csv_records import cell_of, split_fields, read_records
from tallybook.storage.paths import StoragePath

# State machine for a character-level parser: state -> next state on (quote, comma, any other character).
STATE_TRANSITIONS = {
    "start": ("quoted", "start", "bare"),
    "bare": ("bare", "start", "bare"),
    "quoted": ("closed", "quoted", "quoted"),
    "closed": ("quoted", "start", "wrong"),
    "wrong": ("wrong", "wrong", "wrong"),
}


def advance_parser_state(line: str, state: str) -> str:
    for character in line.rstrip("\r\n"):
        state = STATE_TRANSITIONS[state]['",'.find(character)]
    return state


def reference_records(text: str) -> list[str]:
    """Split the text into records in a single sequential pass."""
    records, pending = [], []
    for line in re.findall(r"[^\r\n]*(?:\r\n?|\n)|[^\r\n]+", text):
        if pending and advance_parser_state(line, "quoted") == "wrong":
            records, pending = records + pending, []
        state = advance_parser_state(line, "quoted" if pending else "start")
        pending.append(line)
        if state != "quoted":
            records, pending = [*records, "".join(pending)], []
    return [
        stripped for record in records + pending if (stripped := record.rstrip("\r\n"))
    ]


@pytest.fixture
def read(spark, cut_csv_files, tmp_path):
    def read_in_blocks(files: dict[str, bytes], block_bytes: int, **limits):
        cut_csv_files(block_bytes)
        (tmp_path / "files").mkdir()
        for name, content in files.items():
            (tmp_path / "files" / name).write_bytes(content)
        records_df = read_records(
            str(tmp_path / "files"), StoragePath(spark, tmp_path / "scratch"), **limits
        )
        return records_df.withColumn("file", substring_index("file", "/", -1)).orderBy(
            "file", "block", "position"
        )

    return read_in_blocks


def test_cells_round_trip_across_block_boundaries(read):
    rng, buffer = random.Random(0), io.StringIO()
    fragments = [
        "\n",
        "\r\n",
        "\r",
        '"',
        ",",
        '","',
        "é返",
        "word",
        "\n" * 40,
        'a,"b"\n',
    ]
    rows = [
        ["".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(3)]
        for _ in range(300)
    ]
    rows[100][1] = "a cell that is longer than three blocks\n" * 100
    csv.writer(buffer).writerows(rows)
    records_df = read({"one.csv": buffer.getvalue().encode("utf-8-sig")}, 1000)
    actual = records_df.select(
        "block", transform(split_fields(col("record")), cell_of)
    ).collect()
    assert [cells for _, cells in actual] == rows
    assert len({block for block, _ in actual}) > 15


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_randomly_quoted_records_match_sequential_parser(
    read, session_settings, broadcast_limit
):
    session_settings({joins.BROADCAST_LIMIT_SETTING: broadcast_limit})
    rng = random.Random(broadcast_limit)
    texts = {
        name: "".join(rng.choices('""",,a\n\n\r', k=4000)) for name in ("a", "b", "c")
    } | {"d": "x\ny,z"}
    actual = (
        read({name: text.encode() for name, text in texts.items()}, 500)
        .select("file", "record")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        (name, record)
        for name, text in texts.items()
        for record in reference_records(text)
    ]


def test_unmatched_quotes_do_not_merge_records_beyond_size_limit(read):
    lines = [
        '"near\nenough",1',
        '"stray,2',
        *(f"sound,{number}" for number in range(100)),
        'stray",3',
        '"last\none",4',
    ]
    assert [
        row.record
        for row in read(
            {"a": "\n".join(lines).encode()}, 400, max_record_bytes=100
        ).collect()
    ] == lines


def test_invalid_utf8_bytes_are_replaced_without_losing_records(read):
    assert [row.record for row in read({"a": b'"caf\xe9",1\r2\r'}, 400).collect()] == [
        '"caf\ufffd",1',
        "2",
    ]
