"""Tests for loading folders of saved ledger files. All files are synthetic, and some are deliberately corrupted."""

import gzip
import random
from datetime import date

import pytest

from tallybook import cli
from tallybook.sources.ledger_folder import FolderLoad
from tests.awkward_data import NOTES
from tests.support import assert_same_rows

FILE_NAME_EXPR = "substring_index(file, '/', -1)"


@pytest.fixture
def load(spark, tmp_path):
    def load_files(files: dict[str, bytes]) -> FolderLoad:
        (tmp_path / "saved" / "deeper").mkdir(parents=True)
        for name, content in files.items():
            (tmp_path / "saved" / name).write_bytes(content)
        assert (
            cli.main(
                ["load-ledgers", str(tmp_path / "saved"), "--output", str(tmp_path)]
            )
            == 0
        )
        return FolderLoad(spark, str(tmp_path / "ledger"))

    return load_files


def test_malformed_records_are_quarantined_verbatim_without_failing_load(load):
    malformed_records = {
        ' "a" ': "too_few_fields",
        '"b","two\nlines",""': "too_many_fields",
        '"c"x,2': "bad_quotes",
    }
    lines = [
        "order_identifier,user_id",
        "first,1",
        *malformed_records,
        '5" disk,2',
        '"cut off',
    ]
    result = load(
        {"orders.csv": "\n".join(lines).encode(), "notes.txt": b"Exported on Monday\n"}
    )
    assert_same_rows(
        result.ledger().select("order_identifier", "user_id"),
        [("first", 1), ('5" disk', 2)],
    )
    assert_same_rows(
        result.quarantine().selectExpr(FILE_NAME_EXPR, "record_no", "record", "reason"),
        [
            *(
                ("orders.csv", record_no, *record_and_reason)
                for record_no, record_and_reason in enumerate(
                    malformed_records.items(), 2
                )
            ),
            ("orders.csv", 6, '"cut off', "bad_quotes"),
            ("notes.txt", 0, "Exported on Monday", "not_a_ledger"),
        ],
    )


def test_unclosed_quote_quarantines_only_its_own_line(load):
    result = load(
        {
            "bare.csv": b'order_identifier,user_id\r\n"a,1\r\nb,2\r\n\r\nc,3\r\n',
            "quoted.csv": b'"order_identifier","user_id"\n"d","4\n"e","5"\n"f","6"\n',
        }
    )
    assert_same_rows(
        result.quarantine().select("record_no", "record"), [(1, '"a,1'), (1, '"d","4')]
    )
    assert_same_rows(
        result.ledger().select("order_identifier", "user_id"),
        [("b", 2), ("c", 3), ("e", 5), ("f", 6)],
    )


def test_arbitrary_text_round_trips_in_files_larger_than_read_buffer(load):
    rng = random.Random(0)
    files = {}
    valid_rows = []
    malformed_rows = []
    sample_values = [
        *NOTES,
        None,
        '"',
        '""',
        ",",
        '","',
        "\n",
        "\n\n",
        "\r",
        " ",
        "x" * 700,
    ]
    for name, line_ending in {"unix.csv": "\n", "windows.csv": "\r\n"}.items():
        lines = ["order_identifier,city,state"]
        for _ in range(15_000):
            fields = tuple(rng.choices(sample_values, k=rng.choice([3, 3, 3, 2, 4])))
            line = ",".join(
                "" if field is None else '"' + field.replace('"', '""') + '"'
                for field in fields
            )
            lines.append(line)
            (valid_rows if len(fields) == 3 else malformed_rows).append(
                fields if len(fields) == 3 else (line,)
            )
        files[name] = "".join(line + line_ending for line in lines).encode()
    result = load(files)
    assert_same_rows(result.quarantine().select("record"), malformed_rows)
    assert_same_rows(
        result.ledger().select("order_identifier", "city", "state"), valid_rows
    )


def test_file_split_across_tasks_preserves_header_and_record_numbers(
    load, cut_csv_files
):
    cut_csv_files(700)
    records = {
        record_no: f'"order\n{record_no}",{record_no}' + ",x" * (record_no % 37 == 0)
        for record_no in range(1, 500)
    }
    result = load(
        {
            "large.csv": "\n\n".join(
                ["\n" * 1500 + "order_identifier,user_id", *records.values()]
            ).encode()
        }
    )
    valid_rows = [
        (f"order\n{record_no}", record_no) for record_no in records if record_no % 37
    ]
    assert_same_rows(result.ledger().select("order_identifier", "user_id"), valid_rows)
    malformed_rows = [
        (record_no, record)
        for record_no, record in records.items()
        if record_no % 37 == 0
    ]
    assert_same_rows(result.quarantine().select("record_no", "record"), malformed_rows)


def test_empty_folder_loads_nothing_and_missing_folder_fails(load, tmp_path, caplog):
    result = load({})
    assert result.ledger().isEmpty() and result.files().isEmpty()
    assert (
        cli.main(["load-ledgers", str(tmp_path / "absent"), "--output", str(tmp_path)])
        == 2
    )
    assert "folder of saved ledgers not found" in caplog.text
