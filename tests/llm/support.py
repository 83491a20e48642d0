"""Test helpers and edge-case rows that every operator must handle. All texts are synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallybook import definitions

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"


def generate_text(seed: int, num_words: int, alphabet: str = "etaoinshr") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "One",
    "two WORDS",
    "12 345 !?",
    "It's  <|endoftext|>\n\n they'LL\x00 pay $5 & 10% #now | <b>*</b> ",
    "ÉCOLE école\u00a0no\u2003break\x85next\x1c返金 🙁🙁 Привет",
    "same line\nsame line\n \n \nsame line\r\nother",
    "a b c " * 40,
    "x" * 5000,
    " " * 700 + "end" + "\n" * 300,
    generate_text(0, 70_000),
]
# One row per text, followed by duplicate rows, a duplicate key and null keys.
EDGE_CASE_DOCUMENTS = [
    *(
        (doc_id, text, None if doc_id % 3 else "en")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ),
    *[(20, generate_text(1, 60), "en")] * 3,
    (20, generate_text(2, 60), "en"),
    (None, generate_text(1, 60), "en"),
    (None, None, None),
]

# Names that collide with the operators' temporary and output columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    *(
        "row",
        "key",
        "row_number",
        "shard",
        "ids",
        "word",
        "count",
        "first",
        "root",
        "draw",
        "record",
        "suffix",
    ),
    *(
        "fold",
        "score",
        "length",
        "piece",
        "fingerprint",
        "host",
        "kept",
        "slot",
        "_enclosed_row",
        "odd.name",
    ),
)


def add_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("own") for name in COLLIDING_COLUMNS})


def assert_colliding_columns_preserved(rows: list, *output_columns: str) -> None:
    assert rows
    assert {
        name for name in COLLIDING_COLUMNS if any(row[name] != "own" for row in rows)
    } == set(output_columns)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def unpacked(ids: bytes, id_type: str = "<u4") -> list[int]:
    return np.frombuffer(ids, id_type).tolist()


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def query_reference_rows(query_name: str, data_dir: str, table: str) -> list[tuple]:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.execute(definitions.build_statement(query_name)).fetchall()
