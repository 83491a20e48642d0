"""Test helpers for building input tables and comparing results."""

import io
import re
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from contextlib import redirect_stdout
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from zoneinfo import ZoneInfo

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row
from pyspark.sql.pandas.types import to_arrow_schema

from tallybook import definitions
from tallybook.sources.schemas import INPUT_TABLES
from tallybook.storage.scratch import work_scope

BUSINESS_ZONE = ZoneInfo("America/Los_Angeles")


def utc(local_time: str | None) -> datetime | None:
    """Convert a local ISO timestamp to the naive UTC datetime used in storage. Date-only values default to noon."""
    if local_time is None:
        return None
    timestamp = datetime.fromisoformat(
        local_time if len(local_time) > 10 else f"{local_time} 12:00"
    )
    return timestamp.replace(tzinfo=BUSINESS_ZONE).astimezone(UTC).replace(tzinfo=None)


def order(
    identifier: str,
    subscription: int,
    placed_at: str,
    total: str,
    price: str | None = None,
    **overrides,
) -> dict:
    """Build a settled billing order placed at a local time, with no discount unless ``price`` differs from ``total``."""
    return {
        "order_identifier": identifier,
        "subscription_id": subscription,
        "order_status": "Confirmed",
        "order_ts": utc(placed_at),
        "price": Decimal(price or total),
        "discount": Decimal(price or total) - Decimal(total),
        "total_amt": Decimal(total),
        **overrides,
    }


def change(change_id: int, change_type: str, changed_order: dict) -> dict:
    return {
        "change_id": change_id,
        "change_ts": utc("2026-06-20"),
        "change_type": change_type,
        **changed_order,
    }


def write_table(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema=to_arrow_schema(INPUT_TABLES[table])),
        path,
    )


def write_extract(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write an extract with the given rows and return its path. Unspecified tables are written empty."""
    for table in INPUT_TABLES:
        write_table(folder / f"{table}.parquet", table, tables.get(table, ()))
    return str(folder)


def query_reference_result(name: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    return run_duckdb_query(definitions.build_statement(name), data_dir)


def run_duckdb_query(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against an extract and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def row_counts(rows: Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, rounding floats to 8 decimal places to ignore floating-point error."""
    return Counter(
        tuple(round(value, 8) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual_counts, expected_counts = (
        row_counts(rows.collect() if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:5]}\nmissing: {list(expected_counts - actual_counts)[:5]}"


def assert_matches_reference(actual: DataFrame, name: str, data_dir: str) -> None:
    assert_matches_sql(actual, definitions.build_statement(name), data_dir)


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str) -> None:
    columns, rows = run_duckdb_query(statement, data_dir)
    assert actual.columns == columns, f"{actual.columns} != {columns}"
    assert_same_rows(actual, rows)


def find_unused_work_folders(query: Callable[[], DataFrame]) -> list[str]:
    """Return the work folders that a query leaves behind but its result does not read."""
    with work_scope() as work_folders:
        input_files = " ".join(query().inputFiles())
        return [
            str(folder) for folder in work_folders if str(folder) not in input_files
        ]


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the physical plan, ending with the final shuffle."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in exchange_inputs]


def collect_by_key(df: DataFrame, key: str) -> dict[object, Row]:
    return {row[key]: row for row in df.collect()}


def read_files_recursively(folder: Path | str) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }
