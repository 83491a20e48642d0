"""Splittable reader for CSV files with multiline fields, so that many tasks can read one file in parallel.

Spark's CSV reader assigns such a file to a single task, because a task that starts mid-file cannot know whether it
is inside quotes. This module reads files as plain text lines, which Spark can split, and matches each line both as
the start of a record and as the continuation of a quoted field. Each line thus resets, preserves or toggles the
quote state. Running aggregates over these flags resolve every line's actual state and group lines into records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    explode,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    replace,
    rtrim,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from tallybook.operators.joins import lookup
from tallybook.operators.pruning import prefilter_by_keys
from tallybook.operators.sequences import aggregate_preceding_rows
from tallybook.storage.paths import StoragePath
from tallybook.storage.scratch import materialize

# Quotes spanning more bytes than this are treated as unbalanced. This is about 500 times a spreadsheet's cell limit.
MAX_RECORD_BYTES = 16 << 20
# Record sort key: the file, the byte offset of the input split, and a monotonically increasing ID.
RECORD_ORDER_COLUMNS = ("file_key", "block", "position")

# The content of a quoted field (inner quotes are doubled), and a whole field: quoted, unquoted or empty.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",][^,]*+|)'
# The first, middle and last lines of a multiline record: ending inside quotes, starting and ending inside quotes,
# and starting inside quotes and completing the record.
_OPENS_QUOTE_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
_CONTINUES_QUOTE_PATTERN = rf'\A{_QUOTED_CONTENT_PATTERN}(?:",(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN})?\z'
_CLOSES_QUOTE_PATTERN = rf'\A{_QUOTED_CONTENT_PATTERN}"(?:,{_FIELD_PATTERN})*+\z'
_LINE_PATTERN = r"[^\r\n]*+(?:\r\n?|\n)"


def read_records(
    path: str, scratch: StoragePath, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the raw text of each ``record``, without its line ending, from a file or recursively from a directory.

    Each row includes its ``file`` and the ``RECORD_ORDER_COLUMNS``; ``position`` is unique. Lines may end in LF,
    CRLF or CR, and blank lines between records are skipped. If a quote is not validly closed within
    ``max_record_bytes``, each line it would enclose becomes a separate record, so no text is lost.
    Invalid UTF-8 bytes are replaced with U+FFFD. A non-splittable file, such as gzip, is read by a single task.

    The returned DataFrame depends on intermediate tables written under ``scratch``.
    """
    lines = materialize(_read_lines(path, scratch), scratch / "lines")
    files_with_open_quotes = materialize(
        lines.filter("opens").select("file_key").distinct(), scratch / "open-files"
    )
    if not files_with_open_quotes.isEmpty():
        candidate_lines = prefilter_by_keys(lines, files_with_open_quotes, "file_key")
        lines = _merge_multiline_records(
            lines,
            _find_multiline_record_lines(candidate_lines, scratch, max_record_bytes),
        )
    return lines.select(
        "file", *RECORD_ORDER_COLUMNS, _strip_line_ending("line").alias("record")
    ).filter("record != ''")


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, stopping before the first field with malformed quoting."""
    return regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )


def cell_of(field: Column) -> Column:
    """Unquote a raw field. An unquoted empty field becomes null; a quoted one becomes an empty string."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).when(field != "", field)


def _read_lines(path: str, scratch: StoragePath) -> DataFrame:
    """Read each ``line`` with its line ending. ``opens`` flags lines that leave a quote open if they start a record."""
    raw_df = scratch.spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    text = concat(make_valid_utf8("value"), lit("\n"))
    parts = when(
        text.contains("\r"), regexp_extract_all(text, lit(_LINE_PATTERN), 0)
    ).otherwise(array(text))
    file = col("_metadata.file_path").alias("file")
    block = col("_metadata.file_block_start").alias("block")
    return raw_df.select(file, block, explode(parts).alias("line")).withColumns(
        {
            "file_key": xxhash64("file"),
            "position": monotonically_increasing_id(),
            "opens": col("line").contains('"')
            & col("line").rlike(_OPENS_QUOTE_PATTERN),
        }
    )


def _find_multiline_record_lines(
    lines: DataFrame, scratch: StoragePath, max_record_bytes: int
) -> DataFrame:
    """Return the ``position`` of each line in a multiline record, with the first line's position as ``start``."""

    def add_running_aggregate(
        df: DataFrame, name: str, sql_expr: str, agg_fn: Callable[[str], Column]
    ) -> DataFrame:
        return materialize(
            aggregate_preceding_rows(
                df, *RECORD_ORDER_COLUMNS, name, expr(sql_expr), agg_fn
            ),
            scratch / name,
        )

    flags = lines.select(
        *RECORD_ORDER_COLUMNS,
        "opens",
        col("line").rlike(_CONTINUES_QUOTE_PATTERN).alias("goes_on"),
        _strip_line_ending("line").rlike(_CLOSES_QUOTE_PATTERN).alias("closes"),
        octet_length("line").alias("size"),
    )
    # A line that can neither continue nor close a quoted field starts a record, regardless of the previous state.
    toggles_state = "opens AND closes"
    preserves_state = "goes_on AND NOT opens"
    toggle_counts = add_running_aggregate(
        materialize(flags, scratch / "flags"), "flips", f"int({toggles_state})", F.sum
    ).fillna({"flips": 0})
    state_reset_expr = f"if({toggles_state} OR {preserves_state}, NULL, struct(block, position, int(opens) + flips AS parity))"
    quote_states = add_running_aggregate(
        toggle_counts, "settled", state_reset_expr, F.max
    ).selectExpr(
        *flags.columns,
        "(coalesce(settled.parity, 0) + flips) % 2 = 1 AND (goes_on OR closes) AS is_inner",
    )
    record_start_expr = "if(is_inner, NULL, struct(block, position))"
    quoted_lines = add_running_aggregate(
        quote_states.filter("is_inner OR opens"), "opening", record_start_expr, F.max
    )
    quoted_lines = quoted_lines.withColumn(
        "start", expr("if(is_inner, opening.position, position)")
    )

    is_valid_record = expr("bool_or(is_inner AND closes)") & (
        F.sum("size") <= max_record_bytes
    )
    record_starts = (
        quoted_lines.groupBy("start")
        .agg(is_valid_record.alias("is_record"))
        .filter("is_record")
        .select("start")
    )
    record_lines = lookup(
        quoted_lines, record_starts, "start", "left_semi", spread_by=["position"]
    )
    return materialize(record_lines.select("position", "start"), scratch / "spanning")


def _merge_multiline_records(lines: DataFrame, record_lines: DataFrame) -> DataFrame:
    """Concatenate the lines of each multiline record into one row at the position of its first line."""
    joined = lookup(
        lines,
        record_lines,
        "position",
        "left",
        spread_by=[],
        max_table_rows=record_lines.count(),
        hot_keys=dict,
    )
    sorted_lines = sort_array(collect_list(struct("block", "position", "line"))).alias(
        "lines"
    )
    grouped = (
        joined.filter(isnotnull("start"))
        .groupBy("file", "file_key", "start")
        .agg(sorted_lines)
    )
    merged = grouped.selectExpr(
        "file", "file_key", "lines[0].block", "start", "concat_ws('', lines.line)"
    )
    return (
        joined.filter(isnull("start"))
        .select("file", *RECORD_ORDER_COLUMNS, "line")
        .union(merged)
    )


def _strip_line_ending(column_name: str) -> Column:
    return rtrim(column_name, lit("\r\n"))
