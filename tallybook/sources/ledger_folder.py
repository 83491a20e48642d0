"""Load a directory of saved ledger CSV files into one ledger, handling differing layouts and malformed records.

Spark's CSV reader applies one schema to all files. Instead, ``csv_records`` only detects record boundaries and
returns the raw text. The first record of each file is its header. Headers are parsed into a small lookup table of
column indexes, which is joined to the records, so a single job can read files of any number, size and layout.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    min_by,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tallybook.operators.joins import lookup
from tallybook.operators.pruning import prefilter_by_keys
from tallybook.operators.reshape import alias_columns, union_all
from tallybook.operators.sequences import aggregate_preceding_rows
from tallybook.sources.csv_records import (
    RECORD_ORDER_COLUMNS,
    cell_of,
    split_fields,
    read_records,
)
from tallybook.sources.saved_ledger import (
    LEGACY_HEADER_RENAMES,
    REQUIRED_COLUMNS,
    build_derived_columns,
    typed_cell,
)
from tallybook.sources.schemas import LEDGER
from tallybook.storage.paths import StoragePath
from tallybook.storage.scratch import materialize, temporary_folder
from tallybook.storage.tables import Table

log = logging.getLogger(__name__)

# Quarantine reason codes.
NOT_A_LEDGER = "not_a_ledger"
BAD_QUOTES = "bad_quotes"
TOO_FEW_FIELDS = "too_few_fields"
TOO_MANY_FIELDS = "too_many_fields"


class FolderLoad:
    """The ledger, quarantine and file metadata tables from the latest load.

    All three are replaced atomically, and ``path`` can be read as a stored ledger.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = Table(
            spark, path, StructType([*LEDGER, StructField("file", StringType())])
        )

    def ledger(self) -> DataFrame:
        """Return the valid records as typed ledger rows with their source ``file``. Duplicates are kept."""
        return self._table.read()

    def quarantine(self) -> DataFrame:
        """Return the raw text of each malformed ``record``, without its line ending, and the rejection ``reason``.

        ``record_no`` is the record's number within its ``file``, counting the header as 0.
        """
        return self._beside_ledger("quarantine")

    def files(self) -> DataFrame:
        """Return each ``file`` with its ``header`` and the required columns ``missing`` from that header."""
        return self._beside_ledger("files")

    def replace(self, folder: str) -> None:
        """Load a single file, or all files under ``folder`` recursively, warning about missing required columns.

        Values are cast as in ``conform_ledger``, and a missing column is treated as null values. An unquoted empty
        field is null; a quoted one is an empty string. Blank lines and empty files are skipped. If a file's header
        contains no ledger columns, all of its records are quarantined, including the header.
        """
        spark = self._table.spark
        if not StoragePath(spark, folder).exists():
            raise FileNotFoundError(f"folder of saved ledgers not found: {folder}")
        with temporary_folder(
            spark, "ledger-folder"
        ) as scratch, self._table.new_version() as version_path:
            records = read_records(folder, scratch / "records")
            layouts = materialize(_parse_headers(records), scratch / "layouts")
            validated_df = _validate_records(records, layouts)
            _cast_to_ledger_schema(validated_df.filter(isnull("reason"))).write.parquet(
                version_path
            )
            invalid_df = validated_df.filter(isnotnull("reason")).select(
                "file", *RECORD_ORDER_COLUMNS, "reason", "record"
            )
            _add_record_numbers(
                materialize(invalid_df, scratch / "broken"), records
            ).write.parquet(f"{version_path}/_load/quarantine")
            layouts.select("file", "header", "missing").write.parquet(
                f"{version_path}/_load/files"
            )
        for file, _, missing_columns in (
            self.files().filter(size("missing") > 0).toLocalIterator()
        ):
            log.warning(
                "%s lacks columns, which are read as null: %s",
                file,
                ", ".join(missing_columns),
            )
        if quarantined_count := self.quarantine().count():
            log.warning("%d broken records were quarantined", quarantined_count)

    def _beside_ledger(self, name: str) -> DataFrame:
        if not self._table.exists():
            raise FileNotFoundError(
                f"no folder has been loaded into {self._table.path}"
            )
        return self._table.spark.read.parquet(
            f"{self._table.current()[0]}/_load/{name}"
        )


def _parse_headers(records: DataFrame) -> DataFrame:
    """Return one row per file with the zero-based index of each ledger column in its ``header``, or null if absent."""
    block_starts = records.groupBy("file_key", "block").agg(
        F.min("position").alias("position")
    )
    file_starts = (
        block_starts.groupBy("file_key")
        .agg(min_by("position", "block").alias("position"))
        .select("position")
    )
    header_records = lookup(
        records,
        file_starts,
        "position",
        spread_by=[],
        max_table_rows=file_starts.count(),
        hot_keys=dict,
    )
    fields = split_fields(regexp_replace("record", "^\ufeff", ""))
    header = transform(
        fields, lambda field: regexp_replace(cell_of(field), r"^\s+|\s+$", "")
    )

    def find_column_index(name: str) -> Column:
        aliases = [
            name,
            *(old for old, new in LEGACY_HEADER_RENAMES.items() if new == name),
        ]
        return coalesce(
            *(
                expr(f"int(nullif(array_position(header, '{alias}'), 0)) - 1")
                for alias in aliases
            )
        )

    layouts = header_records.select(
        "file",
        "file_key",
        col("position").alias("header_position"),
        header.alias("header"),
    )
    layouts = layouts.withColumns(
        {
            "width": size("header"),
            **{name: find_column_index(name) for name in LEDGER.names},
        }
    )
    missing_columns = (when(isnull(name), name) for name in REQUIRED_COLUMNS)
    return layouts.withColumn("missing", array_compact(array(*missing_columns)))


def _validate_records(records: DataFrame, layouts: DataFrame) -> DataFrame:
    """Add each record's parsed ``fields``, its file's layout and a rejection ``reason`` (null if valid)."""
    column_indexes = layouts.drop("file", "header", "missing")
    joined_df = lookup(
        records,
        column_indexes,
        "file_key",
        spread_by=["position"],
        max_table_rows=layouts.count(),
    )
    # Use a generator expression so that Catalyst does not re-split the record for every reference to its fields.
    parsed_df = joined_df.select(
        "*", explode(array(split_fields(col("record")))).alias("fields")
    )
    is_ledger = coalesce(*LEDGER.names).isNotNull()
    is_header = col("position") == col("header_position")
    reason = (
        when(~is_ledger, NOT_A_LEDGER)
        .when(array_join("fields", ",") != col("record"), BAD_QUOTES)
        .when(size("fields") < col("width"), TOO_FEW_FIELDS)
        .when(size("fields") > col("width"), TOO_MANY_FIELDS)
    )
    return parsed_df.filter(~is_header | ~is_ledger).withColumn("reason", reason)


def _add_record_numbers(invalid_df: DataFrame, records: DataFrame) -> DataFrame:
    """Number each invalid record by counting the preceding records in its file.

    Only the sort keys of the other records are shuffled.
    """
    sort_keys = prefilter_by_keys(
        records, invalid_df.select("file_key").distinct(), "file_key"
    ).select(*RECORD_ORDER_COLUMNS)
    # Sort each invalid record just before its own row in sort_keys, so that it does not count itself.
    combined_df = union_all([invalid_df, sort_keys]).withColumn(
        "position", struct("position", isnull("reason"))
    )
    numbered_df = aggregate_preceding_rows(
        combined_df,
        *RECORD_ORDER_COLUMNS,
        "record_no",
        isnull("reason").cast("long"),
        F.sum,
    )
    return (
        numbered_df.filter(isnotnull("reason"))
        .fillna({"record_no": 0})
        .select("file", "record_no", "reason", "record")
    )


def _cast_to_ledger_schema(valid_df: DataFrame) -> DataFrame:
    derived_columns = build_derived_columns()
    presence_flags = {f"has_{name}": isnotnull(name) for name in derived_columns}
    unquoted_df = valid_df.withColumn("cells", transform("fields", cell_of))
    values_df = unquoted_df.select(
        "file",
        *alias_columns(presence_flags),
        *(get("cells", name).alias(name) for name in LEDGER.names),
    )
    typed_df = values_df.withColumns(
        {name: typed_cell(name, StringType()) for name in LEDGER.names}
    )
    resolved_columns = {
        name: when(col(f"has_{name}"), col(name)).otherwise(column)
        for name, column in derived_columns.items()
    }
    return typed_df.withColumns(resolved_columns).select(*LEDGER.names, "file")
