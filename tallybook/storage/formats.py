"""Readers and writers with CSV and JSON options that round-trip arbitrary text losslessly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import DoubleType, FloatType, StructType

# RFC 4180: quotes are doubled rather than backslash-escaped, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": True}
JSON_OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}


def write_csv(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> None:
    """Write CSV with a header and every field quoted. Nulls become empty fields."""
    writer = nullify_non_finite(rows).write.partitionBy(*partition_by)
    writer.options(**_CSV_OPTIONS, quoteAll=True, lineSep="\n").csv(
        path, compression=compression
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by ``write_csv``. An explicit line separator preserves carriage returns inside values."""
    reader = spark.read.schema(schema).options(
        **CSV_READ_OPTIONS, lineSep="\n", mode="FAILFAST"
    )
    return reader.csv(path).select(*schema.names)


def write_json(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> None:
    """Write one JSON record per line, with missing values as explicit nulls."""
    nullify_non_finite(rows).write.partitionBy(*partition_by).options(
        **JSON_OPTIONS
    ).json(path, compression=compression)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .options(**JSON_OPTIONS, mode="FAILFAST")
        .json(path)
        .select(*schema.names)
    )


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> None:
    rows.write.partitionBy(*partition_by).parquet(path, compression=compression)


def nullify_non_finite(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null; Spark would export them as strings that downstream consumers don't expect."""
    float_columns = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, (FloatType, DoubleType))
    ]
    return rows.withColumns(
        {name: when(F.abs(name) < float("inf"), col(name)) for name in float_columns}
    )


WRITERS = {"parquet": write_parquet, "csv": write_csv, "json": write_json}
