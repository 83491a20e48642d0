"""Reader for a source extract: a directory with one Parquet file or directory, ``<table>.parquet``, per input table."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterable
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from tallybook.sources.schemas import EXTRACT_TABLES, INPUT_TABLES
from tallybook.storage.paths import StoragePath


class Extract:
    """Reads input tables by name, as in ``extract["plans"]``, with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = StoragePath(spark, folder)

    def path(self, table: str) -> StoragePath:
        return self.folder / f"{table}.parquet"

    def __contains__(self, table: str) -> bool:
        return self.path(table).exists()

    def __getitem__(self, table: str) -> DataFrame:
        self.validate([table])
        return self.spark.read.schema(INPUT_TABLES[table]).parquet(
            str(self.path(table))
        )

    def require(self, tables: Iterable[str] = EXTRACT_TABLES) -> None:
        """Raise ``FileNotFoundError`` if any of ``tables`` are missing, listing all that are."""
        missing_tables = [table for table in tables if table not in self]
        if missing_tables:
            raise FileNotFoundError(
                f"source tables missing from {self.folder}: {', '.join(missing_tables)}"
            )

    def validate(self, tables: Collection[str] = EXTRACT_TABLES) -> None:
        """Check that the tables exist and have all declared columns, since Spark reads a missing column as null."""
        self.require(tables)
        for table in tables:
            path = self.path(table)
            actual_columns = _read_column_names(
                self.spark, str(path), path.modified_at()
            )
            if missing_columns := [
                name for name in INPUT_TABLES[table].names if name not in actual_columns
            ]:
                raise ValueError(
                    f"source table {table} lacks columns: {', '.join(missing_columns)}"
                )

    def fingerprint(self, tables: Iterable[str] = EXTRACT_TABLES) -> str:
        """Return a hash of file metadata that changes when a table is rewritten or changes size. No data is read."""
        file_stats = [
            (str(self.path(table)), self.path(table).stamp()) for table in tables
        ]
        return hashlib.sha256(repr(file_stats).encode()).hexdigest()


@lru_cache(maxsize=256)
def _read_column_names(
    spark: SparkSession, path: str, modified_at: float
) -> frozenset[str]:
    """Return lowercase column names, cached by modification time because reading a Parquet footer runs a Spark job."""
    return frozenset(name.lower() for name in spark.read.parquet(path).columns)
