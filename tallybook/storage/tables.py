"""Versioned outputs with atomic commits.

Overwriting a folder in place exposes partial writes to readers, loses the old data if the job fails,
and is not possible for a job that reads the same table. Instead, every write goes to a new numbered
folder and becomes visible only once an empty commit marker of the same name exists::

    ledger/
        00000001-full/               superseded
        00000002-full/               current snapshot
        00000003-append-batch-0/     committed append to the current snapshot
        00000004-append-batch-1/     uncommitted, ignored by readers
        _commits/00000001-full, 00000002-full, 00000003-append-batch-0

Concurrent writers are not supported. Folders from earlier runs are never deleted; ``superseded``
lists them so that a storage retention policy can clean them up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallybook.storage.paths import StoragePath

_COMMITS_DIR = "_commits"
_VERSION_NAME_PATTERN = re.compile(r"(\d{8})-(full|append)(?:-(.+))?")


@dataclass(frozen=True)
class _Version:
    number: int
    full: bool
    tag: str | None

    @property
    def name(self) -> str:
        return f"{self.number:08d}-{'full' if self.full else 'append'}" + (
            f"-{self.tag}" if self.tag else ""
        )


def _list_versions(folder: StoragePath) -> list[_Version]:
    matches = (_VERSION_NAME_PATTERN.fullmatch(name) for name in folder.names())
    return [
        _Version(int(match[1]), match[2] == "full", match[3])
        for match in matches
        if match
    ]


class VersionedFolder:
    """An output stored as numbered versions, in any file format."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = StoragePath(spark, path)
        self._written: list[_Version] = []

    def exists(self) -> bool:
        return bool(self._committed())

    def has(self, tag: str) -> bool:
        """Return whether a write with this tag was committed, so a retried job or batch can skip it."""
        return tag in self.tags()

    def tags(self) -> list[str]:
        """Return the tags of committed writes, oldest first."""
        return [version.tag for version in self._committed() if version.tag]

    def current(self) -> list[str]:
        """Return the folders to read: the latest full version and any subsequent appends."""
        return [str(self.path / version.name) for version in self._live()]

    def superseded(self) -> list[str]:
        """Return the folders that predate the current snapshot, which new readers will not open."""
        live_versions = self._live()
        old_versions = (
            version
            for version in _list_versions(self.path)
            if live_versions and version.number < live_versions[0].number
        )
        return [str(self.path / version.name) for version in old_versions]

    @contextmanager
    def new_version(
        self, *, full: bool = True, tag: str | None = None
    ) -> Iterator[str]:
        """Yield an unused folder to write to, and commit it if the block succeeds."""
        version = _Version(self.next_number(), full, tag)
        yield str(self.path / version.name)
        (self.path / _COMMITS_DIR / version.name).write_text()
        if full:
            self._remove_own_old_versions()
        self._written.append(version)

    def next_number(self) -> int:
        return 1 + max(
            (
                version.number
                for version in (*_list_versions(self.path), *self._committed())
            ),
            default=0,
        )

    def _committed(self) -> list[_Version]:
        return _list_versions(self.path / _COMMITS_DIR)

    def _live(self) -> list[_Version]:
        committed = self._committed()
        latest_full_number = max(
            (version.number for version in committed if version.full), default=0
        )
        return [
            version for version in committed if version.number >= latest_full_number
        ]

    def _remove_own_old_versions(self) -> None:
        """Delete this writer's old versions to bound storage, keeping the previous snapshot for active readers."""
        previous_full_number = max(
            (version.number for version in self._written if version.full), default=0
        )
        for version in [
            version
            for version in self._written
            if version.number < previous_full_number
        ]:
            (self.path / _COMMITS_DIR / version.name).remove()
            (self.path / version.name).remove()
            self._written.remove(version)


class Table(VersionedFolder):
    """A versioned Parquet table with an explicit schema. Reads as empty until the first write.

    Args:
        options: Parquet writer options used by ``replace``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        options: Mapping | None = None,
    ) -> None:
        super().__init__(spark, path)
        self.schema = schema
        self._options = options or {}

    def read(self) -> DataFrame:
        return self._read(self.current())

    def replace(
        self, df: DataFrame, *, tag: str | None = None, partition_by: Sequence[str] = ()
    ) -> None:
        """Atomically overwrite the table with ``df``, which may be derived from the table itself."""
        extra_columns = [name for name in partition_by if name not in self.schema.names]
        with self.new_version(tag=tag) as folder:
            self._conformed(df, extra_columns).write.options(
                **self._options
            ).partitionBy(*partition_by).parquet(folder)

    def append(self, df: DataFrame, *, tag: str | None = None) -> None:
        with self.new_version(full=False, tag=tag) as folder:
            self._conformed(df).write.parquet(folder)

    def clear(self) -> None:
        self.replace(self._read([]))

    def _conformed(self, df: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
        return df.select(
            *(col(field.name).cast(field.dataType) for field in self.schema),
            *extra_columns,
        )

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(0).select(*null_columns)
        return (
            self.spark.read.schema(self.schema)
            .parquet(*folders)
            .select(*self.schema.names)
        )
