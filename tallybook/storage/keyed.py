"""A merge-on-read table with one row per key, whose upsert cost scales with the update size, not the table size.

An upsert appends the changed rows to an updates table, and reads return the latest revision of each key.
The updates table is stored inside the base version's directory, so replacing the base table discards it in the
same commit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from tallybook.operators.pruning import prefilter_by_keys
from tallybook.operators.sequences import first_per_key
from tallybook.storage.tables import Table

DELETED_COLUMN = "is_deleted"
# Rewrite the base table only when updates exceed this fraction of its rows, which bounds write amplification.
REWRITE_FRACTION = 0.2

_REVISION_COLUMN = "revision"


class KeyedTable:
    """A table with upserts and soft deletes.

    A deleted key keeps a tombstone row flagged ``is_deleted``, so that its version can still be looked up.

    Args:
        fold_after: Number of upserts that may accumulate before they are compacted.
        order_by: Columns to sort by, so that filters on the first of them or on the key can skip most data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        fold_after: int = 20,
        order_by: Sequence[str] = (),
    ) -> None:
        metadata_fields = [
            StructField(DELETED_COLUMN, BooleanType()),
            StructField(_REVISION_COLUMN, LongType()),
        ]
        self._base = Table(
            spark,
            path,
            StructType([*schema, *metadata_fields]),
            _build_key_lookup_options(key) if order_by else None,
        )
        self._order_by = order_by
        self._side_tables: dict[str, Table] = {}
        self._key = key
        self._fold_after = fold_after

    def exists(self) -> bool:
        return self._base.exists()

    def read(self) -> DataFrame:
        return (
            self.read_with_deleted().filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN)
        )

    def read_with_deleted(self) -> DataFrame:
        df = self._base.read()
        updates_table = self._updates()
        if updates_table.exists():
            updates_df = updates_table.read()
            df = df.join(
                updates_df.select(self._key), self._key, "left_anti"
            ).unionByName(self._newest(updates_df))
        return df.drop(_REVISION_COLUMN)

    def read_narrowed(self, keys_df: DataFrame, column: str) -> DataFrame:
        """Return ``prefilter_by_keys(self.read(), keys_df, column)``, filtering before superseded rows are removed.

        Spark does not reorder these two joins itself, and would shuffle the whole table to find a few rows.
        """
        base_df = self._base.read()
        updates_table = self._updates()
        if updates_table.exists():
            updates_df = updates_table.read()
            latest_df = self._newest(updates_df).withColumn("_is_base", lit(False))
            filtered_df = prefilter_by_keys(
                base_df.withColumn("_is_base", lit(True)).unionByName(latest_df),
                keys_df,
                column,
            )
            is_superseded = col("_is_base") & (col(self._key) == col("_changed"))
            filtered_df = filtered_df.join(
                updates_df.select(col(self._key).alias("_changed")),
                is_superseded,
                "left_anti",
            )
        else:
            filtered_df = prefilter_by_keys(base_df, keys_df, column)
        return filtered_df.filter(~col(DELETED_COLUMN)).drop(
            DELETED_COLUMN, _REVISION_COLUMN, "_is_base"
        )

    def read_unresolved(self) -> DataFrame:
        """Return the current rows plus any superseded rows not yet compacted. Unlike ``read``, this needs no join."""
        return (
            self._base.read().unionByName(self._updates().read()).drop(_REVISION_COLUMN)
        )

    def replace(self, df: DataFrame) -> None:
        self._base.replace(
            _add_metadata_columns(
                df.orderBy(*self._order_by) if self._order_by else df, 0
            )
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert or update the rows of ``df``, whose keys must be unique. A true ``is_deleted`` deletes the key."""
        if not self.exists():
            self.replace(df)
            return
        updates_table = self._updates()
        updates_table.append(_add_metadata_columns(df, updates_table.next_number()))
        if len(updates_table.current()) <= self._fold_after:
            return
        if updates_table.read().count() > REWRITE_FRACTION * self._base.read().count():
            self.compact()
        else:
            updates_table.replace(self._newest(updates_table.read()))

    def compact(self) -> None:
        """Rewrite the table with its updates applied."""
        self.replace(self.read_with_deleted())

    def _updates(self) -> Table:
        [base_dir] = self._base.current() or [str(self._base.path)]
        return self._side_tables.setdefault(
            base_dir, Table(self._base.spark, f"{base_dir}/_updates", self._base.schema)
        )

    def _newest(self, updates_df: DataFrame) -> DataFrame:
        return first_per_key(updates_df, [self._key], [desc(_REVISION_COLUMN)])


def _build_key_lookup_options(key: str) -> dict[str, object]:
    """Return Parquet options for key lookups: small pages for page-index skipping and a Bloom filter on the key."""
    return {
        "parquet.page.row.count.limit": 2000,
        "parquet.bloom.filter.adaptive.enabled": True,
        "parquet.bloom.filter.max.bytes": 8 << 20,
        f"parquet.bloom.filter.enabled#{key}": True,
        f"parquet.bloom.filter.fpp#{key}": 0.0001,
    }


def _add_metadata_columns(df: DataFrame, revision: int) -> DataFrame:
    is_deleted = col(DELETED_COLUMN) if DELETED_COLUMN in df.columns else lit(False)
    return df.withColumns({DELETED_COLUMN: is_deleted, _REVISION_COLUMN: lit(revision)})
