"""Base class and shared helpers for streaming jobs.

No job sets a watermark, because orders can arrive weeks late and must still be counted. Spark replays the
in-flight micro-batch after a restart, so every job either writes idempotently or tags its commits.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallybook.ledger.books import SourceBooks
from tallybook.storage.paths import StoragePath

# The jobs keep state for every change ID or subscription, which would not fit on the JVM heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = Lock()


class StreamJob(ABC):
    """Maintains tables in ``output_dir`` from Parquet files as they arrive in a landing folder.

    The streaming checkpoint is stored alongside the tables, because neither is valid without the other.
    """

    input_schema: StructType
    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.output_dir = output_dir

    def start(
        self,
        landing_path: str,
        *,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start a query that processes available files and stops, or triggers every ``interval`` (e.g. '1 minute')."""
        self.prepare()
        stream_df = self.transform(self.arrivals(landing_path, files_per_batch))
        trigger_options = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        with _use_rocksdb_state_store(self.spark):
            return (
                stream_df.writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{self.output_dir}/_checkpoint")
                .foreachBatch(
                    lambda batch_df, batch_id: self.apply_batch(
                        batch_df, f"batch-{batch_id}"
                    )
                )
                .trigger(**trigger_options)
                .start()
            )

    def catch_up(
        self, landing_path: str, *, files_per_batch: int | None = None
    ) -> DataFrame:
        """Process all new files, wait for the query to finish, and return the ``result``."""
        self.start(landing_path, files_per_batch=files_per_batch).awaitTermination()
        return self.result()

    def prepare(self) -> None:
        """Initialize stored state before the first batch. Does nothing by default."""

    def arrivals(self, landing_path: str, files_per_batch: int | None) -> DataFrame:
        """Return the input stream read from ``landing_path``."""
        return read_landing_stream(
            self.spark, self.input_schema, landing_path, files_per_batch
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, where Spark manages any state."""
        return stream_df

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, tag: str) -> None:
        """Apply a micro-batch to the stored tables. Must be idempotent for the same batch and tag."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the stored tables."""

    def require_same(self, books: SourceBooks, with_orders: bool = True) -> None:
        """Refuse to go on from stored totals that were made from another extract, or under other rules."""
        fingerprint_path = StoragePath(self.spark, f"{self.output_dir}/_books")
        fingerprint = books.fingerprint(with_orders)
        if not (fingerprint_path.exists() and fingerprint_path.read_text()):
            fingerprint_path.write_text(fingerprint)
        elif fingerprint_path.read_text() != fingerprint:
            raise ValueError(
                f"{self.output_dir} began with another extract or other rules; use a new output folder"
            )


def read_landing_stream(
    spark: SparkSession,
    schema: StructType,
    landing_path: str,
    files_per_batch: int | None,
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if StoragePath(spark, landing_path).is_file():
        # The file source only accepts a directory or a glob, so express a single file as a glob.
        folder, separator, file_name = landing_path.rpartition("/")
        landing_path = f"{folder}{separator}{{{file_name}}}"
    return reader.parquet(landing_path)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in the block, unless the session sets another provider."""
    with _QUERY_START_LOCK:
        missing_keys = [
            key for key in _ROCKSDB_STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in missing_keys:
            spark.conf.set(key, _ROCKSDB_STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in missing_keys:
                spark.conf.unset(key)
