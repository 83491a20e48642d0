"""Helpers for running NumPy and Arrow code in Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby, pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.types import StructType

from tallybook.llm.arrays import CHUNK_ROWS, chunks
from tallybook.storage.scratch import new_unscoped_folder

Batches = Iterable[pa.RecordBatch]

_ARCHIVE_NAME = "tallybook-code.zip"
_SHIP_LIBRARY_LOCK = Lock()
_SETTING_LOCK = Lock()
# Maps (session, setting name) to the original value followed by each active override.
_SETTING_VALUES: dict[tuple[SparkSession, str], list[str]] = {}


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so it need not be installed on them."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _SHIP_LIBRARY_LOCK:
        if package_dir.is_dir() and not any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            archive_path = new_unscoped_folder(spark, "code") / _ARCHIVE_NAME
            archive_path.write_bytes(_zip_package(package_dir))
            sc.addPyFile(archive_path.uri())


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    return buffer.getvalue()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting. If contexts overlap, the last to exit restores the original value."""
    with _SETTING_LOCK:
        values = _SETTING_VALUES.setdefault((spark, name), [spark.conf.get(name)])
        values.append(value)
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _SETTING_LOCK:
            del values[values.index(value, 1)]
            spark.conf.set(name, values[-1])
            if len(values) == 1:
                del _SETTING_VALUES[spark, name]


def sanitize_text(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def make_chunked_udf(
    compute: Callable[[pa.Array], pa.Array],
    return_type: str,
    split: Callable[[pa.Array], Iterable[pa.Array]] = chunks,
) -> Callable[[Column | str], Column]:
    """Create a single-column Arrow UDF that applies ``compute`` to chunks of bounded size.

    The UDF is marked nondeterministic only to stop Catalyst from copying it into a filter and evaluating it twice.
    """

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(compute, split(batch))
        release_memory()

    ship_library(SparkSession.active())
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    def transform_and_release(batches: Batches) -> Batches:
        yield from transform(batches)
        release_memory()

    ship_library(df.sparkSession)
    return df.mapInArrow(transform_and_release, schema)


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS. Reused workers would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sum_arrays(
    df: DataFrame,
    compute_arrays: Callable[[Batches], Iterable[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Return the element-wise sum of the integer arrays that ``compute_arrays`` produces for each partition.

    Each task computes a partial sum and Spark aggregates them, so only one array of ``shape`` is collected.
    Integer addition is exact, so the result is independent of partitioning.
    """
    size = int(np.prod(shape))

    def sum_partition(batches: Batches) -> Batches:
        partial_sum = np.zeros(size, np.int64)
        for array in compute_arrays(batches):
            partial_sum += array.ravel()
        indices = np.flatnonzero(partial_sum)
        return pa.table({"cell": indices, "amount": partial_sum[indices]}).to_batches(
            CHUNK_ROWS
        )

    sums = (
        map_batches(df, sum_partition, "cell long, amount long")
        .groupBy("cell")
        .sum("amount")
        .toArrow()
    )
    total = np.zeros(size, np.int64)
    total[sums[0].to_numpy()] = sums[1].to_numpy()
    return total.reshape(shape)


def group_sorted_batches(batches: Batches, key: str) -> Iterator[tuple[int, Batches]]:
    """Lazily group rows into (key value, batches) pairs. The input must be sorted by the integer column ``key``."""

    def split_on_key_change() -> Batches:
        for batch in filter(len, batches):
            boundaries = np.flatnonzero(np.diff(batch[key].to_numpy())) + 1
            yield from (
                batch[start:stop]
                for start, stop in pairwise([0, *boundaries, len(batch)])
            )

    return groupby(split_on_key_change(), lambda batch: batch[key][0].as_py())
