"""Scratch space in the cluster's shared checkpoint directory, where data survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallybook.storage.paths import StoragePath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Work folders registered with the innermost ``work_scope``.
_WORK_SCOPE: ContextVar[list[StoragePath] | None] = ContextVar(
    "work_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> StoragePath:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None) or spark_context.getCheckpointDir()
    )
    if not folder:
        if spark_context.master != "local" and not spark_context.master.startswith(
            "local["
        ):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="tallybook-"))
        folder = spark_context.getCheckpointDir()
    return StoragePath(spark, folder)


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder. The enclosing ``work_scope``, if any, deletes it on exit."""
    folder = new_unscoped_folder(spark, purpose)
    if (scoped_folders := _WORK_SCOPE.get()) is not None:
        scoped_folders.append(folder)
    return str(folder)


def new_unscoped_folder(spark: SparkSession, purpose: str) -> StoragePath:
    """Return a unique path in the shared folder without registering it for cleanup."""
    return get_shared_folder(spark) / f"{purpose}-{uuid.uuid4().hex}"


@contextmanager
def work_scope() -> Iterator[Sequence[StoragePath]]:
    """Track the work folders created in the block and delete them on exit.

    DataFrames returned by the library may lazily read intermediate tables, so only the caller knows
    when those are safe to delete. Write or collect such results inside the block. Scopes can be nested
    and are thread-local, except that threads started by ``in_parallel`` inherit the caller's scope.
    """
    scoped_folders: list[StoragePath] = []
    token = _WORK_SCOPE.set(scoped_folders)
    try:
        yield scoped_folders
    finally:
        _WORK_SCOPE.reset(token)
        for folder in scoped_folders:
            folder.remove()


def materialize(df: DataFrame, path: StoragePath) -> DataFrame:
    """Write ``df`` to a new Parquet folder and read it back. Unlike a checkpoint, this allows column pruning."""
    df.write.parquet(str(path))
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` in a new work folder, which is retained for as long as the caller may read the result."""
    spark = df.sparkSession
    return materialize(df, StoragePath(spark, new_work_folder(spark, purpose)))


def stage_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Stage the result of ``build_df`` and delete the intermediate work folders it created."""
    target_path = StoragePath(spark, new_work_folder(spark, purpose))
    with work_scope():
        return materialize(build_df(), target_path)


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[StoragePath]:
    """Yield a new folder for intermediate tables and delete it on exit."""
    folder = new_unscoped_folder(spark, purpose)
    try:
        yield folder
    finally:
        folder.remove()
