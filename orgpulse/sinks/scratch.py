"""Scratch space in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from orgpulse.sinks.files import TemporaryFolder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_Owner = list[TemporaryFolder] | None
_current_owner: ContextVar[_Owner] = ContextVar("scratch_owner", default=None)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{_shared_folder(spark).rstrip('/')}/orgpulse-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a folder that is accessible to all executors and deleted on application exit."""
    return TemporaryFolder(spark, _shared_folder(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a new scratch table and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss. Unlike a checkpoint, it gives Spark accurate
    size statistics, so downstream joins broadcast it if and only if it is small. It is deleted
    when the enclosing ``scratch_scope`` exits, or on application exit if there is no scope.
    """
    return _write_scratch_table(rows, _current_owner.get())


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the tables created by ``materialize`` within the block.

    Yields a function that materializes a DataFrame in the parent scope, so it outlives the block.
    """
    parent_folders = _current_owner.get()
    scope_folders = []
    token = _current_owner.set(scope_folders)
    try:
        yield lambda rows: _write_scratch_table(rows, parent_folders)
    finally:
        _current_owner.reset(token)
        for folder in scope_folders:
            folder.release()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each write in the block instead of at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def _write_scratch_table(rows: DataFrame, scope_folders: _Owner) -> DataFrame:
    spark = rows.sparkSession
    folder = temporary_folder(spark)
    if scope_folders is not None:
        scope_folders.append(folder)
    with freeing_shuffles(spark):
        rows.write.parquet(f"{folder.path}/rows", compression="zstd")
    return spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")


def _shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orgpulse-"))
    return sc.getCheckpointDir()
