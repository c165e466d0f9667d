"""Persist intermediate results to shared storage so they survive executor loss."""

import logging
import pickle
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache
from uuid import uuid4

from pyspark import RDD, Broadcast, SparkContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from visitprint.errors import StorageError
from visitprint.sources.folders import get_hadoop_path

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_temporary_tables: ContextVar[list[str] | None] = ContextVar(
    "temporary_tables", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`. Only a local session may leave the setting out."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get(CHECKPOINT_SETTING, None)
        if not folder and not context.master.startswith("local"):
            raise StorageError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="visitprint-"))
    return context.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output: str | None, description: str
) -> str:
    """Log and return a query's output path: `output` if given, otherwise a new path named after `description`."""
    path = output or new_folder_path(spark, description.replace(" ", "_"))
    log.info("Saving the %s at %s", description, path)
    return path


def create_temporary_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder that is deleted when the enclosing `temporary_tables` block, or else the application, exits."""
    folder = new_folder_path(spark, prefix)
    file_system, path = get_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    if (temp_folders := _temporary_tables.get()) is None:
        file_system.deleteOnExit(path)
    else:
        temp_folders.append(folder)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to truncate its lineage, preserving partitioning and order."""
    get_shared_folder(rows.sparkSession)
    # Aliasing assigns new expression IDs to the columns; otherwise Spark may reject a self-join with the source.
    return rows.toDF(*rows.columns).checkpoint()


class RollingCheckpoint:
    """An iteratively updated DataFrame. Each update writes a new checkpoint and deletes the previous one."""

    def __init__(self, rows: DataFrame):
        self._store(rows)

    def update(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        file_system, previous_path = get_hadoop_path(
            self.rows.sparkSession, self._folder
        )
        self._store(transform(self.rows))
        file_system.delete(previous_path, True)

    def _store(self, rows: DataFrame) -> None:
        self.rows = checkpoint(rows)
        self._folder = (
            self.rows._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
        )


@contextmanager
def stored_rdd(spark: SparkSession, rows: RDD) -> Iterator[RDD]:
    """Yield an RDD that is checkpointed by its first job, so later tasks don't carry its lineage.

    The checkpoint is written to a new, dedicated folder that is deleted on exit.
    """
    get_shared_folder(spark)
    checkpointed_rdd = rows.mapPartitions(iter)
    checkpointed_rdd.checkpoint()
    try:
        yield checkpointed_rdd
    finally:
        if folder := checkpointed_rdd.getCheckpointFile():
            file_system, path = get_hadoop_path(spark, folder)
            file_system.delete(path, True)


@lru_cache(maxsize=8)
def shared_function(context: SparkContext, function: Callable) -> Broadcast:
    """Broadcast a function to avoid pickling and loading its code in each of thousands of short jobs."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(function),)

    return context.broadcast(CloudpickleWrapper())


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet and read it back, so later scans benefit from column pruning."""
    path = create_temporary_folder(rows.sparkSession, "table")
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Track the temporary tables and folders created in this block and delete only those on exit."""
    temp_folders: list[str] = []
    token = _temporary_tables.set(temp_folders)
    try:
        yield
    finally:
        _temporary_tables.reset(token)
        for folder in temp_folders:
            file_system, path = get_hadoop_path(spark, folder)
            file_system.delete(path, True)
