"""Helpers for folders and small JSON metadata files on any Hadoop-compatible file system."""

import json
from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from visitprint.errors import InputError, StorageError

SPARK_OUTPUT_PREFIXES = (
    "part-",
    "_SUCCESS",
    "_temporary",
    ".part-",
    "._SUCCESS",
    ".spark-staging",
)


def get_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme. A catalog would resolve a relative path against the warehouse."""
    file_system, hadoop_path = get_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = get_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    file_system, hadoop_path = get_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = get_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, hadoop_path = get_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def publish_text(spark: SparkSession, text: str, path: str) -> None:
    """Create a small text file atomically."""
    with published(spark, path) as staging_path:
        file_system, hadoop_path = get_hadoop_path(spark, staging_path)
        with closing(file_system.create(hadoop_path, False)) as stream:
            stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = get_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


@contextmanager
def published(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path and, on success, rename it to `path`, which must not already exist."""
    staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
    yield staging_path
    file_system, hadoop_path = get_hadoop_path(spark, path)
    if file_system.exists(hadoop_path) or not file_system.rename(
        get_hadoop_path(spark, staging_path)[1], hadoop_path
    ):
        raise StorageError(f"Cannot create {path}; is another job writing there?")


@contextmanager
def marked_until_done(spark: SparkSession, folder: str, label: str) -> Iterator[None]:
    """Create an in-progress marker `<label>_<random>` in `folder`, and delete it only if the block succeeds."""
    path = f"{folder}/{label}_{uuid4().hex}"
    create_marker(spark, path)
    yield
    file_system, marker_path = get_hadoop_path(spark, path)
    file_system.delete(marker_path, False)


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer in overwrite mode. Fail if `path` contains anything other than previous Spark output."""
    unexpected_names = [
        name
        for name in list_names(df.sparkSession, path)
        if not name.startswith(SPARK_OUTPUT_PREFIXES)
    ]
    if unexpected_names:
        raise StorageError(
            f"Refusing to replace {path}: {unexpected_names[0]} is not part of an earlier output"
        )
    return df.write.mode("overwrite")


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table, overwriting any previous output, and read it back."""
    create_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_metadata(spark: SparkSession, metadata: dict, path: str) -> None:
    """Save fitted state as a folder with one line of JSON. A partial write is never visible."""
    json_df = spark.range(1, numPartitions=1).select(
        F.lit(json.dumps(metadata, allow_nan=False)).alias("value")
    )
    create_overwrite_writer(json_df, path).text(path)


def has_metadata(spark: SparkSession, path: str) -> bool:
    return any(name.startswith("part-") for name in list_names(spark, path))


def read_metadata(spark: SparkSession, path: str) -> dict:
    if not has_metadata(spark, path):
        raise InputError(f"Nothing is saved at {path}")
    return json.loads(spark.read.text(path).first().value)


def write_or_verify_metadata(spark: SparkSession, metadata: dict, path: str) -> None:
    """Save the settings a stored table depends on, or fail if they differ from those already saved."""
    if not has_metadata(spark, path):
        write_metadata(spark, metadata, path)
    elif read_metadata(spark, path) != metadata:
        raise StorageError(
            f"This job was started with other settings, saved at {path}; use those or a new folder"
        )


def fingerprint_files(spark: SparkSession, path: str) -> list[int]:
    """Return a fingerprint that changes when a file under `path` is added, removed or rewritten. Reads only metadata."""
    files = spark.read.format("binaryFile").load(path)
    return list(
        files.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
    )
