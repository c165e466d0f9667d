"""Typed Parquet input tables, stored in one directory as `<name>.parquet`."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from visitprint.errors import InputError
from visitprint.sources.folders import exists, overwrite_table
from visitprint.sources.schemas import DELIVERIES_SCHEMA, JOB_INPUT_SCHEMAS

SCHEMAS = {**JOB_INPUT_SCHEMAS, "log_files": DELIVERIES_SCHEMA}


def _cached_table_property(name: str) -> cached_property:
    return cached_property(lambda tables: tables.read(name))


class Tables:
    """Loads tables lazily, so only the tables a job reads need to exist."""

    train_log = _cached_table_property("train_log")
    train_labels = _cached_table_property("train_labels")
    test_log = _cached_table_property("test_log")
    test_users = _cached_table_property("test_users")
    referer_vectors = _cached_table_property("referer_vectors")
    geo_info = _cached_table_property("geo_info")
    log_files = _cached_table_property("log_files")

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table and conform it to its schema. Raise if the table or a required column is missing."""
        path = self.path(name)
        if not exists(self.spark, path):
            raise InputError(f"The table {name} is missing: {path} does not exist")
        return SCHEMAS[name].conform(self.spark.read.parquet(path), path)

    def create_views(self) -> None:
        """Register each existing table as a temporary view of the same name."""
        for name in SCHEMAS:
            if exists(self.spark, self.path(name)):
                self.read(name).createOrReplaceTempView(name)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table and return the stored rows."""
        return overwrite_table(df, self.path(name))
