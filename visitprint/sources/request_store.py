"""Idempotent ingestion of delivered requests into plain Parquet tables.

The tables are append-only. The ledger is written last, and files listed in it are skipped without being parsed.
An interrupted run leaves a marker with its file ID range. Only later runs that overlap such a range need to
deduplicate against the stored lines; all others just append. Concurrent writers to a store are not supported.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitprint.functions.times import epoch_to_timestamp
from visitprint.functions.values import to_number
from visitprint.operators.frames import map_concurrently
from visitprint.operators.workspace import materialize, temporary_tables
from visitprint.sources.deliveries import (
    accepted_requests,
    file_ledger,
    parse_deliveries,
    rejected_lines,
)
from visitprint.sources.folders import exists, list_names, marked_until_done
from visitprint.sources.schemas import REQUESTS_SCHEMA

LINE_KEY = ["file_id", "line_no"]
STORED_REQUESTS_DDL = (
    f"file_id bigint, line_no int, delivered_at timestamp_ntz, {REQUESTS_SCHEMA.ddl}"
)


class RequestStore:
    """Stores accepted requests in `requests`, rejected lines and files in `quarantine`, and a row per file in `ledger`."""

    schemas = {
        "requests": STORED_REQUESTS_DDL,
        "quarantine": "file_id bigint, line_no int, reason string, line string",
        "ledger": "file_id bigint, status string, accepted bigint, rejected bigint",
    }
    partitioning: dict[str, Sequence[str]] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def add(self, files: DataFrame) -> None:
        """Ingest delivered files not yet in the store. Rows that share a `file_id` must be copies of the same file."""
        if self._has("ledger"):
            files = files.join(self.read("ledger"), "file_id", "left_anti")
        with temporary_tables(self.spark):
            self._store(materialize(self._parse(files)))

    def read(self, name: str) -> DataFrame:
        """Read one of the store's tables, or return an empty DataFrame if it doesn't exist yet."""
        if not self._has(name):
            return self.spark.createDataFrame([], self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(
            f"{self.folder}/{name}"
        )

    def _parse(self, files: DataFrame) -> DataFrame:
        """Parse files into lines, keeping the raw text only for rejected lines."""
        return parse_deliveries(files).withColumn(
            "line", F.when(F.col("reason").isNotNull(), F.col("line"))
        )

    def _store(self, lines: DataFrame) -> None:
        summary_exprs = (
            "min(file_id)",
            "max(file_id)",
            "count(*) > count(DISTINCT file_id)",
        )
        min_file_id, max_file_id, has_duplicates = (
            lines.filter("line_no = 0").selectExpr(*summary_exprs).first()
        )
        if min_file_id is None:
            return
        if has_duplicates:
            lines = lines.dropDuplicates(LINE_KEY)
        tables = self._route(lines)
        if self._was_interrupted(min_file_id, max_file_id):
            for name, df in tables.items():
                existing_df = self.read(name).filter(
                    F.col("file_id").between(min_file_id, max_file_id)
                )
                tables[name] = df.join(existing_df, LINE_KEY, "left_anti")
        with marked_until_done(
            self.spark, f"{self.folder}/unfinished", f"{min_file_id}_{max_file_id}"
        ):
            map_concurrently(
                self.spark, lambda name: self._append(name, tables[name]), tables
            )
            self._append("ledger", file_ledger(lines))

    def _has(self, name: str) -> bool:
        return exists(self.spark, f"{self.folder}/{name}")

    def _route(self, lines: DataFrame) -> dict[str, DataFrame]:
        return {
            "requests": accepted_requests(lines),
            "quarantine": rejected_lines(lines),
        }

    def _was_interrupted(self, min_file_id: int, max_file_id: int) -> bool:
        unfinished_ranges = (
            name.split("_")
            for name in list_names(self.spark, f"{self.folder}/unfinished")
        )
        return any(
            int(start) <= max_file_id and min_file_id <= int(end)
            for start, end, _ in unfinished_ranges
        )

    def _append(self, name: str, df: DataFrame) -> None:
        if partition_columns := self.partitioning.get(name, ()):
            # Unlike a repartition, a rebalance splits skewed date partitions across tasks and coalesces small ones.
            df = df.hint("rebalance", *partition_columns)
        df.write.mode("append").partitionBy(*partition_columns).parquet(
            f"{self.folder}/{name}"
        )


class DailyRequestStore(RequestStore):
    """A store that partitions `requests` by UTC request date, regardless of delivery time.

    Requests without a valid timestamp are stored in `undated`.
    """

    schemas = {
        **RequestStore.schemas,
        "requests": f"{STORED_REQUESTS_DDL}, request_date date",
        "undated": STORED_REQUESTS_DDL,
    }
    partitioning = {"requests": ["request_date"]}

    def daily_totals(self) -> DataFrame:
        """Return daily counts of requests, distinct users, distinct files and requests delivered on a later day."""
        return (
            self.read("requests")
            .groupBy("request_date")
            .agg(
                F.count("*").alias("requests"),
                F.count_distinct("user_id").alias("users"),
                F.count_distinct("file_id").alias("files"),
                F.count_if(
                    F.col("delivered_at").cast("date") > F.col("request_date")
                ).alias("late_requests"),
            )
        )

    def _parse(self, files: DataFrame) -> DataFrame:
        lines = (
            super()._parse(files).withColumn("seconds", to_number(F.col("request_ts")))
        )
        return lines.withColumn(
            "request_date", epoch_to_timestamp(F.col("seconds")).cast("date")
        ).drop("seconds")

    def _route(self, lines: DataFrame) -> dict[str, DataFrame]:
        return {
            "requests": accepted_requests(
                lines.filter("request_date IS NOT NULL"), "request_date"
            ),
            "undated": accepted_requests(lines.filter("request_date IS NULL")),
            "quarantine": rejected_lines(lines),
        }
