"""Page visits and labels for every user, stored as two catalog tables with identical bucketing by user.

Joining or grouping them by user needs no shuffle, and neither do the stored rows when new ones are merged in. Each
bucket is read by one task, so to avoid skew, users with very many pages go to a separate `heavy` partition whose files
can be written and read by any number of tasks.

Each update writes new folders and then publishes a small commit file that references them, along with the ledger of
ingested files. An interrupted run therefore leaves the store unchanged, and a session without a metastore can restore
the tables from the latest commit. Concurrent writers are not supported.
"""

import json
import re
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitprint.errors import InputError, StorageError
from visitprint.features.events import drop_null_keys, with_time_columns
from visitprint.learning.labels import user_labels
from visitprint.operators.frames import create_small_dataframe
from visitprint.operators.limits import group_limit
from visitprint.operators.lookups import LookupJoin, lookup_join
from visitprint.operators.workspace import checkpoint, materialize, temporary_tables
from visitprint.sources.deliveries import accepted_requests, parse_deliveries
from visitprint.sources.folders import list_names, publish_text, qualify_path, read_text

VISITS_DDL = "user_id string, referer string, requests bigint, first_time timestamp_ntz, last_time timestamp_ntz"
SCHEMAS = {
    "visits": f"{VISITS_DDL}, heavy boolean",
    "labels": "user_id string, target int",
    "files": "file_id bigint",
}
PARTITION_COLUMNS = {"visits": ["heavy"], "labels": []}
TABLE_COMMENT = "Part of a visitprint history store"


class HistoryStore:
    """A store in `folder` (by default in the warehouse), registered as the tables `<name>_visits` and `<name>_labels`.

    `buckets` applies only when the store is initialized, and defaults to the session's number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        folder: str | None = None,
        buckets: int | None = None,
    ):
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise InputError(
                f"A store's name may hold only letters, digits and underscores: {name}"
            )
        for table_name in filter(
            spark.catalog.tableExists, (f"{name}_{kind}" for kind in PARTITION_COLUMNS)
        ):
            existing_table = spark.catalog.getTable(table_name)
            if (existing_table.tableType, existing_table.description) != (
                "EXTERNAL",
                TABLE_COMMENT,
            ):
                raise StorageError(
                    f"The catalog already has another table named {table_name}"
                )
        self.spark, self.name = spark, name
        self.folder = qualify_path(
            spark, folder or f"{spark.conf.get('spark.sql.warehouse.dir')}/{name}"
        )
        self._state = {
            "number": 0,
            "buckets": buckets or int(spark.conf.get("spark.sql.shuffle.partitions")),
        }
        if commits := list(
            filter(str.isdigit, list_names(spark, f"{self.folder}/_commits"))
        ):
            self._open(
                json.loads(read_text(spark, f"{self.folder}/_commits/{commits[-1]}"))
            )

    @property
    def started(self) -> bool:
        return self._state["number"] > 0

    def start(self, log: DataFrame, labels: DataFrame) -> None:
        """Initialize the store from a request log and labels. Do nothing if it is already initialized."""
        if not self.started:
            with temporary_tables(self.spark):
                empty_ledger = create_small_dataframe(self.spark, [], SCHEMAS["files"])
                self._commit(
                    visits=self._merged(log),
                    labels=self._bucketed_labels(labels),
                    files=empty_ledger,
                )

    def add_files(self, files: DataFrame) -> None:
        """Merge in the accepted requests from delivered files. Each `file_id` is ingested only once."""
        with temporary_tables(self.spark):
            ingested_ids = self._files("files")
            new_ids = materialize(files.select("file_id").subtract(ingested_ids))
            if not new_ids.isEmpty():
                new_files = lookup_join(
                    files, new_ids, "file_id", "left_semi"
                ).dropDuplicates(["file_id"])
                requests = accepted_requests(parse_deliveries(new_files))
                self._commit(
                    visits=self._merged(requests),
                    files=ingested_ids.union(new_ids).hint("rebalance"),
                )

    def replace_labels(self, labels: DataFrame) -> None:
        """Replace the stored labels, leaving the visits unchanged."""
        self._require_start()
        self._commit(labels=self._bucketed_labels(labels))

    def table(self, kind: str) -> DataFrame:
        """Return the 'visits' or 'labels' catalog table."""
        self._require_start()
        return self.spark.table(f"{self.name}_{kind}")

    def labelled_visits(self) -> DataFrame:
        """Return one row per user and page with `requests`, `first_time`, `last_time` and the user's `target` or null."""
        regular_visits = (
            self.table("visits")
            .filter("NOT heavy")
            .join(self.table("labels"), "user_id", "left")
        )
        heavy_visits = self._files("visits").filter("heavy")
        heavy_labels = lookup_join(
            self._files("labels"),
            heavy_visits.select("user_id").distinct(),
            "user_id",
            "left_semi",
        )
        return regular_visits.unionByName(
            lookup_join(heavy_visits, checkpoint(heavy_labels), "user_id")
        ).drop("heavy")

    def superseded_folders(self) -> list[str]:
        """List the folders left by previous versions and interrupted runs. The store's owner handles their cleanup."""
        names = (
            name
            for name in list_names(self.spark, self.folder)
            if name.partition("-")[0] in SCHEMAS
        )
        return [
            f"{self.folder}/{name}"
            for name in names
            if name not in self._state.values()
        ]

    def _merged(self, log: DataFrame) -> DataFrame:
        """Return the stored visits merged with the visits aggregated from `log`."""
        visit_exprs = (
            "user_id",
            "referer",
            "1L AS requests",
            "request_time AS first_time",
            "request_time AS last_time",
        )
        new_visits = materialize(
            _aggregate_visits(
                with_time_columns(drop_null_keys(log, "user_id", "referer")).selectExpr(
                    *visit_exprs
                )
            )
        )
        empty_df = create_small_dataframe(self.spark, [], SCHEMAS["visits"])
        bucketed_df, unbucketed_df = (
            (self.table("visits"), self._files("visits"))
            if self.started
            else (empty_df, empty_df)
        )
        all_visits = unbucketed_df.drop("heavy").union(new_visits)
        user_counts = all_visits.groupBy("user_id").count()
        heavy_users = checkpoint(
            user_counts.filter(F.col("count") > group_limit(self.spark)).select(
                "user_id"
            )
        )
        join_strategy = LookupJoin.choose(all_visits, heavy_users, "user_id")
        retained_visits = join_strategy.apply(
            bucketed_df.filter("NOT heavy").drop("heavy"), heavy_users, "left_anti"
        )
        incoming_visits = join_strategy.apply(
            unbucketed_df.filter("heavy").drop("heavy").union(new_visits),
            heavy_users,
            "left_anti",
        )
        regular_visits = _aggregate_visits(
            retained_visits.union(self._by_bucket(incoming_visits))
        ).withColumn("heavy", F.lit(False))
        if heavy_users.isEmpty():
            return regular_visits
        heavy_visits = _aggregate_visits(
            join_strategy.apply(all_visits, heavy_users, "left_semi")
        ).repartitionByRange("user_id", "referer")
        return regular_visits.union(heavy_visits.withColumn("heavy", F.lit(True)))

    def _bucketed_labels(self, labels: DataFrame) -> DataFrame:
        return self._by_bucket(user_labels(labels).drop("label_order"))

    def _by_bucket(self, rows: DataFrame) -> DataFrame:
        """Repartition to match the buckets. Bucketing and `repartition` use the same hash, so each task writes one file."""
        return rows.repartition(self._state["buckets"], "user_id")

    def _commit(self, **updated_tables: DataFrame) -> None:
        state = {**self._state, "number": self._state["number"] + 1}
        for kind, rows in updated_tables.items():
            state[kind] = f"{kind}-{state['number']:06d}-{uuid4().hex}"
            self._write(kind, rows, f"{self.folder}/{state[kind]}")
        publish_text(
            self.spark,
            json.dumps(state),
            f"{self.folder}/_commits/{state['number']:012d}",
        )
        self._open(state)

    def _write(self, kind: str, rows: DataFrame, path: str) -> None:
        if kind not in PARTITION_COLUMNS:
            rows.write.parquet(path)
            return
        # Bucketed writes require a named table. The staging table is external, so dropping it keeps the files.
        staging_table = f"{self.name}_draft_{uuid4().hex}"
        writer = rows.write.partitionBy(*PARTITION_COLUMNS[kind]).bucketBy(
            self._state["buckets"], "user_id"
        )
        writer.sortBy("user_id").saveAsTable(staging_table, format="parquet", path=path)
        self.spark.sql(f"DROP TABLE {staging_table}")

    def _open(self, state: dict) -> None:
        self._state = state
        for kind, partition_columns in PARTITION_COLUMNS.items():
            table_name = f"{self.name}_{kind}"
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
            location = re.sub(r"['\\]", r"\\\g<0>", f"{self.folder}/{state[kind]}")
            partition_clause = (
                f"PARTITIONED BY ({', '.join(partition_columns)})"
                if partition_columns
                else ""
            )
            self.spark.sql(
                f"CREATE TABLE {table_name} ({SCHEMAS[kind]}) USING parquet {partition_clause} CLUSTERED BY (user_id) "
                f"SORTED BY (user_id) INTO {state['buckets']} BUCKETS COMMENT '{TABLE_COMMENT}' LOCATION '{location}'"
            )
            if partition_columns:
                self.spark.catalog.recoverPartitions(table_name)

    def _files(self, kind: str) -> DataFrame:
        """Read a stored table as plain Parquet files, so that bucketing doesn't limit parallelism."""
        self._require_start()
        return self.spark.read.schema(SCHEMAS[kind]).parquet(
            f"{self.folder}/{self._state[kind]}"
        )

    def _require_start(self) -> None:
        if not self.started:
            raise InputError(f"No history store has been started at {self.folder}")


def _aggregate_visits(visits: DataFrame) -> DataFrame:
    return visits.groupBy("user_id", "referer").agg(
        F.sum("requests").alias("requests"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )
