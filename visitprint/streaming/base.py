"""Shared source, lifecycle and sink logic for streaming jobs."""

import json
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from visitprint.operators.workspace import temporary_tables
from visitprint.sources.batch_tables import BatchTable, TotalsTable, UpsertTable
from visitprint.sources.folders import read_text
from visitprint.sources.schemas import REQUESTS_SCHEMA, InputSchema

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
STATE_SETTINGS = {
    STATE_STORE_SETTING: ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Feed:
    """A directory of incoming Parquet files with a declared schema, processed oldest first."""

    spark: SparkSession
    folder: str
    schema: InputSchema = REQUESTS_SCHEMA
    files_per_batch: int = 1000

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(self.schema.ddl).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(self.folder)

    def read(self, *paths: str) -> DataFrame:
        """Read the given files, or the whole directory by default, as a static DataFrame."""
        return self.spark.read.schema(self.schema.ddl).parquet(*paths or [self.folder])


class StreamJob(ABC):
    """A streaming query that reads from `feed` and writes to a table under `folder`."""

    def __init__(self, feed: Feed, folder: str):
        self.feed = feed
        self.folder = folder

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Build the query and configure its sink without starting it."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last completed micro-batch."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger `interval` such as '1 minute'. If omitted, process available files and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.writer()
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available input and return the output table."""
        self.start().awaitTermination()
        return self.result()


class BatchAggregationJob(StreamJob):
    """A per-key aggregation with lookup joins. Uses `foreachBatch` so the joins can detect each batch's hot keys.

    There is no watermark, because requests are counted no matter how late they arrive. The only state is the output table.
    """

    def __init__(self, feed: Feed, folder: str):
        super().__init__(feed, folder)
        self.table = TotalsTable(feed.spark, f"{folder}/table", self.merge)

    @abstractmethod
    def summarize(self, requests: DataFrame) -> DataFrame:
        """Aggregate a micro-batch to one row per key."""

    @abstractmethod
    def merge(self, partial_aggregates: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per key, equivalent to aggregating all their requests at once."""

    def writer(self) -> DataStreamWriter:
        return self.feed.stream().writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        return self.table.read()

    def _store(self, requests: DataFrame, batch: int) -> None:
        if not self.table.has(batch):
            with read_once(requests), temporary_tables(self.feed.spark):
                self.table.write(self.summarize(requests), batch)


class StateStoreJob(StreamJob):
    """A stateful job that stores its state off-heap in RocksDB unless the session configures a state store provider."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        conf = self.feed.spark.conf
        unset_keys = [key for key in STATE_SETTINGS if not conf.get(key, None)]
        # The query copies the session config at startup, so it is safe to restore the config afterwards.
        for key in unset_keys:
            conf.set(key, STATE_SETTINGS[key])
        try:
            return super().start(interval)
        finally:
            for key in unset_keys:
                conf.unset(key)

    def late_until(self, batch: int) -> int:
        """Return this batch's inclusive late-data cutoff (the previous batch's watermark) in epoch microseconds.

        The value comes from the checkpoint's offset log, so it is unchanged when a batch is replayed.
        """
        if batch == 0:
            return 0
        _, metadata, *_ = read_text(
            self.feed.spark, f"{self.folder}/progress/offsets/{batch - 1}"
        ).splitlines()
        return 1000 * json.loads(metadata)["batchWatermarkMs"]


class StatefulAggregationJob(StateStoreJob):
    """A running aggregation that upserts changed rows after each micro-batch.

    There is no watermark. State is one fixed-size row per key.
    """

    keys: Sequence[str]

    def __init__(self, feed: Feed, folder: str):
        super().__init__(feed, folder)
        self.table = UpsertTable(feed.spark, f"{folder}/table", self.keys)

    @abstractmethod
    def aggregate(self, requests: DataFrame) -> DataFrame:
        """Aggregate the request stream to one row per key."""

    def writer(self) -> DataStreamWriter:
        update_writer = self.aggregate(self.feed.stream()).writeStream.outputMode(
            "update"
        )
        return update_writer.foreachBatch(partial(store_and_commit, self.table))

    def result(self) -> DataFrame:
        return self.table.read()


def store_and_commit(table: BatchTable, rows: DataFrame, batch: int) -> None:
    """Write a micro-batch's output. Its rows must be consumed even on replay, or Spark won't commit its state."""
    if table.has(batch):
        rows.write.format("noop").mode("append").save()
    table.write(rows, batch)


@contextmanager
def read_once(batch: DataFrame) -> Iterator[None]:
    """Persist a micro-batch within the context so that multiple actions read its source files only once."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()
