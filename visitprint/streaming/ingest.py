"""Streams that append rows to a table exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from visitprint.features.events import enrich_events, filter_to_roster
from visitprint.sources.folders import exists, published
from visitprint.sources.request_store import RequestStore
from visitprint.streaming.base import Feed, StreamJob, read_once


class DeliveryStream(StreamJob):
    """Ingests a stream of delivered files into a `RequestStore`. `result` returns the store's ledger table."""

    def __init__(self, feed: Feed, folder: str):
        super().__init__(feed, folder)
        self.store = RequestStore(feed.spark, folder)

    def writer(self) -> DataStreamWriter:
        return self.feed.stream().writeStream.foreachBatch(
            lambda files, _: self.store.add(files)
        )

    def result(self) -> DataFrame:
        return self.store.read("ledger")


class EventStream(StreamJob):
    """Enriches requests from roster users and appends them to a Parquet table partitioned by batch ID.

    Each micro-batch is joined as a static DataFrame, so hot keys are detected and salted per batch.
    """

    def __init__(
        self,
        feed: Feed,
        folder: str,
        roster: DataFrame,
        vectors: DataFrame,
        geo: DataFrame,
    ):
        super().__init__(feed, folder)
        self.roster = roster
        self.vectors = vectors
        self.geo = geo

    def writer(self) -> DataStreamWriter:
        return self.feed.stream().writeStream.foreachBatch(self._append)

    def result(self) -> DataFrame:
        return self.feed.spark.read.parquet(f"{self.folder}/table").drop("batch")

    def _append(self, requests: DataFrame, batch_id: int) -> None:
        spark = self.feed.spark
        path = f"{self.folder}/table/batch={batch_id}"
        if not exists(spark, path):
            with read_once(requests), published(spark, path) as staging_path:
                enrich_events(
                    filter_to_roster(requests, self.roster), self.vectors, self.geo
                ).write.parquet(staging_path)
