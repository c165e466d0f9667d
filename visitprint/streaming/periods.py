"""Base class for streams that emit results for each event-time window once the watermark has passed it."""

from abc import abstractmethod
from collections.abc import Mapping
from datetime import datetime, timedelta
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from visitprint.operators.frames import create_small_dataframe, union_all
from visitprint.operators.workspace import temporary_tables
from visitprint.sources.batch_tables import BatchTable
from visitprint.sources.folders import make_folder, write_or_verify_metadata
from visitprint.streaming.base import Feed, StateStoreJob, read_once
from visitprint.streaming.dedup import (
    KEPT,
    LATE,
    STORED_COLUMNS,
    deduplicate_lines,
    classify_lines,
)


class WindowedStream(StateStoreJob):
    """Applies `find` to a stream of delivered files and appends each window's results to a table when it closes.

    A window closes one `horizon` after it ends. Files must arrive in `delivered_at` order: requests in an out-of-order
    file are counted only if they are still within the watermark. The rest go to `quarantine` as 'late', along with
    the lines that `classify_lines` rejects.

    A window ends at most `max_window_extension` after its last request. Restarts must use the same `settings`.
    """

    def __init__(
        self,
        feed: Feed,
        folder: str,
        settings: Mapping,
        max_window_extension: timedelta,
        horizon: timedelta,
    ):
        super().__init__(feed, folder)
        self.reach = max_window_extension
        self.horizon = horizon
        self.table = BatchTable(feed.spark, f"{folder}/table")
        self.quarantine = BatchTable(feed.spark, f"{folder}/quarantine")
        self.heartbeats = Feed(feed.spark, f"{folder}/heartbeats", feed.schema)
        write_or_verify_metadata(
            feed.spark, {**settings, "horizon": str(horizon)}, f"{folder}/settings"
        )
        make_folder(feed.spark, self.heartbeats.folder)

    @abstractmethod
    def find(self, lines: DataFrame) -> DataFrame:
        """Transform the output of `deduplicate_lines` into the window rows passed to `closed`."""

    def closed(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows to append to the table, given this micro-batch's output from `find`."""
        return batch_df

    def writer(self) -> DataStreamWriter:
        files = self.feed.stream()
        lines = classify_lines(files.union(self.heartbeats.stream()), self.horizon)
        window_rows = self.find(deduplicate_lines(lines, self.horizon))
        file_metadata = files.select(F.input_file_name().alias("source"))
        return union_all([window_rows, file_metadata]).writeStream.foreachBatch(
            self._store
        )

    def result(self) -> DataFrame:
        return self.table.read()

    def advance_clock(self, timestamp: datetime) -> None:
        """Write a heartbeat marking all deliveries before `timestamp` (UTC) as read, so an idle stream closes windows."""
        heartbeat = create_small_dataframe(
            self.feed.spark, [(None, timestamp, None)], self.feed.schema.ddl
        )
        heartbeat.coalesce(1).write.mode("append").parquet(self.heartbeats.folder)

    def finish(self) -> DataFrame:
        """Drain a source that has ended, close the remaining windows and return the output table."""
        self.start().awaitTermination()
        max_delivered_at = (
            self.feed.read().agg(F.max("delivered_at")).first()[0] or datetime.min
        )
        self.advance_clock(max_delivered_at + self.horizon + self.reach)
        return self.catch_up()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        with read_once(batch_df), temporary_tables(self.feed.spark):
            (source_paths,) = batch_df.agg(F.collect_set("source")).first()
            self.quarantine.write(self._uncounted(source_paths, batch_id), batch_id)
            self.table.write(
                self.closed(batch_df.filter("source IS NULL").drop("source"), batch_id),
                batch_id,
            )

    def _uncounted(self, source_paths: list[str], batch_id: int) -> DataFrame:
        """Return the lines to quarantine from a micro-batch's files, including those dropped by the watermark."""
        feed = self.feed
        files = (
            feed.read(*map(unquote, source_paths))
            if source_paths
            else create_small_dataframe(feed.spark, [], feed.schema.ddl)
        )
        is_behind_watermark = (F.col("status") == KEPT) & (
            F.unix_micros("event_time") <= self.late_until(batch_id)
        )
        lines = classify_lines(files, self.horizon).filter(
            is_behind_watermark | (F.col("status") != KEPT)
        )
        return lines.select(*STORED_COLUMNS).replace(KEPT, LATE, "status")
