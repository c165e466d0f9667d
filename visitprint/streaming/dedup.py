"""Deduplicate requests in a stream of delivered files using bounded state.

A request is valid only if it is delivered within `horizon` after its request time. This rule depends only on the line
and its file, so it is independent of batch boundaries. It also determines when state can be evicted: once delivery time
is more than `horizon` past a request, any further duplicate is late anyway.

The watermark therefore tracks delivery time, which advances with every file, including empty ones. Request times cannot
advance it, because they are only used as event times when they are no later than the delivery time.
"""

import logging
from datetime import timedelta
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from visitprint.features.events import with_time_columns
from visitprint.functions.times import ntz_to_instant
from visitprint.operators.axes import to_axis_distance
from visitprint.operators.frames import map_concurrently, union_all
from visitprint.sources.batch_tables import BatchTable
from visitprint.sources.deliveries import parse_deliveries
from visitprint.sources.folders import (
    exists,
    write_or_verify_metadata,
    publish_text,
    read_text,
)
from visitprint.sources.schemas import REQUEST_COLUMNS
from visitprint.streaming.base import Feed, StateStoreJob, read_once

log = logging.getLogger(__name__)

WATERMARK_DELAY = timedelta(hours=48)

KEPT = "kept"
LATE = "late"
FUTURE = "future"
NO_TIME = "no_time"
STORED_COLUMNS = ("file_id", "line_no", "delivered_at", *REQUEST_COLUMNS, "status")


def classify_lines(files: DataFrame, horizon: timedelta = WATERMARK_DELAY) -> DataFrame:
    """Return successfully parsed lines with a `status`, plus one heartbeat row per file with a null status.

    The status is 'no_time' if `request_time` is null, 'future' if it is after delivery, 'late' if it is more than `horizon`
    before delivery, and 'kept' otherwise. `event_time` is the request time for kept lines and the delivery time for the rest.
    """
    lines = with_time_columns(
        parse_deliveries(files).filter("line_no = 0 OR reason IS NULL")
    )
    # The explode blocks predicate pushdown. Otherwise, a status filter would re-parse `request_time` for each reference.
    lines = lines.withColumn("request_time", F.explode(F.array("request_time")))
    request_time = F.col("request_time")
    delivered_at = F.col("delivered_at")
    status = (
        F.when(F.col("line_no") == 0, None)
        .when(request_time.isNull(), NO_TIME)
        .when(request_time > delivered_at, FUTURE)
        .when(delivered_at - request_time > F.lit(horizon), LATE)
        .otherwise(KEPT)
    )
    event_time = ntz_to_instant(
        F.when(F.col("status") == KEPT, request_time).otherwise(delivered_at)
    )
    return lines.withColumn("status", status).select(
        *STORED_COLUMNS, "request_time", event_time.alias("event_time")
    )


def deduplicate_lines(
    lines: DataFrame, horizon: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Deduplicate kept lines from `classify_lines` on all five request fields (null-safe), retaining the other lines.

    State holds one SHA-256 digest per request, regardless of field length. Duplicates share an event time, so it is part
    of the key. This evicts state after one `horizon`, whereas `dropDuplicatesWithinWatermark` would need two.
    """
    line_id = F.concat_ws(":", "file_id", "line_no")
    dedup_key = F.when(
        F.col("status") == KEPT, F.to_json(F.array(*REQUEST_COLUMNS))
    ).otherwise(line_id)
    # Spark treats a row exactly at the watermark as late, so add one millisecond to the delay.
    watermarked = lines.withWatermark(
        "event_time", f"{to_axis_distance(horizon) + 1000} microseconds"
    )
    return watermarked.withColumn(
        "digest", F.unhex(F.sha2(dedup_key, 256))
    ).dropDuplicates(["digest", "event_time"])


class DedupStream(StateStoreJob):
    """Appends deduplicated kept requests to `requests`, and lines with any other status to `quarantine`.

    Files are expected in `delivered_at` order. Requests in an out-of-order file are processed normally if they are still
    within the watermark. Older ones can no longer be checked for duplicates and are quarantined as 'late'.
    """

    def __init__(self, feed: Feed, folder: str, horizon: timedelta = WATERMARK_DELAY):
        super().__init__(feed, folder)
        self.horizon = horizon
        self.requests = BatchTable(feed.spark, f"{folder}/requests")
        self.quarantine = BatchTable(feed.spark, f"{folder}/quarantine")
        write_or_verify_metadata(
            feed.spark, {"horizon": str(horizon)}, f"{folder}/settings"
        )

    def writer(self) -> DataStreamWriter:
        files = self.feed.stream()
        delivery_micros = F.unix_micros(ntz_to_instant(F.col("delivered_at")))
        file_metadata = files.select(
            F.input_file_name().alias("source"), delivery_micros.alias("delivery")
        )
        lines = deduplicate_lines(
            classify_lines(files, self.horizon), self.horizon
        ).select(*STORED_COLUMNS, "event_time")
        return union_all([lines, file_metadata]).writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        """Return the five request fields and `status` for every stored line, including quarantined ones."""
        return (
            self.requests.read()
            .union(self.quarantine.read())
            .select(*REQUEST_COLUMNS, "status")
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.feed.spark
        # Spark's watermark starts at the Unix epoch, so initialize the delivery-time high-water mark to match.
        high_water_mark = (
            int(read_text(spark, self._clock_path(batch_id - 1)))
            if batch_id
            else to_axis_distance(self.horizon) + 1
        )
        with read_once(batch_df):
            out_of_order_sources = F.collect_set(
                F.when(F.col("delivery") < high_water_mark, F.col("source"))
            )
            new_high_water_mark, source_paths = batch_df.agg(
                F.greatest(F.max("delivery"), F.lit(high_water_mark)),
                out_of_order_sources,
            ).first()
            lines = (
                self._with_forgotten(batch_df, source_paths, high_water_mark)
                if source_paths
                else batch_df
            )
            sink_filters = {
                self.requests: F.col("status") == KEPT,
                self.quarantine: F.col("status") != KEPT,
            }
            output_df = lines.select(*STORED_COLUMNS)
            map_concurrently(
                spark,
                lambda table: table.write(
                    output_df.filter(sink_filters[table]), batch_id
                ),
                sink_filters,
            )
        if not exists(spark, self._clock_path(batch_id)):
            publish_text(spark, str(new_high_water_mark), self._clock_path(batch_id))

    def _with_forgotten(
        self, batch_df: DataFrame, source_paths: list[str], high_water_mark: int
    ) -> DataFrame:
        """Re-read source files to recover rows silently dropped by the watermark, relabeling kept rows as late."""
        log.warning("Deliveries came out of order in %s", ", ".join(source_paths))
        is_behind_watermark = F.unix_micros(
            "event_time"
        ) < high_water_mark - to_axis_distance(self.horizon)
        recovered = classify_lines(
            self.feed.read(*map(unquote, source_paths)), self.horizon
        ).filter(is_behind_watermark)
        return union_all(
            [
                batch_df.filter(~is_behind_watermark),
                recovered.replace(KEPT, LATE, "status"),
            ]
        )

    def _clock_path(self, batch_id: int) -> str:
        return f"{self.folder}/clock/{batch_id:012d}"
