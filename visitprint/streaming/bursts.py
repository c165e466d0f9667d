"""Detect per-domain traffic bursts and the requests that belong to them.

The stream buffers recent requests in a table and runs `find_burst_requests` on them whenever the watermark closes more
windows. Columnar appends and scans are much cheaper than a state store entry for every request and for every hour of
every baseline. Requests expire once they fall outside all open windows and their baselines.
"""

from dataclasses import asdict, dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitprint.functions.referers import referer_domain
from visitprint.functions.times import instant_to_ntz
from visitprint.operators.axes import MICROSECOND, to_axis_distance
from visitprint.operators.bands import band_join
from visitprint.operators.workspace import materialize
from visitprint.sources.batch_tables import ExpiringTable
from visitprint.streaming.base import Feed
from visitprint.streaming.dedup import WATERMARK_DELAY, KEPT
from visitprint.streaming.periods import WindowedStream

HOUR = timedelta(hours=1)


@dataclass(frozen=True)
class BurstRule:
    """A burst is a UTC hour with at least `min_requests` requests and over `factor` times the trailing hourly mean.

    The burst window starts at the beginning of that hour and lasts `period_hours`.
    """

    min_requests: int = 2
    factor: float = 4
    baseline_hours: int = 24
    period_hours: int = 2


def find_burst_requests(lines: DataFrame, rule: BurstRule = BurstRule()) -> DataFrame:
    """Join each burst to the kept requests for its domain and window. Expects the output of `deduplicate_lines`."""
    requests = lines.filter(F.col("status") == KEPT).select(
        referer_domain(F.col("referer")).alias("domain"),
        *("user_id", "referer", "request_time", "event_time"),
    )
    window_bounds = timedelta(0), rule.period_hours * HOUR - MICROSECOND
    joined = band_join(
        requests,
        materialize(find_bursts(requests, rule)),
        "event_time",
        "start",
        *window_bounds,
        on=["domain"],
    )
    return joined.select(
        "domain", "burst_start", "burst_requests", "user_id", "referer", "request_time"
    )


def find_bursts(requests: DataFrame, rule: BurstRule = BurstRule()) -> DataFrame:
    """Return each burst's `domain`, `burst_start` and `burst_requests`, plus `start` as a timezone-aware timestamp."""
    hourly_counts = requests.groupBy("domain", _epoch_hour()).agg(
        F.count("*").alias("burst_requests")
    )
    trailing_window = (
        Window.partitionBy("domain")
        .orderBy("hour")
        .rangeBetween(-rule.baseline_hours, 0)
    )
    count = F.col("burst_requests")
    start = _epoch_hour_to_timestamp(F.col("hour"))
    is_burst = (count >= rule.min_requests) & (
        count * rule.baseline_hours > F.col("baseline") * rule.factor
    )
    bursts = hourly_counts.withColumn(
        "baseline", F.sum(count).over(trailing_window) - count
    ).filter(is_burst)
    return bursts.select(
        "domain",
        instant_to_ntz(start).alias("burst_start"),
        start.alias("start"),
        count,
    )


def _epoch_hour() -> Column:
    return F.floor(F.unix_seconds("event_time") / HOUR.seconds).alias("hour")


def _epoch_hour_to_timestamp(hour: Column) -> Column:
    return F.timestamp_seconds(hour.cast("long") * HOUR.seconds)


class BurstStream(WindowedStream):
    """Detects bursts in a stream of delivered files and appends their requests to a table as each window closes."""

    def __init__(
        self,
        feed: Feed,
        folder: str,
        rule: BurstRule = BurstRule(),
        horizon: timedelta = WATERMARK_DELAY,
    ):
        super().__init__(
            feed, folder, asdict(rule), (rule.period_hours + 1) * HOUR, horizon
        )
        self.rule = rule
        self.recent = ExpiringTable(feed.spark, f"{folder}/recent", "hour")

    def find(self, lines: DataFrame) -> DataFrame:
        valid_lines = lines.filter(F.col("status") == KEPT)
        return valid_lines.select(
            "status", "user_id", "referer", "request_time", "event_time", _epoch_hour()
        )

    def closed(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        rule = self.rule
        prev_watermark_hour, watermark_hour = (
            self.late_until(i) // to_axis_distance(HOUR)
            for i in (batch_id, batch_id + 1)
        )
        first_hour = prev_watermark_hour - rule.period_hours + 1
        last_hour = watermark_hour - rule.period_hours
        recent = self.recent.advance(
            batch_df, batch_id, first_hour - rule.baseline_hours
        )
        burst_requests = find_burst_requests(
            recent.filter(
                (F.col("hour") < watermark_hour) & F.lit(first_hour <= last_hour)
            ),
            rule,
        )
        min_start, max_start = (
            instant_to_ntz(_epoch_hour_to_timestamp(F.lit(hour)))
            for hour in (first_hour, last_hour)
        )
        return burst_requests.filter(
            F.col("burst_start").between(min_start, max_start)
            & (F.col("request_time") >= min_start)
        )
