"""Sessionize requests by user, recording each session's start and end times and its entry and exit domains.

`find_sessions` supports both static and streaming DataFrames. In a stream, a session stays open until the watermark
passes its inactivity gap, so a late-arriving request can still extend it or merge two sessions.

A session window shuffles all of a user's rows to one task. To limit skew, requests are first pre-aggregated in parallel
by user and second. Even a high-volume crawler then contributes at most 86,400 rows per day to its session window.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitprint.errors import InputError
from visitprint.functions.referers import referer_domain
from visitprint.streaming.base import Feed
from visitprint.streaming.dedup import WATERMARK_DELAY, KEPT
from visitprint.streaming.periods import WindowedStream

SESSION_GAP_SECONDS = 1800


def find_sessions(
    lines: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return one row per session of kept requests with a non-null user. Expects the output of `deduplicate_lines`.

    A gap longer than `gap_seconds`, with both timestamps truncated to seconds, starts a new session. Each row has
    `first_time`, `last_time` and `requests`, plus the first and last requests' domains as `entry_domain` and `exit_domain`.
    Ties on request time are broken by domain.
    """
    _validate_session_gap(gap_seconds)
    time_and_domain = F.struct(
        "request_time", referer_domain(F.col("referer")).alias("domain")
    )
    requests = lines.filter((F.col("status") == KEPT) & F.col("user_id").isNotNull())
    per_second = requests.groupBy("user_id", F.window("event_time", "1 second")).agg(
        F.count("*").alias("requests"),
        F.min(time_and_domain).alias("entry"),
        F.max(time_and_domain).alias("exit"),
    )
    per_second = per_second.select(
        "user_id", "requests", "entry", "exit", F.window_time("window").alias("second")
    )
    sessions = per_second.groupBy(
        "user_id", F.session_window("second", f"{gap_seconds} seconds")
    ).agg(
        F.sum("requests").alias("requests"),
        F.min("entry").alias("entry"),
        F.max("exit").alias("exit"),
    )
    return sessions.selectExpr(
        "user_id",
        "entry.request_time AS first_time",
        "exit.request_time AS last_time",
        "requests",
        "entry.domain AS entry_domain",
        "exit.domain AS exit_domain",
    )


class SessionStream(WindowedStream):
    """Sessionizes a stream of delivered files and appends each session to a table once the watermark closes it."""

    def __init__(
        self,
        feed: Feed,
        folder: str,
        gap_seconds: int = SESSION_GAP_SECONDS,
        horizon: timedelta = WATERMARK_DELAY,
    ):
        _validate_session_gap(gap_seconds)
        # Add two seconds: the gap starts at the end of the last request's second, and the watermark must pass the gap's end.
        super().__init__(
            feed,
            folder,
            {"gap_seconds": gap_seconds},
            timedelta(seconds=gap_seconds + 2),
            horizon,
        )
        self.gap_seconds = gap_seconds

    def find(self, lines: DataFrame) -> DataFrame:
        return find_sessions(lines, self.gap_seconds)


def _validate_session_gap(gap_seconds: int) -> None:
    """Require a gap of at least one second. Spark silently drops every row if the session gap is not positive."""
    if gap_seconds < 1:
        raise InputError(
            f"The pause that ends a session must be at least one second, not {gap_seconds}"
        )
