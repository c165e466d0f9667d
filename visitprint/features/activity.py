"""Per-user activity features: request counts, time statistics, weekly snapshots and sessions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitprint.features.events import (
    drop_null_keys,
    filter_timed_requests,
    weight_by_join_fanout,
    with_time_columns,
)
from visitprint.features.layout import CALENDAR_SIZES
from visitprint.features.shares import crosstab_aggregates
from visitprint.functions.times import week_start
from visitprint.operators.as_of import as_of_join


def requests_per_user(log: DataFrame) -> DataFrame:
    """Count the raw `requests` for each user."""
    return drop_null_keys(log).groupBy("user_id").agg(F.count("*").alias("requests"))


def request_counts(log: DataFrame, vectors: DataFrame, geo: DataFrame) -> DataFrame:
    """Return each user's `raw_requests`, and their `requests_count` after join fan-out from duplicate lookup keys."""
    events = weight_by_join_fanout(
        weight_by_join_fanout(drop_null_keys(log), geo, "geo_id"), vectors, "referer"
    )
    return events.groupBy("user_id").agg(
        F.count("*").alias("raw_requests"), F.sum("weight").alias("requests_count")
    )


def time_aggregates(weight_sql: str = "1") -> list[Column]:
    """Return the mean, min, max and range aggregates of `seconds`, including values too large for a timestamp."""
    return [
        F.expr(
            f"sum(seconds * {weight_sql}) / sum({weight_sql}) FILTER (WHERE seconds IS NOT NULL) AS ts_mean"
        ),
        F.expr("min(seconds) AS ts_min"),
        F.expr("max(seconds) AS ts_max"),
        F.expr("max(seconds) - min(seconds) AS ts_range"),
    ]


def time_stats(log: DataFrame) -> DataFrame:
    """Compute time statistics per user. They are null for users with no numeric request timestamp."""
    events = with_time_columns(drop_null_keys(log))
    return events.groupBy("user_id").agg(
        F.count("seconds").alias("value_count"), *time_aggregates()
    )


def weekly_snapshots(log: DataFrame) -> DataFrame:
    """Compute each user's cumulative activity and time features as of the end of every UTC week they were active in.

    Requests are pre-aggregated by week, so each window partition has one row per week regardless of request volume.
    """
    weekly_totals = (
        filter_timed_requests(drop_null_keys(log))
        .groupBy("user_id", week_start(F.col("request_time")).alias("week_start"))
        .agg(
            F.count("*").alias("week_requests"),
            F.sum("seconds").alias("week_sum"),
            F.min("seconds").alias("week_min"),
            F.max("seconds").alias("week_max"),
            *(
                aggregate
                for part, size in CALENDAR_SIZES.items()
                for aggregate in crosstab_aggregates(part, range(size))
            ),
        )
    )
    window_sql = (
        "OVER (PARTITION BY user_id ORDER BY week_start ROWS UNBOUNDED PRECEDING)"
    )
    running_count = f"sum(week_requests) {window_sql}"
    share_exprs = {
        part: ", ".join(
            f"sum({part}_counts[{value}]) {window_sql} / {running_count}"
            for value in range(size)
        )
        for part, size in CALENDAR_SIZES.items()
    }
    return weekly_totals.selectExpr(
        "user_id",
        "week_start",
        "week_requests",
        f"{running_count} AS requests_count",
        f"sum(week_sum) {window_sql} / {running_count} AS ts_mean",
        f"min(week_min) {window_sql} AS ts_min",
        f"max(week_max) {window_sql} AS ts_max",
        *(f"array({exprs}) AS {part}_freq" for part, exprs in share_exprs.items()),
    )


def join_snapshots_as_of(log: DataFrame, snapshots: DataFrame) -> DataFrame:
    """As-of join each request to its user's latest completed `weekly_snapshots` row, with nulls if there is none.

    A snapshot takes effect on the Monday after its week, which prevents leakage from the request's own week or later.
    """
    requests = with_time_columns(log).select(*log.columns, "request_time")
    dated_snapshots = snapshots.withColumn("known_from", F.date_add("week_start", 7))
    joined = as_of_join(
        requests,
        dated_snapshots,
        "user_id",
        "request_time",
        "known_from",
        bucket=timedelta(hours=1),
    )
    return joined.drop("request_time", "known_from")


def session_features(log: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Compute session count and length statistics per user. Inactivity longer than `gap_seconds` starts a new session.

    Requests in the same time bucket of that width always share a session, so they are pre-aggregated before the
    shuffle and the window functions process one row per user and bucket instead of one per request.
    """
    buckets = (
        filter_timed_requests(drop_null_keys(log))
        .groupBy("user_id", F.floor(F.col("seconds") / gap_seconds).alias("slot"))
        .agg(
            F.min("seconds").alias("start"),
            F.max("seconds").alias("end"),
            F.count("*").alias("requests"),
        )
    )
    window = Window.partitionBy("user_id").orderBy("slot")
    sessions = (
        buckets.withColumn(
            "after_pause", F.col("start") - F.lag("end").over(window) > gap_seconds
        )
        .withColumn("session", F.count_if("after_pause").over(window))
        .groupBy("user_id", "session")
        .agg(
            F.sum("requests").alias("requests"),
            (F.max("end") - F.min("start")).alias("seconds"),
        )
    )
    return sessions.groupBy("user_id").agg(
        F.count("*").alias("sessions"),
        F.avg("requests").alias("mean_requests"),
        F.avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("longest_seconds"),
        F.avg((F.col("requests") == 1).cast("int")).alias("single_request_share"),
    )
