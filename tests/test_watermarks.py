"""Test watermarked streams against Python references after a crash, and check state eviction."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from tests.comparison import assert_same_rows
from tests.samples import DAY, HOUR, MONDAY_EPOCH, write_parquet
from visitprint.cli import main
from visitprint.functions.times import ntz_to_instant
from visitprint.operators.bands import band_join

# Covers the weekend when daylight saving time starts in the test session's time zone.
START_EPOCH = MONDAY_EPOCH + 67 * DAY


def epoch_to_datetime(seconds: float) -> datetime:
    return datetime(1970, 1, 1) + timedelta(seconds=seconds)


def make_log_row(user, time, domain="a.test", geo_id="1") -> tuple:
    return (
        user,
        None if time is None else str(time),
        domain and f"https://{domain}/",
        geo_id,
        None,
    )


def reference_bursts(classified_rows: list[tuple]) -> list[tuple]:
    accepted = [
        (row[2][8:-1] if row[2] else "unknown", float(row[1]), row)
        for row in classified_rows
        if row[-1] == "kept"
    ]
    hourly_counts = Counter((domain, time // HOUR) for domain, time, _ in accepted)
    return [
        (
            domain,
            epoch_to_datetime(hour * HOUR),
            count,
            row[0],
            row[2],
            epoch_to_datetime(time),
        )
        for (domain, hour), count in hourly_counts.items()
        if count >= 2
        and 6 * count > sum(hourly_counts[domain, hour - lag] for lag in range(1, 25))
        for row_domain, time, row in accepted
        if row_domain == domain and hour <= time / HOUR < hour + 2
    ]


def reference_sessions(classified_rows: list[tuple]) -> list[tuple]:
    accepted = [row for row in classified_rows if row[-1] == "kept" and row[0]]
    sessions = []
    for user, time, domain in sorted(
        (row[0], float(row[1]), row[2][8:-1] if row[2] else "unknown")
        for row in accepted
    ):
        if (
            not sessions
            or sessions[-1][0] != user
            or int(time) - int(sessions[-1][1][-1]) > 1800
        ):
            sessions.append((user, [], []))
        sessions[-1][1].append(time)
        sessions[-1][2].append(domain)
    return [
        (
            user,
            epoch_to_datetime(times[0]),
            epoch_to_datetime(times[-1]),
            len(times),
            domains[0],
            domains[-1],
        )
        for user, times, domains in sessions
    ]


def test_stream_stream_band_join_with_different_watermarks(spark, configure, tmp_path):
    configure({"spark.sql.shuffle.partitions": "1"})

    def create_stream(name: str, delay: str, hours):
        schema = f"key string, {name} int, at timestamp_ntz"
        write_parquet(
            tmp_path / name / "0.parquet",
            [("k", n, epoch_to_datetime(START_EPOCH + n * HOUR)) for n in hours],
            schema,
        )
        df = spark.readStream.schema(schema).parquet(str(tmp_path / name))
        return df.select(
            "key", name, ntz_to_instant(df.at).alias(f"{name}_time")
        ).withWatermark(f"{name}_time", delay)

    clicks_df = create_stream("click", "1 hour", range(100))
    offers_df = create_stream("offer", "3 hours", [10, 30, 99])
    joined_df = band_join(
        clicks_df,
        offers_df,
        "click_time",
        "offer_time",
        timedelta(0),
        timedelta(hours=30),
        on=["key"],
    )
    writer = joined_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    query = writer.start(str(tmp_path / "pairs"))
    query.awaitTermination()
    expected = [
        (click, offer)
        for click in range(100)
        for offer in (10, 30, 99)
        if 0 <= click - offer <= 30
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "pairs")).select("click", "offer").collect(),
        expected,
    )
    assert query.lastProgress.stateOperators[0].numRowsTotal < 10
