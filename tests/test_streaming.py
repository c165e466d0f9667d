"""Test that each stream matches the batch result after losing its last commit and restarting."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.samples import EDGE_CASE_TABLES, request, make_requests_df, write_parquet
from visitprint.errors import StorageError
from visitprint.features.activity import requests_per_user, time_stats
from visitprint.features.events import (
    enrich_events,
    filter_to_roster,
    filter_timed_requests,
)
from visitprint.features.topics import vector_stats
from visitprint.features.vocabulary import FIELDS, fit_levels, with_bucketed_categories
from visitprint.quality.inputs import flag_missing_data
from visitprint.sources.schemas import REQUESTS_SCHEMA
from visitprint.sources.tables import SCHEMAS, Tables
from visitprint.streaming.aggregates import (
    CategorySharesStream,
    HourlyQualityStream,
    UserStatsStream,
)
from visitprint.streaming.base import ROCKSDB_PROVIDER, STATE_STORE_SETTING, Feed
from visitprint.streaming.ingest import EventStream


@pytest.fixture
def awkward(spark, awkward_folder):
    return Tables(spark, awkward_folder)


@pytest.fixture
def run_with_crash(spark, tmp_path):
    def run_job(job_type, table, *args):
        rows = EDGE_CASE_TABLES[table]
        schema = SCHEMAS[table]
        source = Feed(spark, str(tmp_path / "feed"), schema, files_per_batch=1)
        write_parquet(tmp_path / "feed/first.parquet", rows[::2], schema.ddl)
        job_type(source, str(tmp_path / "job"), *args).catch_up()
        # Without its commit log entry, Spark treats the batch as incomplete and replays it.
        for commit_file in (tmp_path / "job/progress/commits").iterdir():
            commit_file.unlink()
        write_parquet(tmp_path / "feed/second.parquet", rows[1::2], schema.ddl)
        resumed_job = job_type(source, str(tmp_path / "job"), *args)
        resumed_job.catch_up()
        return resumed_job

    return run_job


def test_events_match_batch_after_restart(run_with_crash, as_if_large, awkward):
    lookups = awkward.referer_vectors, awkward.geo_info
    job = run_with_crash(EventStream, "test_log", awkward.test_users, *lookups)
    expected_df = enrich_events(
        filter_to_roster(awkward.test_log, awkward.test_users), *lookups
    )
    assert_same_rows(job.result().collect(), expected_df.collect())


def test_stream_started_on_empty_folder_spreads_later_hot_key(
    spark, as_if_large, configure, awkward, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "8"})
    (tmp_path / "feed").mkdir()
    for number in range(4):
        write_parquet(
            tmp_path / f"later/{number}.parquet",
            [request("crawler", geo_id="5")] * 100,
            REQUESTS_SCHEMA.ddl,
        )
    lookups = awkward.test_users, awkward.referer_vectors.limit(1), awkward.geo_info
    job = EventStream(
        Feed(spark, str(tmp_path / "feed")), str(tmp_path / "job"), *lookups
    )
    query = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
        (tmp_path / "later").rename(tmp_path / "feed")
        query.processAllAvailable()
    finally:
        query.stop()
    rows_per_file = [
        row["count"]
        for row in job.result().groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 400 and len(rows_per_file) > 1


def test_user_stats_match_batch_after_restart(run_with_crash, as_if_large, awkward):
    job = run_with_crash(UserStatsStream, "train_log", awkward.referer_vectors)
    means = defaultdict(list)
    stddevs = defaultdict(list)
    for row in sorted(
        vector_stats(awkward.train_log, awkward.referer_vectors).fillna(0).collect()
    ):
        means[row.user_id].append(row.mean_value)
        stddevs[row.user_id].append(row.std_value)
    time_stats_df = (
        time_stats(awkward.train_log).drop("value_count", "ts_range").fillna(0)
    )
    users = (
        requests_per_user(awkward.train_log).join(time_stats_df, "user_id").collect()
    )
    expected = [(*user, means[user.user_id], stddevs[user.user_id]) for user in users]
    assert_same_rows(job.result().collect(), expected)


def test_category_shares_match_batch_after_restart(
    spark, run_with_crash, awkward, tmp_path
):
    levels = fit_levels(awkward.train_log)
    job = run_with_crash(CategorySharesStream, "test_log", levels)
    rows = (
        with_bucketed_categories(awkward.test_log, levels)
        .filter("user_id IS NOT NULL")
        .collect()
    )
    totals = Counter(row.user_id for row in rows)
    counts = Counter(
        (row.user_id, field, row[f"{field}_top"]) for row in rows for field in FIELDS
    )
    assert_same_rows(
        job.result().collect(),
        [(*key, count, count / totals[key[0]]) for key, count in counts.items()],
    )
    assert ROCKSDB_PROVIDER in (tmp_path / "job/progress/offsets/1").read_text()
    assert spark.conf.get(STATE_STORE_SETTING, None) is None
    with pytest.raises(StorageError, match="other settings"):
        CategorySharesStream(job.feed, job.folder, {**levels, "os": ["Oak"]})


def test_hourly_quality_matches_batch_after_restart(run_with_crash, awkward):
    lookups = awkward.referer_vectors, awkward.geo_info
    job = run_with_crash(HourlyQualityStream, "train_log", *lookups)
    flags_by_hour = defaultdict(list)
    for row in flag_missing_data(
        filter_timed_requests(awkward.train_log), *lookups
    ).collect():
        hour = row.request_time.replace(minute=0, second=0, microsecond=0)
        flags_by_hour[hour].append(
            (1, row.no_user, row.no_domain, row.no_vector, row.no_geo)
        )
    assert_same_rows(
        job.result().collect(),
        [(hour, *map(sum, zip(*flags))) for hour, flags in flags_by_hour.items()],
    )
