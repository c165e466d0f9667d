"""Tests for the bucketed history store of visits and labels."""

from datetime import datetime

import pytest

from tests.comparison import assert_same_rows, executed_plans
from tests.samples import DAY, LOG_HEADER, MONDAY_EPOCH, request, make_requests_df
from visitprint.errors import InputError, StorageError
from visitprint.operators.frames import create_small_dataframe
from visitprint.operators.limits import GROUP_LIMIT_SETTING
from visitprint.sources import history_store
from visitprint.sources.history_store import HistoryStore
from visitprint.sources.schemas import DELIVERIES_SCHEMA, LABELS_SCHEMA

FIRST = datetime(2024, 1, 1)
SECOND = datetime(2024, 1, 2)


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def test_merges_files_idempotently_and_joins_users_without_shuffle(
    spark, configure, monkeypatch, tmp_path
):
    configure(
        {
            GROUP_LIMIT_SETTING: "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    folder = str(tmp_path / "it's here")
    requests = [
        request("u", referer="p"),
        request("u", None, "p"),
        request("v", None, "p"),
        request("crawler", referer="0"),
    ]
    labels_df = create_small_dataframe(
        spark,
        [(2, "u", 0), (1, "u", 1), (3, "crawler", 0), (4, "absent", 1)],
        LABELS_SCHEMA.ddl,
    )
    crawler_lines = "".join(f"\ncrawler;{MONDAY_EPOCH};{page}" for page in range(40))
    deliveries = [
        (7, f"{LOG_HEADER}\nu;{MONDAY_EPOCH + DAY};p\n;1;p\nu;1;"),
        (8, LOG_HEADER + crawler_lines),
        (8, LOG_HEADER + crawler_lines),
    ]
    files_df = create_small_dataframe(
        spark,
        [(file_id, SECOND, content) for file_id, content in deliveries],
        DELIVERIES_SCHEMA.ddl,
    )
    store = HistoryStore(spark, "people", folder, buckets=3)
    with pytest.raises(InputError, match="No history store"):
        store.add_files(files_df)
    store.start(make_requests_df(spark, requests), labels_df)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(history_store, "publish_text", lambda *_: 1 / 0)
        store.add_files(files_df.filter("file_id = 7"))
    # Simulate a restart: a session without a metastore starts with an empty catalog.
    for table_suffix in ("visits", "labels"):
        spark.sql(f"DROP TABLE people_{table_suffix}")
    store = HistoryStore(spark, "people", folder)
    store.start(make_requests_df(spark, requests), labels_df)
    with executed_plans(spark) as plans:
        store.add_files(files_df)
    store.add_files(files_df)

    crawler_visits = [
        ("crawler", str(page), 1 + (page == 0), FIRST, FIRST, 0) for page in range(40)
    ]
    expected = [
        ("u", "p", 3, FIRST, SECOND, 1),
        ("v", "p", 1, None, None, None),
        *crawler_visits,
    ]
    assert_same_rows(store.labelled_visits().collect(), expected)
    assert any("Bucketed: true" in plan for plan in plans)
    counts_df = spark.sql(
        "SELECT heavy, count(*), count(DISTINCT _metadata.file_name) FROM people_visits GROUP BY heavy"
    )
    (_, regular_row_count, _), (_, skewed_row_count, skewed_file_count) = sorted(
        counts_df.collect()
    )
    assert (regular_row_count, skewed_row_count) == (2, 40) and skewed_file_count > 1
    assert len(store.superseded_folders()) == 4

    store.replace_labels(
        create_small_dataframe(spark, [(1, "v", 1)], LABELS_SCHEMA.ddl)
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_df = spark.sql(
        "SELECT user_id, sum(requests) FROM people_visits JOIN people_labels USING (user_id) GROUP BY 1"
    )
    assert "SortMergeJoin" in get_final_plan(
        joined_df
    ) and "Exchange" not in get_final_plan(joined_df)
    assert joined_df.collect() == [("v", 1)]


def test_rejects_conflicting_or_invalid_store_names(spark, tmp_path):
    spark.range(3).write.saveAsTable("taken_visits", path=str(tmp_path / "theirs"))
    with pytest.raises(StorageError, match="another table"):
        HistoryStore(spark, "taken", str(tmp_path / "store"))
    assert spark.table("taken_visits").count() == 3
    with pytest.raises(InputError, match="only letters"):
        HistoryStore(spark, "a b", str(tmp_path / "store"))
