"""Test how UserStatsStream aggregates a single micro-batch."""

from tests.comparison import assert_same_rows
from tests.samples import request, make_requests_df
from visitprint.operators.frames import create_small_dataframe
from visitprint.streaming.aggregates import UserStatsStream
from visitprint.streaming.base import Feed


def test_summary_repartitions_low_volume_users_and_returns_one_row_per_user(
    spark, tmp_path
):
    visits = [("crawler", "a"), ("crawler", "b")] * 50 + [
        (f"u{number}", "a") for number in range(100)
    ]
    requests_df = make_requests_df(
        spark, [request(user, referer=page) for user, page in visits]
    )
    vectors_df = create_small_dataframe(
        spark, [("a", 1.0), ("a", 3.0), ("b", 8.0)], "referer string, component0 double"
    )
    summary_df = UserStatsStream(
        Feed(spark, str(tmp_path / "feed")), str(tmp_path / "job"), vectors_df
    ).summarize(requests_df)
    expected = [
        ("crawler", 100, 150, 4.0),
        *((f"u{number}", 1, 2, 2.0) for number in range(100)),
    ]
    assert_same_rows(
        summary_df.select(
            "user_id", "requests", "component0.n", "component0.mean"
        ).collect(),
        expected,
    )
    assert (
        "RepartitionByExpression [user_id"
        in summary_df._jdf.queryExecution().optimizedPlan().toString()
    )
