"""Test page vector statistics, including when the lookup is too large to broadcast."""

from tests.comparison import assert_same_rows
from visitprint.features import events
from visitprint.features.topics import aggregate_page_vectors
from visitprint.operators.frames import create_small_dataframe


def test_regular_and_high_volume_users_share_one_referer_join(
    spark, as_if_large, monkeypatch
):
    input_counts = []
    original_join = events.fanout_join
    monkeypatch.setattr(
        events,
        "fanout_join",
        lambda df, *args: input_counts.append(df.count()) or original_join(df, *args),
    )
    rows = [
        ("heavy", "a", 2),
        ("heavy", "a", 1),
        ("heavy", "b", 1),
        ("light", "b", 1),
        ("lost", None, 1),
    ]
    requests_df = create_small_dataframe(
        spark, rows, "user_id string, referer string, weight bigint"
    )
    vectors_df = create_small_dataframe(
        spark, [("a", 1.0), ("b", 5.0)], "referer string, component0 double"
    )
    stats_df = aggregate_page_vectors(requests_df, vectors_df)
    expected = [
        ("heavy", 4, 2.0, 1.0, 5.0, 1.0, 2.0),
        ("light", 1, *[5.0] * 4, None),
        ("lost", 0, *[None] * 5),
    ]
    assert_same_rows(stats_df.collect(), expected)
    assert input_counts == [2, 2]


def test_all_components_share_one_collect_list(spark, capsys):
    rows = [("both", "a", 2), ("both", "b", 1), ("one", "b", 3)]
    requests_df = create_small_dataframe(
        spark, rows, "user_id string, referer string, weight bigint"
    )
    schema = "referer string, component0 double, component1 double"
    stats_df = aggregate_page_vectors(
        requests_df,
        create_small_dataframe(spark, [("a", 1.0, 0.1), ("b", 4.0, None)], schema),
    )
    stats_df.explain()
    assert capsys.readouterr().out.count("partial_collect_list") == 1
    expected_both = "both", 3, 2.0, 1.0, 4.0, 1.0, 3**0.5, 2, *[0.1] * 4, 0.0
    assert_same_rows(
        stats_df.collect(), [expected_both, ("one", 3, *[4.0] * 4, 0.0, 0, *[None] * 5)]
    )
