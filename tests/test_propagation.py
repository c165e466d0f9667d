"""Test label propagation when neither side of its joins can be broadcast."""

from tests.comparison import assert_same_rows
from tests.samples import request, make_requests_df
from visitprint.learning.propagation import propagate_labels
from visitprint.operators.frames import create_small_dataframe
from visitprint.operators.lookups import LookupJoin


def test_repeated_join_shuffles_only_lookup_side(spark, as_if_large):
    facts_df = spark.range(200).selectExpr("least(id, 50) AS id")
    lookup_df = spark.range(99).selectExpr("id", "-id AS value")
    with LookupJoin.choose(facts_df, lookup_df, "id").repeated(facts_df) as join:
        joined_df = join(lookup_df)
        assert (
            joined_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("ENSURE_REQUIREMENTS")
            == 1
        )
        assert_same_rows(
            joined_df.collect(), [(min(i, 50), -min(i, 50)) for i in range(200)]
        )


def test_propagation_weights_by_request_count_in_both_directions(spark, as_if_large):
    visits = [
        ("one", "a"),
        ("one", "a"),
        ("zero", "b"),
        ("free", "a"),
        ("free", "a"),
        ("free", "b"),
        ("lone", None),
    ]
    log_df = make_requests_df(
        spark, [request(user, referer=page) for user, page in visits]
    )
    labels_df = create_small_dataframe(
        spark,
        [(1, "one", 1), (2, "zero", 0)],
        "row_order bigint, user_id string, target int",
    )
    expected = [
        ("one", True, 1.0),
        ("zero", True, 0.0),
        ("free", False, 1.75 / 3),
        ("lone", False, 0.5),
    ]
    assert_same_rows(
        propagate_labels(log_df, labels_df, iterations=1).collect(), expected
    )
