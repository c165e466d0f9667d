"""Test as-of and band joins against nested-loop reference implementations."""

import math
import random
from datetime import date, datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, executed_plans
from tests.samples import DAY, INF, MONDAY_EPOCH, NAN, request, make_requests_df
from visitprint.audiences.controls import match_controls
from visitprint.errors import InputError
from visitprint.features.activity import weekly_snapshots, join_snapshots_as_of
from visitprint.operators.as_of import as_of_join
from visitprint.operators.bands import band_join, summarize_band_neighbours
from visitprint.operators.frames import create_small_dataframe

FACTS = "id int, key string, at double"
VERSIONS = "key string, since double, version int"
CROSS_JOIN_OPERATORS = ("NestedLoop", "Cartesian")


def is_number(value) -> bool:
    return value is not None and math.isfinite(value)


def make_skewed_rows(seed: int, size: int) -> list[tuple]:
    """Generate (number, key, time) rows with ties, duplicates, a hot key (a third of the rows) and many rare keys."""
    choice = random.Random(seed).choice
    keys = ["crawler"] * 40 + [None] * 10 + [f"k{number}" for number in range(70)]
    times = [None, NAN, INF, *(step / 2 for step in range(-20, 20))]
    rows = [
        (choice([None, *range(9)]), choice(keys), choice(times)) for _ in range(size)
    ]
    return rows + rows[:5]


@pytest.mark.parametrize(
    "options",
    [{}, {"strict": True, "tolerance": 2}, {"forward": True}],
    ids=["backward", "strict and near", "forward"],
)
def test_as_of_join_matches_brute_force(spark, as_if_large, options):
    facts = make_skewed_rows(1, 400)
    versions = [(key, time, number) for number, key, time in make_skewed_rows(2, 60)]
    sign = -1 if options.get("forward") else 1
    tolerance = options.get("tolerance", INF)

    def find_version(key, time) -> tuple:
        key_rows = [
            row
            for row in versions
            if key is not None
            and row[0] == key
            and is_number(row[1])
            and is_number(time)
        ]
        gaps = ((sign * (time - since), since, number) for _, since, number in key_rows)
        candidates = [
            row
            for row in gaps
            if 0 <= row[0] <= tolerance and (row[0] or not options.get("strict"))
        ]
        return max(
            candidates,
            key=lambda row: (-row[0], row[2] is not None, row[2]),
            default=(None,) * 3,
        )[1:]

    dfs = create_small_dataframe(spark, facts, FACTS), create_small_dataframe(
        spark, versions, VERSIONS
    )
    joined_df = as_of_join(*dfs, "key", "at", "since", bucket=1.5, **options)
    assert joined_df.columns == ["id", "key", "at", "since", "version"]
    expected = [(*fact, *find_version(*fact[1:])) for fact in facts]
    assert sorted(repr(tuple(row)) for row in joined_df.collect()) == sorted(
        map(repr, expected)
    )


@pytest.mark.parametrize("time", ["id", "500"], ids=["over time", "at one time"])
def test_as_of_join_spreads_hot_key_across_partitions(spark, as_if_large, time):
    facts_df = spark.range(1000, numPartitions=16).selectExpr(
        "'crawler' AS key", f"{time} AS at"
    )
    versions_df = create_small_dataframe(spark, [("crawler", -1.0, 7)], VERSIONS)
    joined_df = as_of_join(facts_df, versions_df, "key", "at", "since", bucket=2)
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id(), "version").count().collect()
    )
    assert {row.version for row in partition_counts} == {7} and max(
        row["count"] for row in partition_counts
    ) < 600


def test_weekly_snapshot_is_joined_only_once_week_has_ended(spark):
    times = [
        MONDAY_EPOCH,
        MONDAY_EPOCH + 7 * DAY - 0.000001,
        MONDAY_EPOCH + 7 * DAY,
        MONDAY_EPOCH + 700 * DAY,
        None,
    ]
    log_df = make_requests_df(
        spark,
        [request("u", time) for time in times]
        + [request(None, MONDAY_EPOCH + 9 * DAY)],
    )
    joined_df = join_snapshots_as_of(log_df, weekly_snapshots(log_df)).select(
        "request_ts", "week_start", "requests_count"
    )
    snapshots_by_ts = {
        str(times[2]): (date(2024, 1, 1), 2),
        str(times[3]): (date(2024, 1, 8), 3),
    }
    expected = [
        (row.request_ts, *snapshots_by_ts.get(row.request_ts, (None, None)))
        for row in log_df.collect()
    ]
    assert_same_rows(joined_df.collect(), expected)


@pytest.mark.parametrize(
    "low, high, on", [(-1, 0.5, ["key"]), (2, 2, [])], ids=["keyed band", "no width"]
)
def test_band_join_matches_brute_force_without_cross_join(
    spark, as_if_large, low, high, on
):
    left = make_skewed_rows(3, 120)
    right = make_skewed_rows(4, 80)
    anchors_df = create_small_dataframe(
        spark, right, "other int, key string, anchor double"
    ).select("other", "anchor", *on)
    with executed_plans(spark) as plans:
        joined_df = band_join(
            create_small_dataframe(spark, left, FACTS),
            anchors_df,
            "at",
            "anchor",
            low,
            high,
            on,
        )
        pairs = joined_df.select("id", "at", "other", "anchor").collect()
    expected = [
        (number, at, other, anchor)
        for number, key, at in left
        for other, other_key, anchor in right
        if is_number(at) and is_number(anchor) and low <= at - anchor <= high
        if not on or (key is not None and key == other_key)
    ]
    assert_same_rows(pairs, expected)
    assert expected and not any(
        name in plan for plan in plans for name in CROSS_JOIN_OPERATORS
    )


def test_band_join_with_day_interval_ignores_dst(spark):
    noon = datetime(2024, 3, 9, 12)
    left_df = create_small_dataframe(
        spark,
        [(noon + timedelta(hours=hours),) for hours in (23, 24, 25)],
        "at timestamp_ntz",
    )
    right_df = create_small_dataframe(spark, [(noon,)], "anchor timestamp_ntz")
    day = timedelta(days=1)
    assert band_join(left_df, right_df, "at", "anchor", day, day).collect() == [
        (noon + day, noon)
    ]
    with pytest.raises(InputError, match="before it starts"):
        band_join(left_df, right_df, "at", "anchor", day, -day)


def test_band_neighbour_summary_matches_brute_force(spark, as_if_large):
    centres = make_skewed_rows(5, 60)
    points = [(number or 0, time) for number, _, time in make_skewed_rows(6, 15)]
    dfs = create_small_dataframe(spark, centres, FACTS), create_small_dataframe(
        spark, points, "id int, at double"
    )
    expected = []
    for centre in set(filter(is_number, (time for *_, time in centres))):
        neighbours = sorted(
            (abs(at - centre), n, at)
            for n, at in points
            if is_number(at) and abs(at - centre) <= 1
        )
        sides = (
            [row[1:] for row in neighbours if (row[2] > centre) == above] + [None]
            for above in (False, True)
        )
        expected.append((centre, len(neighbours), *(side[0] for side in sides)))
    actual = summarize_band_neighbours(*dfs, "at", 1).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_matches_controls_by_exact_fractions_with_many_ties(spark, as_if_large):
    rng, scale = random.Random(7), 10**11
    scores = [(1, 2)] * 20 + [
        (2, 4),
        (51, 100),
        (49, 100),
        (1, 3),
        (7, 10),
        (141, 200),
        (139, 200),
        (9, 10),
    ]
    users = [
        (f"u{rng.random()}", rng.randrange(2), *rng.choice(scores)) for _ in range(600)
    ]
    users += [
        ("alone", 1, 1, 100),
        ("tie", 1, 1, 5),
        ("é", 0, 19, 100),
        ("z", 0, 21, 100),
        ("edge", 1, 4, 5),
    ]
    users += [
        ("just out", 0, 81 * scale // 100 + 1, scale),
        ("just in", 0, 79 * scale // 100, scale),
    ]
    negatives = [
        (Fraction(*score), user) for user, target, *score in users if not target
    ]
    expected = []
    for user, _, *score in (row for row in users if row[1]):
        user_score = Fraction(*score)
        matches = sorted(
            (abs(user_score - s), other, float(s))
            for s, other in negatives
            if abs(user_score - s) <= Fraction(1, 100)
        )
        expected.append(
            (
                user,
                float(user_score),
                len(matches),
                *(matches[0][1:] if matches else (None, None)),
            )
        )
    df = create_small_dataframe(
        spark, users, "user_id string, target int, numerator bigint, denominator bigint"
    )
    with executed_plans(spark) as plans:
        assert_same_rows(match_controls(df).collect(), expected)
    controls = {row[0]: row[2:4] for row in expected}
    assert [controls[user] for user in ("alone", "tie", "edge")] == [
        (0, None),
        (2, "z"),
        (1, "just in"),
    ]
    assert not any(name in plan for plan in plans for name in CROSS_JOIN_OPERATORS)
