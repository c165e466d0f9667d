"""Test subtotals, set sketches and funnels against expected results computed without Spark."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations, permutations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import samples
from tests.comparison import assert_same_rows, executed_plans, run_duckdb_sql
from visitprint.audiences.breakdowns import subtotals_by_geo_and_os
from visitprint.audiences.overlap import (
    estimate_audience_size,
    estimate_pairwise_overlap,
    build_audience_sketches,
    weekly_retention,
)
from visitprint.errors import InputError
from visitprint.operators.frames import create_small_dataframe
from visitprint.operators.funnels import FunnelMatcher, count_funnels
from visitprint.operators.set_sketches import PRECISION, merge_set_sketches
from visitprint.operators.subtotals import build_grouping_sets
from visitprint.plans import audiences as plans
from visitprint.plans.sql_fragments import DOMAIN_EXPR
from visitprint.sources.schemas import LABELS_SCHEMA, GEO_SCHEMA


def test_grouping_sets_combine_rollups_and_cubes():
    assert build_grouping_sets(["a_id", "b"]) == {
        "total": [],
        "a": ["a_id"],
        "a_b": ["a_id", "b"],
    }
    assert set(build_grouping_sets(["a"], ["b"])) == {"total", "a", "b", "a_b"}


def test_subtotals_distinguish_null_geo_and_count_distinct_users(spark):
    visits = [("u", "1"), ("u", "2"), ("v", "2"), ("v", "nowhere"), (None, None)]
    log_df = samples.make_requests_df(
        spark, [samples.request(user_id, geo_id=geo_id) for user_id, geo_id in visits]
    )
    geo_df = create_small_dataframe(
        spark,
        [("1", "c", "r", None), ("1", "c", "r", None), ("2", "c", None, None)],
        GEO_SCHEMA.ddl,
    )
    labels_df = create_small_dataframe(
        spark, [(1, "u", 1), (2, "u", 0), (3, "v", 0)], LABELS_SCHEMA.ddl
    )
    report_df = subtotals_by_geo_and_os(log_df, labels_df, geo_df)
    expected_by_geo = [
        ("total", None, None, 6, 2, 2, 1, 0.5),
        ("country", "c", None, 4, 2, 2, 1, 0.5),
        ("country", None, None, 2, 1, 1, 0, 0.0),
        ("country_region", "c", "r", 2, 1, 1, 1, 1.0),
        ("country_region", "c", None, 2, 2, 2, 1, 0.5),
        ("country_region", None, None, 2, 1, 1, 0, 0.0),
    ]
    expected_by_geo_and_os = [
        (f"{level}_os".removeprefix("total_"), country, region, "Oak", *counts)
        for level, country, region, *counts in expected_by_geo
    ]
    assert_same_rows(
        report_df.collect(),
        [(*row[:3], None, *row[3:]) for row in expected_by_geo]
        + expected_by_geo_and_os,
    )
    assert (
        report_df._jdf.queryExecution().optimizedPlan().toString().count("Expand") == 1
    )


@pytest.mark.parametrize(
    "folder_fixture", ["small_folder", "awkward_folder", "empty_folder"]
)
def test_overlap_is_exact_for_small_audiences(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    visits = run_duckdb_sql(f"SELECT {DOMAIN_EXPR}, user_id FROM train_log", folder)
    visit_counts = Counter(domain for domain, _ in visits)
    users_by_domain = defaultdict(set)
    for domain, user_id in visits:
        users_by_domain[domain] |= {user_id} - {None}
    top_domains = sorted(
        sorted(visit_counts, key=lambda domain: (-visit_counts[domain], domain))[:100]
    )
    expected = [
        (
            a,
            b,
            len(users_by_domain[a] | users_by_domain[b]),
            len(users_by_domain[a] & users_by_domain[b]),
        )
        for a, b in combinations(top_domains, 2)
    ]
    assert_same_rows(plans.approx_audience_overlap(spark, folder).collect(), expected)


def test_large_audience_sketches_are_accurate_and_bounded_in_size(spark):
    n_users = 600_000
    divisors = [1, 2, 3, 10, 77, 5000]
    visits_df = (
        spark.range(n_users)
        .withColumn("divisor", F.explode(F.lit(divisors)))
        .filter("id % divisor = 0")
    )
    log_df = visits_df.selectExpr(
        "string(id) AS user_id", "'https://' || divisor AS referer", "id % 7 AS day"
    )
    users_by_domain = {
        str(divisor): set(range(0, n_users, divisor)) for divisor in divisors
    }
    sketches_df = build_audience_sketches(log_df, list(users_by_domain)).cache()
    for a, b, estimated_union, estimated_overlap in estimate_pairwise_overlap(
        sketches_df
    ).collect():
        exact_union = len(users_by_domain[a] | users_by_domain[b])
        exact_overlap = len(users_by_domain[a] & users_by_domain[b])
        assert (
            abs(estimated_union - exact_union) <= 0.025 * exact_union
            and abs(estimated_overlap - exact_overlap)
            <= 0.03 * exact_overlap + 0.003 * exact_union
        )
    expected_size = len(
        users_by_domain["2"]
        & (users_by_domain["3"] | users_by_domain["77"]) - users_by_domain["10"]
    )
    assert estimate_audience_size(
        sketches_df, ["2"], ["3", "77"], ["10"]
    ) == pytest.approx(expected_size, rel=0.05)
    with pytest.raises(InputError, match="No summary"):
        estimate_audience_size(sketches_df, ["4"])
    sketches_by_domain = dict(sketches_df.collect())
    daily_sketches_df = build_audience_sketches(
        log_df.union(log_df.filter("day = 3")).repartition(3),
        list(users_by_domain),
        "day",
    )
    assert (
        dict(merge_set_sketches(daily_sketches_df, ["domain"]).collect())
        == sketches_by_domain
    )
    assert max(map(len, sketches_by_domain.values())) <= 8 * 2**PRECISION + 24
    sketches_df.unpersist()


def test_retention_counts_returning_users_from_previous_week_and_new_users_once(spark):
    users_by_week = {
        date(2024, 1, 1): "abc",
        date(2024, 1, 8): "bcd",
        date(2024, 1, 15): "ade",
        date(2024, 1, 29): "ef",
    }
    rows = [
        (user_id, "https://a.test", week)
        for week, user_ids in users_by_week.items()
        for user_id in [*user_ids, None]
    ]
    log_df = create_small_dataframe(
        spark, rows, "user_id string, referer string, week_start date"
    )
    actual = (
        weekly_retention(build_audience_sketches(log_df, ["a.test"], "week_start"))
        .orderBy("week_start")
        .collect()
    )
    assert [row[2:] for row in actual] == [(3, 0, 3), (3, 2, 1), (3, 1, 1), (2, 0, 1)]


def reference_paths(events: list[tuple[int, int]], window: int) -> set[tuple]:
    """Return all sequences of up to three steps within `window` from one user's (time, step) events."""
    sequences = (
        sequence
        for length in (1, 2, 3)
        for sequence in combinations(sorted(set(events)), length)
    )
    valid_sequences = (
        sequence
        for sequence in sequences
        if len(dict(sequence)) == len(sequence)
        and sequence[-1][0] - sequence[0][0] <= window
    )
    return {tuple(step for _, step in sequence) for sequence in valid_sequences}


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.integers(-15, 15), st.integers(0, 2)), min_size=1, max_size=30
    ),
    st.integers(0, 20),
)
def test_pruning_event_prefix_preserves_all_funnel_paths(events, window):
    matcher, events = FunnelMatcher(3, window), sorted(events)
    table = pa.Table.from_pylist(
        [
            {"user": "u", "slice": 0, "step": step, "at": timestamp}
            for timestamp, step in events
        ]
    )
    expected = sorted(matcher.path(*path) for path in reference_paths(events, window))
    for prefix_length in {1, (len(events) + 1) // 2, len(events)}:
        pruned_table = pa.concat_tables(
            [matcher.witnesses(table[:prefix_length]), table[prefix_length:]]
        )
        assert matcher.paths(pruned_table)["path"].to_pylist() == expected


def test_pruning_bounds_event_count_for_long_history():
    rng = random.Random(1)
    rows = [
        {"user": "u", "slice": 0, "step": rng.randrange(10), "at": i // 3}
        for i in range(30_000)
    ]
    assert (
        len(FunnelMatcher(10, 10_000).witnesses(pa.Table.from_pylist(rows)))
        <= 2 * 10 * 11 + 2 * 10
    )


def test_funnels_match_brute_force_across_batches_and_time_slices(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(2)
    steps = ["a", "b", "c", "D", "unused"]
    events_by_user = defaultdict(list)
    for user_id in (
        ["crawler"] * 60
        + ["spider"] * 25
        + [None] * 9
        + [f"u{i}" for i in range(100)] * 5
    ):
        max_hours = 60 if user_id in ("crawler", "spider") else 8
        events_by_user[user_id].append(
            (rng.randrange(-max_hours, max_hours), rng.choice("abcDx"))
        )
    base_time = datetime(2024, 3, 10)
    rows = [
        (user_id, step, base_time + timedelta(hours=offset))
        for user_id, events in events_by_user.items()
        for offset, step in events
    ]
    events_df = create_small_dataframe(
        spark, rows + [("u1", "a", None)], "user string, page string, at timestamp_ntz"
    )
    with executed_plans(spark) as captured_plans:
        actual = count_funnels(
            events_df,
            "user",
            "page",
            "at",
            steps,
            timedelta(hours=6),
            timedelta(hours=4),
        ).collect()
    user_counts = Counter(
        path
        for user_id, user_events in events_by_user.items()
        if user_id
        for path in reference_paths(user_events, 6)
    )
    assert_same_rows(
        actual,
        [
            (*path, user_counts[path[:1]], user_counts[path[:2]], user_counts[path])
            for path in permutations(steps, 3)
        ],
    )
    assert (
        any("ArrowEvalPythonUDTF" in plan for plan in captured_plans)
        and sum(row.users_3 for row in actual) > 40
    )
