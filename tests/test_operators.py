"""Test skew-safe operators against plain joins and brute-force results."""

import os
import random
import statistics
from collections import Counter
from itertools import accumulate
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from visitprint.errors import StorageError
from visitprint.operators.distributions import describe_values
from visitprint.operators.frames import map_concurrently, create_small_dataframe
from visitprint.operators.limits import BROADCAST_LIMIT_SETTING, GROUP_LIMIT_SETTING
from visitprint.operators.lookups import (
    fanout_join,
    fits_broadcast,
    flag_matches,
    lookup_join,
)
from visitprint.operators.ordering import (
    most_frequent,
    add_row_numbers,
    top_n_per_group,
)
from visitprint.operators.sampling import (
    allocate_class_quotas,
    assign_stratified_folds,
    stratified_split,
)
from visitprint.operators.sketches import estimate_frequent_values
from visitprint.operators.workspace import (
    checkpoint,
    materialize,
    get_shared_folder,
    temporary_tables,
)
from visitprint.sources.tables import Tables


def get_physical_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def get_partition_sizes(df) -> list[int]:
    return list(Counter(df.select(F.spark_partition_id()).collect()).values())


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the keys are 'hot' and a third are null."""
    return spark.range(0, 6000, 1, 24).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END AS key",
        "id % 2 AS fact",
    )


@pytest.fixture
def lookup(spark):
    rows = [
        ("hot", 1),
        ("hot", 1),
        ("hot", 2),
        (None, 3),
        ("unused", 4),
        *((str(n), n) for n in range(300)),
    ]
    return create_small_dataframe(spark, rows, "key string, entry int")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(as_if_large, skewed, lookup, how):
    joined_df = lookup_join(skewed, lookup, "key", how)
    assert joined_df.columns == skewed.join(lookup, "key", how).columns
    assert Counter(joined_df.collect()) == Counter(
        skewed.join(lookup, "key", how).collect()
    )


def test_salted_join_spreads_hot_and_null_keys_across_partitions(
    as_if_large, configure, skewed, lookup
):
    configure({"spark.sql.shuffle.partitions": "32"})
    sizes = get_partition_sizes(flag_matches(skewed, lookup, "key", "found"))
    assert sum(sizes) == 6000
    assert max(sizes) < 6000 / 8


@pytest.mark.parametrize("how", ["left", "inner"])
def test_fanout_join_splits_skewed_lookup_key_without_losing_rows(
    spark, as_if_large, configure, skewed, lookup, how
):
    configure({"spark.sql.shuffle.partitions": "16"})
    facts_df, skewed_lookup_df = lookup, skewed
    joined_df = fanout_join(facts_df, skewed_lookup_df, "key", how)
    assert Counter(joined_df.collect()) == Counter(
        facts_df.join(skewed_lookup_df, "key", how).collect()
    )
    sizes = get_partition_sizes(joined_df)
    assert max(sizes) < sum(sizes) / 8


@pytest.mark.parametrize("partitions", [1, 300])
def test_finds_frequent_values_regardless_of_partition_count(spark, partitions):
    df = spark.range(0, 30_000, 1, partitions)
    value = F.expr("if(id % 3 = 0, 'hot', string(id))")
    item, count, share = estimate_frequent_values(
        df, value, count=1, tracked=512
    ).first()
    assert item == "hot" and count / 30_000 == share == pytest.approx(
        1 / 3, abs=3 / 512
    )
    assert estimate_frequent_values(
        df.filter("id < 0"), value, count=1, tracked=512
    ).isEmpty()


def test_broadcasts_lookup_only_within_size_limit(spark, configure):
    configure({BROADCAST_LIMIT_SETTING: "10000"})
    assert fits_broadcast(spark.range(10).selectExpr("string(id) AS key"))
    assert fits_broadcast(spark.range(0))
    assert not fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10).selectExpr("repeat('x', 2000) AS key"))
    assert not fits_broadcast(spark.range(10).selectExpr("array(id) AS key"))


@pytest.mark.parametrize("by", [[], ["team"]])
def test_running_totals_match_sequential_sum(spark, as_if_large, by):
    rng = random.Random(5)
    rows = [
        (rng.choice("aaaabc"), place, rng.randrange(10))
        for place in rng.sample(range(5000), 600)
    ]
    expected = []
    for group in (
        [[row for row in rows if row[0] == team] for team in "abc"] if by else [rows]
    ):
        ordered = sorted(group, key=lambda row: -row[1])
        sums = list(accumulate(row[2] for row in ordered))
        expected += [
            (row[1], rank, total, sums[-1])
            for rank, (row, total) in enumerate(zip(ordered, sums), 1)
        ]
    df = create_small_dataframe(spark, rows, "team string, place int, points int")
    ranked_df = add_row_numbers(df, by, [F.desc("place")], "rank", ["points"])
    assert_same_rows(
        ranked_df.select("place", "rank", "points_running", "points_total").collect(),
        expected,
    )


def test_recomputes_same_results_after_shuffle_output_loss(
    spark, as_if_large, skewed, lookup
):
    totals_df = lookup_join(skewed, lookup, "key", "inner").groupBy("key").count()
    ranked_df = add_row_numbers(totals_df, [], ["key"], "rank", ["count"])
    expected = sorted(ranked_df.collect())
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(ranked_df.collect()) == expected


def test_top_n_applies_partial_limit_before_shuffle(skewed, capsys):
    plan = get_physical_plan(top_n_per_group(skewed, ["fact"], ["key"], 3), capsys)
    assert plan.index("Exchange") < plan.index("row_number(), 3, Partial")


def test_most_frequent_skips_nulls_and_breaks_ties_by_value(spark):
    df = create_small_dataframe(
        spark, [(None, 9), ("b", 4), ("a", 4), ("A", 1)], "value string, n int"
    )
    assert df.agg(most_frequent("n", "value")["value"]).first()[0] == "a"


@pytest.mark.parametrize("group_limit", [0, 12, 10_000])
def test_statistics_match_brute_force_for_small_and_large_groups(
    spark, as_if_large, configure, group_limit
):
    configure({GROUP_LIMIT_SETTING: str(group_limit)})
    rng = random.Random(group_limit)
    rows = [("even", 1, value, None) for value in (1.0, 2.0, 4.0, 10.0, None)]
    rows += [("same", 7, 0.1, 1e9 + 0.25), ("same", 30, 0.1, 1e9 + 0.5)]
    rows += [("none", 40, None, None), ("one", 1, -3.0, 0.0)]
    rows += [
        ("halves", 20, 1.0, -0.0),
        ("halves", 20, 2.0, 0.0),
        ("halves", 3, None, 5.0),
    ]
    for key in ["crawler"] * 300 + [f"user{rng.randrange(40)}" for _ in range(200)]:
        rows.append(
            (
                key,
                rng.randint(1, 4),
                rng.uniform(-4, 4),
                rng.choice([None, 1.0, 2.0, 3.5]),
            )
        )

    def compute_expected_stats(key, column):
        values = [
            row[column]
            for row in rows
            if row[0] == key and row[column] is not None
            for _ in range(row[1])
        ]
        if not values:
            return 0, None, None, None, None, None
        stddev = statistics.stdev(values) if len(values) > 1 else None
        return (
            len(values),
            statistics.fmean(values),
            statistics.median(values),
            max(values),
            min(values),
            stddev,
        )

    df = create_small_dataframe(
        spark, rows, "key string, weight bigint, x double, y double"
    )
    stats_by_key = {
        key: values for key, *values in describe_values(df, "key", ["x", "y"]).collect()
    }
    assert stats_by_key.keys() == {row[0] for row in rows}
    for key, values in stats_by_key.items():
        assert values == pytest.approx(
            [*compute_expected_stats(key, 2), *compute_expected_stats(key, 3)]
        )
    assert stats_by_key["even"][2] == 3
    assert stats_by_key["same"][5] == 0


@pytest.mark.parametrize(
    "sizes, expected",
    [
        ({0: 7, 1: 4}, {0: 2, 1: 1}),
        ({0: 10, 1: 5}, {0: 2, 1: 1}),
        ({0: 1, 1: 8}, {0: 0, 1: 2}),
        ({1: 6}, {1: 2}),
        ({}, {}),
    ],
)
def test_allocates_validation_quotas_by_largest_remainder(sizes, expected):
    assert allocate_class_quotas(sizes, 0.2) == expected


def test_split_is_exact_and_independent_of_partitioning(spark, as_if_large):
    users_df = spark.range(1003).selectExpr(
        "format_string('%05d', id) AS user_id", "int(id % 5 < 2) AS target"
    )
    split = stratified_split(users_df).collect()
    assert Counter((row.target, row.split) for row in split) == {
        (0, "train"): 481,
        (0, "valid"): 120,
        (1, "train"): 321,
        (1, "valid"): 81,
    }
    assert (
        420
        < statistics.fmean(int(row.user_id) for row in split if row.split == "valid")
        < 580
    )
    assert sorted(stratified_split(users_df.repartition(7)).collect()) == sorted(split)
    assert sorted(stratified_split(users_df, seed=1).collect()) != sorted(split)


def test_folds_are_balanced_within_each_class(spark, as_if_large):
    users_df = spark.range(103).selectExpr(
        "string(id) AS user_id", "int(id < 41) AS target"
    )
    sizes = Counter(
        (row.target, row.fold) for row in assign_stratified_folds(users_df).collect()
    )
    assert sorted(sizes[0, fold] for fold in range(5)) == [12, 12, 12, 13, 13]
    assert sorted(sizes[1, fold] for fold in range(5)) == [8, 8, 8, 8, 9]


def test_temporary_tables_removes_only_tables_created_in_context(spark):
    outer_df = materialize(spark.range(3))
    with temporary_tables(spark):
        (temp_df,) = map_concurrently(spark, materialize, [spark.range(3)])
        path = urlparse(temp_df.inputFiles()[0]).path
        assert path.startswith(urlparse(get_shared_folder(spark)).path)
    assert not os.path.exists(path)
    assert outer_df.count() == 3


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_checkpoint_can_be_joined_to_its_source(
    spark, configure, awkward_folder, adaptive
):
    configure({"spark.sql.adaptive.enabled": adaptive})
    log_df = Tables(spark, awkward_folder).train_log
    users_df = (
        checkpoint(log_df.groupBy("user_id").count())
        .filter("count = 1")
        .select("user_id")
    )
    assert sorted(
        row.user_id for row in log_df.join(users_df, "user_id", "left_semi").collect()
    ) == ["once", "timeless"]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
