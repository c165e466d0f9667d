"""Tests for the feature matrix, using a request log small enough to verify by hand."""

import math
import re

import pytest

from tests.comparison import assert_same_rows, executed_plans
from tests.samples import (
    DAY,
    HOUR,
    MONDAY_EPOCH,
    make_user_agent,
    request,
    make_requests_df,
)
from visitprint.features.layout import FeatureLayout, fit_layout
from visitprint.features.matrix import (
    assemble_features,
    build_scoring_features,
    user_features,
)
from visitprint.features.shares import sparse_domain_shares
from visitprint.features.vocabulary import fit_levels, fit_ranked_domains
from visitprint.operators.frames import create_small_dataframe
from visitprint.plans import features as plans
from visitprint.quality.drift import feature_drift, feature_separation
from visitprint.sources.schemas import GEO_SCHEMA, TEST_USERS_SCHEMA

LAST_SECOND = MONDAY_EPOCH + 7 * DAY - 1
TRAIN_REQUESTS = [
    request(
        "u1", MONDAY_EPOCH, "https://a.test/x", "1", make_user_agent("Alder", "Ash")
    ),
    request(
        "u1",
        MONDAY_EPOCH + HOUR,
        "https://a.test/x",
        "1",
        make_user_agent("Alder", None),
    ),
    request("u1", LAST_SECOND, "https://b.test", "2", make_user_agent("Birch", "ivy")),
    request("u1", "bad", "https://a.test/y", "9", make_user_agent("Alder", "Ash")),
    request(
        "u2", MONDAY_EPOCH + DAY, "https://b.test", "2", make_user_agent("Birch", "Ash")
    ),
    request("u3", MONDAY_EPOCH + 2 * DAY, "http://c.test/z", "1", "not a record"),
]
TEST_REQUESTS = [
    request(
        "u8", MONDAY_EPOCH, "https://a.test/x", "1", make_user_agent("Birch", "ivy")
    ),
    request(
        "u4",
        MONDAY_EPOCH + 5 * HOUR,
        "https://new.test/p",
        "1",
        make_user_agent("Alder", "Ash"),
    ),
    request(
        "u4", MONDAY_EPOCH, "https://a.test/x", "1", make_user_agent("Cedar", "Ash")
    ),
]


@pytest.fixture(scope="module")
def vectors(spark):
    rows = [
        ("https://a.test/x", 1.0),
        ("https://a.test/y", 10.0),
        ("https://b.test", 4.0),
    ]
    return create_small_dataframe(spark, rows, "referer string, component0 double")


@pytest.fixture(scope="module")
def geo(spark):
    return create_small_dataframe(
        spark,
        [("1", "c1", "r1", "Europe/Oslo"), ("2", "c2", None, "UTC")],
        GEO_SCHEMA.ddl,
    )


@pytest.fixture(scope="module")
def layout(spark):
    return fit_layout(make_requests_df(spark, TRAIN_REQUESTS), ["component0"], top_n=2)


def features_by_block(layout, features_df, key_col="user_id"):
    """Return each row's feature values, grouped by feature block."""
    rows = {}
    for key, values in features_df.select(key_col, assemble_features(layout)).collect():
        for slot, value in zip(layout.features, values, strict=True):
            rows.setdefault(key, {}).setdefault(slot.block, []).append(
                pytest.approx(value, rel=1e-12)
            )
    return rows


def test_layout_reflects_training_data_and_round_trips(spark, layout, tmp_path):
    assert layout.feature_names == [
        "requests_count",
        *("domain_freq_a.test", "domain_freq_b.test", "domain_freq_other"),
        *("browser_freq_Alder", "browser_freq_Birch", "browser_freq_other"),
        *("os_freq_Ash", "os_freq_other", "os_freq_unknown"),
        *(
            "component0_mean",
            "component0_median",
            "component0_max",
            "component0_min",
            "component0_std",
        ),
        *("mean", "min", "max", "range"),
        *("hour_freq_0", "hour_freq_1", "hour_freq_23"),
        *("weekday_freq_0", "weekday_freq_1", "weekday_freq_2", "weekday_freq_6"),
    ]
    layout.save(spark, str(tmp_path / "layout"))
    assert FeatureLayout.load(spark, str(tmp_path / "layout")) == layout


def test_training_features(spark, vectors, geo, layout):
    users = features_by_block(
        layout,
        user_features(make_requests_df(spark, TRAIN_REQUESTS), vectors, geo, layout),
    )
    assert users["u1"] == {
        "activity": [4],
        "domain": [0.75, 0.25, 0],
        "browser": [0.75, 0.25, 0],
        "os": [0.5, 0.25, 0.25],
        "vector": [4, 2.5, 10, 1, math.sqrt(18)],
        "time": [
            (2 * MONDAY_EPOCH + HOUR + LAST_SECOND) / 3,
            MONDAY_EPOCH,
            LAST_SECOND,
            7 * DAY - 1,
        ],
        "hour": [1 / 3, 1 / 3, 1 / 3],
        "weekday": [2 / 3, 0, 0, 1 / 3],
    }
    assert users["u2"]["vector"] == [4, 4, 4, 4, 0]
    assert users["u3"]["vector"] == [0] * 5
    assert users["u3"]["domain"] == [0, 0, 1]


def test_scoring_reuses_layout_and_covers_all_test_users(spark, vectors, geo, layout):
    test_users_df = create_small_dataframe(
        spark, [(1, "u5"), (2, "u4"), (5, None), (9, "u4")], TEST_USERS_SCHEMA.ddl
    )
    rows = features_by_block(
        layout,
        build_scoring_features(
            make_requests_df(spark, TEST_REQUESTS), test_users_df, vectors, geo, layout
        ),
        "row_order",
    )
    assert rows[2] == {
        "activity": [2],
        "domain": [0.5, 0, 0.5],
        "browser": [0.5, 0, 0.5],
        "os": [1, 0, 0],
        "vector": [1, 1, 1, 1, 0],
        "time": [
            MONDAY_EPOCH + 2.5 * HOUR,
            MONDAY_EPOCH,
            MONDAY_EPOCH + 5 * HOUR,
            5 * HOUR,
        ],
        "hour": [0.5, 0, 0],
        "weekday": [1, 0, 0, 0],
    }
    assert rows.keys() == {1, 2, 5, 9} and rows[9]["activity"] == [2]
    assert [
        value
        for row_order in (1, 5)
        for block in rows[row_order].values()
        for value in block
    ] == [0] * 52


def test_duplicate_lookup_keys_are_equivalent_to_duplicate_requests(
    spark, vectors, geo, layout
):
    duplicated_vectors_df = vectors.unionByName(vectors.filter("component0 = 1"))
    duplicated_geo_df = geo.unionByName(geo.filter("geo_id = '1'")).unionByName(
        geo.filter("geo_id = '1'")
    )
    duplicated_requests = [
        row
        for row in TRAIN_REQUESTS
        for _ in range((1 + row[2].endswith("/x")) * (3 if row[3] == "1" else 1))
    ]
    assert_same_rows(
        user_features(
            make_requests_df(spark, TRAIN_REQUESTS),
            duplicated_vectors_df,
            duplicated_geo_df,
            layout,
        ).collect(),
        user_features(
            make_requests_df(spark, duplicated_requests).repartition(3),
            vectors,
            geo,
            layout,
        ).collect(),
    )


def test_scoring_handles_mismatched_components_and_unseen_categories(
    spark, vectors, geo
):
    layout = fit_layout(make_requests_df(spark, TRAIN_REQUESTS), ["component0"])
    renamed_df = vectors.withColumnRenamed("component0", "component7")
    user = features_by_block(
        layout,
        user_features(make_requests_df(spark, TEST_REQUESTS), renamed_df, geo, layout),
    )["u4"]
    assert layout.levels["browser"] == ["Alder", "Birch", "unknown"]
    assert user["browser"] == [0.5, 0, 0]
    assert user["vector"] == [0] * 5


def test_layout_without_components_has_no_vector_block(spark, vectors, geo, layout):
    no_vector_layout = FeatureLayout(layout.levels, [], layout.top_n)
    users = features_by_block(
        no_vector_layout,
        user_features(
            make_requests_df(spark, TRAIN_REQUESTS),
            vectors.select("referer"),
            geo,
            no_vector_layout,
        ),
    )
    assert users["u1"]["activity"] == [4] and "vector" not in users["u1"]


@pytest.mark.parametrize(
    "domains, expected",
    [
        (["a", "a", "c", "b"], ["a", "b", "other"]),
        (["other", "other", "z", "z", "b"], ["other", "z"]),
        (["a", "Other"], ["Other", "a"]),
        (["🐞", "ｚ", "é"], ["other", "é", "ｚ"]),
    ],
)
def test_vocabulary_breaks_ties_and_handles_literal_other(spark, domains, expected):
    log_df = make_requests_df(
        spark, [request(None, referer=f"https://{domain}") for domain in domains]
    )
    assert fit_levels(log_df, ["domain"], top_n=2) == {"domain": expected}


def test_out_of_vocabulary_domains_map_to_last_sparse_index(spark):
    log_df = make_requests_df(spark, TRAIN_REQUESTS)
    shares_df = sparse_domain_shares(log_df, fit_ranked_domains(log_df, 1))
    assert sorted(shares_df.collect()) == [
        ("u1", [0, 1], [0.75, 0.25]),
        ("u2", [1], [1.0]),
        ("u3", [1], [1.0]),
    ]


def test_domain_shares_plan_prunes_columns_and_avoids_python_udfs(
    spark, small_folder, capsys
):
    plans.compute_domain_shares(spark, small_folder).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<user_id:string,referer:string>" in plan
    assert "PushedFilters: [IsNotNull(user_id)]" in plan
    assert "Python" not in plan
    assert plan.count(") Exchange") == 1


def test_feature_matrix_scans_log_three_times_and_materializes_only_user_referer_pairs(
    spark, small_folder, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    with executed_plans(spark) as captured_plans:
        plans.user_features(spark, small_folder).collect()
    assert "".join(captured_plans).count("train_log.parquet") == 3
    assert re.findall(r"Append, \[(.*)\]", "".join(captured_plans)) == [
        "user_id, referer, weight"
    ]


def test_constant_feature_has_null_shift_and_correlation(spark, layout):
    columns = [f"0.1D AS {slot.name}" for slot in layout.slots]
    features_df = spark.range(0, 343, 1, 7).selectExpr(
        "int(id % 3 = 0) AS target", *columns
    )
    assert {
        (row.train_std, row.shift)
        for row in feature_drift(features_df, features_df, layout).collect()
    } == {(0, None)}
    assert {
        row.correlation for row in feature_separation(features_df, layout).collect()
    } == {None}
