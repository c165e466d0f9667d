"""Test that sketch-based queries match exact results within their error bounds."""

import numpy as np
import pytest

from tests.comparison import brute_force_auc, run_duckdb_sql
from visitprint.plans import features, metrics, quality
from visitprint.plans.sql_fragments import (
    LABELS_CTE,
    TRAIN_CTE,
    TRAIN_UNPIVOT_CTE,
    TRAIN_MATRIX_CTES,
    VECTORS_CTE,
)
from visitprint.sources.schemas import COMPONENTS


@pytest.fixture(params=["medium_folder", "awkward_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_vector_medians(spark, folder):
    sql = f"""WITH {VECTORS_CTE} SELECT user_id, component, list(value) FROM (
        SELECT user_id, unnest(range(10)) AS component, unnest([{", ".join(COMPONENTS)}]) AS value
        FROM train_log JOIN vectors USING (referer)
    ) WHERE user_id IS NOT NULL AND value IS NOT NULL GROUP BY ALL"""
    exact = {
        (user_id, component): np.array(values)
        for user_id, component, values in run_duckdb_sql(sql, folder)
    }
    rows = features.compute_approx_vector_medians(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact)
    for user_id, component, count, median in rows:
        values = exact[user_id, component]
        assert (
            count == len(values)
            and max((values < median).mean(), (values > median).mean()) <= 0.51
        )


def test_feature_quantiles(spark, folder):
    sql = f"WITH {TRAIN_MATRIX_CTES}, {TRAIN_UNPIVOT_CTE} SELECT slot, list(value) FROM train_cells GROUP BY 1"
    exact = dict(run_duckdb_sql(sql, folder))
    rows = quality.compute_approx_feature_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == [
        (slot, p) for slot in sorted(exact) for p in (1, 5, 25, 50, 75, 95, 99)
    ]
    for slot, percentile, n_users, value in rows:
        values = np.array(exact[slot])
        tolerance = 1e-9 * abs(value)
        assert n_users == len(values)
        assert 100 * (values < value - tolerance).mean() <= percentile + 0.5
        assert 100 * (values > value + tolerance).mean() <= 100.5 - percentile


def test_roc_auc(spark, folder):
    sql = f"""WITH {VECTORS_CTE}, {LABELS_CTE} SELECT target, coalesce(avg(component0), 0)
    FROM train_log JOIN user_labels USING (user_id) LEFT JOIN vectors USING (referer) GROUP BY user_id, target"""
    scores = run_duckdb_sql(sql, folder)
    positives, negatives, auc = metrics.compute_approx_roc_auc(spark, folder).first()
    assert (positives, positives + negatives) == (
        sum(target for target, _ in scores),
        len(scores),
    )
    assert auc == (
        pytest.approx(brute_force_auc(scores), abs=0.001) if scores else None
    )


def test_domain_reach(spark, folder):
    sql = f"""WITH {TRAIN_CTE} SELECT domain, period, count(*), count(DISTINCT user_id) FROM (
        SELECT *, unnest(['all', strftime(date_trunc('week', request_time), '%Y-%m-%d')]) AS period
        FROM train WHERE user_id IS NOT NULL AND request_time IS NOT NULL
    ) GROUP BY ALL"""
    estimates = sorted(quality.approx_domain_reach(spark, folder).collect())
    for estimate, exact in zip(
        estimates, sorted(run_duckdb_sql(sql, folder)), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate.users == pytest.approx(exact[3], rel=0.05)


def test_frequent_domains(spark, folder):
    exact = dict(
        run_duckdb_sql(
            f"WITH {TRAIN_CTE} SELECT domain, count(*) FROM train GROUP BY 1", folder
        )
    )
    total = sum(exact.values())
    estimates = dict(quality.approx_frequent_domains(spark, folder).collect())
    assert {
        domain for domain, count in exact.items() if count >= total / 200
    } <= estimates.keys()
    for domain, estimate in estimates.items():
        assert (
            exact[domain] >= total / 400
            and abs(estimate - exact[domain]) <= total / 1000
        )
