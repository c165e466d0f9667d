"""Test learned page vectors against a dense singular value decomposition."""

import numpy as np
import pytest

from tests.samples import request, make_requests_df
from visitprint.plans import training as plans
from visitprint.sources.schemas import VECTORS_SCHEMA
from visitprint.sources.tables import Tables


def assert_leading_singular_vectors(rows, requests_df):
    pairs = set(map(tuple, requests_df.select("user_id", "referer").dropna().collect()))
    user_index = {user: i for i, user in enumerate({user for user, _ in pairs})}
    page_index = {row.referer: i for i, row in enumerate(rows)}
    visits = np.zeros((len(user_index), len(rows)))
    for user, page in pairs:
        visits[user_index[user], page_index[page]] = 1
    assert [row.users for row in rows] == visits.sum(axis=0).tolist()

    matrix = visits / np.sqrt(
        np.outer(visits.sum(axis=1) + 10, visits.sum(axis=0) + 10)
    )
    singular_values = np.pad(np.linalg.svd(matrix, compute_uv=False), (0, 10))[:10]
    components = np.array([row[2:] for row in rows])
    assert components.T @ components == pytest.approx(
        np.diag(singular_values > 1e-9).astype(float), abs=1e-6
    )
    assert np.linalg.norm(matrix @ components, axis=0) == pytest.approx(
        singular_values, rel=0.01, abs=1e-9
    )


def test_page_vectors_match_svd_on_sample_logs(spark, small_folder, tmp_path):
    tables = Tables(spark, small_folder)
    rows = plans.learn_page_vectors(spark, small_folder, str(tmp_path)).collect()
    assert_leading_singular_vectors(rows, tables.train_log.union(tables.test_log))
    assert spark.read.parquet(str(tmp_path)).dtypes == list(
        VECTORS_SCHEMA.types.items()
    )


def test_empty_input_returns_no_rows(spark, empty_folder):
    assert plans.learn_page_vectors(spark, empty_folder).collect() == []
