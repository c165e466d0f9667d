"""Test nearest neighbour search against brute-force pairwise distances."""

import numpy as np
import pytest

from tests.comparison import run_duckdb_sql
from visitprint.audiences.lookalikes import DEFAULT_MAX_DISTANCE
from visitprint.operators.frames import create_small_dataframe
from visitprint.operators.limits import GROUP_LIMIT_SETTING
from visitprint.operators.neighbours import find_nearest_neighbours
from visitprint.plans.audiences import lookalike_users
from visitprint.plans.sql_fragments import LABELS_CTE, VECTORS_CTE
from visitprint.sources.schemas import COMPONENTS


@pytest.mark.parametrize(
    "reach, recall",
    [(1.0, 1.0), (DEFAULT_MAX_DISTANCE, 0.99)],
    ids=["exact", "usual reach"],
)
def test_neighbour_recall_across_many_cells_with_duplicate_vectors(
    spark, configure, reach, recall
):
    configure({GROUP_LIMIT_SETTING: "60"})
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3000, 10))
    queries = rng.normal(size=(150, 10))
    points[:1000] = queries[:50] = 0.25
    schema = "id int, vector array<double>"
    dfs = (
        create_small_dataframe(spark, enumerate(rows.tolist()), schema)
        for rows in (queries, points)
    )
    result = (
        find_nearest_neighbours(*dfs, 10, reach, cell_points=64)
        .toPandas()
        .pivot(index="query", columns="rank")
    )
    distances = np.linalg.norm(queries[:, None] - points, axis=2)
    assert np.allclose(
        result.distance,
        np.take_along_axis(distances, result.point.to_numpy(), axis=1),
        rtol=1e-14,
    )
    assert (
        np.mean(result.distance.to_numpy() <= np.sort(distances)[:, [9]] + 1e-12)
        >= recall
    )
    assert (result.point.nunique(axis=1) == 10).all() and (
        np.diff(result.distance) >= 0
    ).all()


@pytest.mark.parametrize("folder_fixture", ["awkward_folder", "empty_folder"])
def test_lookalikes_are_nearest_labelled_users_excluding_self(
    spark, request, folder_fixture
):
    folder = request.getfixturevalue(folder_fixture)

    def compute_profiles(log_table: str, users_table: str) -> dict:
        means = ", ".join(f"avg({name})" for name in COMPONENTS)
        source = f"{log_table} JOIN vectors USING (referer) SEMI JOIN {users_table} USING (user_id)"
        rows = run_duckdb_sql(
            f"WITH {VECTORS_CTE}, {LABELS_CTE} SELECT user_id, {means} FROM {source} GROUP BY user_id",
            folder,
        )
        return {
            user: np.array(profile) for user, *profile in rows if None not in profile
        }

    labelled = compute_profiles("train_log", "user_labels")
    roster = compute_profiles("test_log", "test_users")
    targets = dict(
        run_duckdb_sql(
            f"WITH {LABELS_CTE} SELECT user_id, target FROM user_labels", folder
        )
    )
    rows = sorted(lookalike_users(spark, folder).collect())
    assert {row.user_id for row in rows} == roster.keys()
    for user, profile in roster.items():
        distances = {
            other: np.linalg.norm(profile - labelled[other])
            for other in labelled.keys() - {user}
        }
        user_rows = [row for row in rows if row.user_id == user]
        assert [row.distance for row in user_rows] == pytest.approx(
            sorted(distances.values())[:10]
        )
        assert [row.distance for row in user_rows] == pytest.approx(
            [distances[row.neighbour_id] for row in user_rows]
        )
        assert [(row.rank, row.target) for row in user_rows] == list(
            enumerate((targets[row[2]] for row in user_rows), 1)
        )
