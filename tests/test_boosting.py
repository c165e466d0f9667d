"""Tests for the gradient boosting loop, early stopping and exported trees."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor

from visitprint.errors import TrainingError
from visitprint.learning.boosting import (
    BoostingSettings,
    TrainingProgress,
    RoundMetrics,
    find_stopping_rounds,
    evaluation_curve,
    fit_cuts,
    train_classifier,
    train_with_early_stopping,
)
from visitprint.learning.forest import Forest, empty_tree, parse_mllib_tree
from visitprint.learning.histograms import TreeLearner
from visitprint.operators.frames import create_small_dataframe

EXAMPLE_SCHEMA = "user_id string, target int, features array<double>"


def make_checkerboard_df(spark, num_rows, seed):
    """Return the feature matrix, targets and DataFrame for an XOR dataset that no single split can separate."""
    matrix = (
        np.random.default_rng(seed).uniform(-1, 1, (num_rows, 3)).astype(np.float32)
    )
    targets = ((matrix[:, 0] > 0.2) ^ (matrix[:, 1] > -0.2)).astype(int)
    rows = zip(map(str, range(num_rows)), targets.tolist(), matrix.tolist())
    return matrix, targets, create_small_dataframe(spark, rows, EXAMPLE_SCHEMA)


@pytest.mark.parametrize(
    "losses, aucs, expected",
    [
        ([], [], (3, 1)),
        ([5, 4, 3], [1, 2, 3], (5, 3)),
        ([5, 4, 4, 4, 1], [1, 2, 3, 4, 5], (4, 2)),
        ([5, 4, 3, 2, 1], [1, 3, 3, 2, 9], (4, 2)),
        ([5, 4, 3, 4, 4], [None] * 5, (5, 3)),
        ([9, 8, 7, 6, 5, 6], [1, 2, 3, 4, 5, 6], (6, 5)),
    ],
    ids=[
        "nothing yet",
        "improving",
        "loss stalls",
        "auc stalls",
        "one class",
        "out of rounds",
    ],
)
def test_early_stopping_rule(losses, aucs, expected):
    curve = [
        RoundMetrics(round_num, 0.0, *metrics)
        for round_num, metrics in enumerate(zip(losses, aucs), 1)
    ]
    assert (
        find_stopping_rounds(curve, BoostingSettings(patience=2, max_rounds=6))
        == expected
    )


def test_early_stopping_can_monitor_log_loss_only():
    curve = [
        RoundMetrics(round_num, 0.0, loss, 0.5)
        for round_num, loss in enumerate([5, 4, 3, 3, 3], 1)
    ]
    assert find_stopping_rounds(
        curve, BoostingSettings(patience=2), watch_auc=False
    ) == (5, 3)


def test_parsed_tree_matches_mllib_predictions(spark):
    matrix, targets, _ = make_checkerboard_df(spark, 300, seed=1)
    cuts = [np.linspace(-2, 2, 31)] * 3
    bins = np.searchsorted(cuts[0], matrix).astype(float)
    train_df = create_small_dataframe(
        spark,
        zip(map(str, range(300)), targets.tolist(), bins.tolist()),
        EXAMPLE_SCHEMA,
    )
    vector_df = train_df.withColumn("features", array_to_vector("features"))
    model = RandomForestRegressor(
        labelCol="target", numTrees=1, minInstancesPerNode=9
    ).fit(vector_df)
    expected = [0.5 * row.prediction for row in model.transform(vector_df).collect()]
    assert (
        parse_mllib_tree(model.toDebugString, 5, cuts, 0.5).output(matrix).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "row_fraction", [BoostingSettings.row_fraction, 1.0], ids=["defaults", "all rows"]
)
def test_leaf_values_are_newton_steps_on_residuals_with_shrinkage(spark, row_fraction):
    matrix, targets, train_df = make_checkerboard_df(spark, 400, seed=2)
    if row_fraction < 1:
        # A leaf value is independent of the tree's row sample only if all rows in the leaf are identical.
        matrix = (matrix[:, :2] > [0.2, -0.2]).astype(np.float32)
        train_df = create_small_dataframe(
            spark,
            zip(map(str, range(400)), targets.tolist(), matrix.tolist()),
            EXAMPLE_SCHEMA,
        )
    forest = train_classifier(
        train_df, BoostingSettings(max_rounds=12, row_fraction=row_fraction)
    )
    for tree_index, tree in enumerate(forest.trees):
        probs = 1 / (1 + np.exp(-forest.first(tree_index).margins(matrix)))
        leaves = tree.leaves(matrix)
        residuals = np.bincount(leaves, targets - probs)
        hessians = np.bincount(leaves, probs * (1 - probs))
        assert tree.values[leaves] == pytest.approx(
            0.05 * residuals[leaves] / hessians[leaves]
        )
        assert (tree.sizes == np.bincount(leaves, minlength=32)).all()


def test_early_stopping_fits_each_round_once_and_resumes_to_same_model(
    spark, monkeypatch
):
    events, original_fit = [], TreeLearner.fit
    monkeypatch.setattr(
        TreeLearner, "fit", lambda *args: events.append("fit") or original_fit(*args)
    )
    monkeypatch.setattr("visitprint.learning.boosting.REPORT_EVERY", 3)
    (_, _, train_df), (_, _, val_df) = make_checkerboard_df(
        spark, 200, seed=5
    ), make_checkerboard_df(spark, 200, seed=6)
    train_args = (
        train_df,
        val_df,
        BoostingSettings(patience=3, leaves=4, learning_rate=1.0),
    )
    forest, curve, best_round = train_with_early_stopping(
        *train_args, report=lambda progress: events.append(len(progress.curve))
    )
    assert forest.rounds == best_round + 3 == events.count("fit") and events[:5] == [
        "fit",
        "fit",
        "fit",
        3,
        "fit",
    ]
    events.clear()
    checkpoint = TrainingProgress(*train_with_early_stopping(*train_args, until=2)[:2])
    resumed_forest, resumed_curve, resumed_best_round = train_with_early_stopping(
        *train_args, start=checkpoint
    )
    assert (resumed_forest.to_document(), resumed_best_round, len(events)) == (
        forest.to_document(),
        best_round,
        forest.rounds,
    )
    assert np.allclose(resumed_curve, curve, rtol=1e-12)


def test_checkpointed_margins_bound_work_per_round_without_changing_model(
    spark, monkeypatch
):
    (_, _, train_df), settings = make_checkerboard_df(
        spark, 200, seed=7
    ), BoostingSettings(max_rounds=10, leaves=4)
    expected = train_classifier(train_df, settings).to_document()
    tree_counts, original_margin = [], Forest.margin
    monkeypatch.setattr(
        Forest,
        "margin",
        lambda self, *columns: tree_counts.append(self.rounds)
        or original_margin(self, *columns),
    )
    monkeypatch.setattr("visitprint.learning.boosting.TREES_PER_CACHE", 1)
    monkeypatch.setattr("visitprint.learning.boosting.TREES_PER_CHECKPOINT", 3)
    assert (
        train_classifier(train_df, settings).to_document() == expected
        and max(tree_counts) == 3
    )


def test_round_runs_at_most_one_job_per_tree_level(spark):
    (_, _, train_df), sc = make_checkerboard_df(spark, 300, seed=8), spark.sparkContext

    def count_jobs(rounds: int) -> int:
        sc.setLocalProperty("spark.jobGroup.id", f"boosting {rounds}")
        try:
            train_classifier(train_df, BoostingSettings(max_rounds=rounds, leaves=4))
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(f"boosting {rounds}"))

    assert count_jobs(5) - count_jobs(1) <= 4 * 2


def test_draft_trees_reduce_job_count_by_a_third_without_changing_model(
    spark, monkeypatch
):
    rng = np.random.default_rng(11)
    sc = spark.sparkContext
    matrix = np.column_stack(
        [rng.uniform(-1, 1, (3000, 3)), rng.integers(3, size=3000), np.zeros(3000)]
    )
    targets = (
        matrix[:, 0] * matrix[:, 3] + matrix[:, 2] > rng.normal(size=3000)
    ).astype(int)
    train_df = create_small_dataframe(
        spark,
        zip(map(str, range(3000)), targets.tolist(), matrix.tolist()),
        EXAMPLE_SCHEMA,
    )

    def train_and_count_jobs(job_group: str) -> tuple[dict, int]:
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            forest = train_classifier(train_df, BoostingSettings(max_rounds=20))
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return forest.to_document(), len(
            sc.statusTracker().getJobIdsForGroup(job_group)
        )

    trees, job_count = train_and_count_jobs("with drafts")
    assert job_count < 20 * 5
    monkeypatch.setattr("visitprint.learning.boosting.DRAFTED_ROUNDS", 0)
    baseline_trees, baseline_job_count = train_and_count_jobs("without drafts")
    assert trees == baseline_trees and job_count <= baseline_job_count * 2 / 3


def test_fits_all_users_when_batch_exceeds_block_size(spark, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "150000"})
    monkeypatch.setattr("visitprint.learning.boosting.MIN_TASK_USERS", 150_000)
    train_df = spark.range(150_000).selectExpr(
        "string(id) AS user_id", "int(id % 4 = 0) AS target", "array(0D) features"
    )
    (tree,) = train_classifier(
        train_df, BoostingSettings(max_rounds=1, row_fraction=1.0)
    ).trees
    assert (tree.values[0], tree.sizes[0]) == (
        pytest.approx(0.05 * (0.25 - 0.5) / 0.25),
        150_000,
    )


def test_tree_matches_mllib_without_subsampling(spark):
    rng = np.random.default_rng(9)
    matrix = rng.uniform(-1, 1, (2000, 4)).astype(np.float32)
    targets = (
        matrix[:, 0] * matrix[:, 1] + matrix[:, 2] > rng.normal(size=2000)
    ).astype(int)
    train_df = create_small_dataframe(
        spark,
        zip(map(str, range(2000)), targets.tolist(), matrix.tolist()),
        EXAMPLE_SCHEMA,
    )
    settings = BoostingSettings(
        max_rounds=4, row_fraction=1.0, feature_fraction=1.0, learning_rate=0.5
    )
    forest = train_classifier(train_df, settings)
    cuts = fit_cuts(train_df, 2000, settings)
    probs = 1 / (1 + np.exp(-forest.first(3).margins(matrix)))
    weights = probs * (1 - probs)
    bins = np.column_stack(list(map(np.searchsorted, cuts, matrix.T)))
    rows = zip((targets - probs) / weights, weights, bins.astype(float).tolist())
    newton_steps_df = create_small_dataframe(
        spark, rows, "label double, weight double, features array<double>"
    )
    regressor = RandomForestRegressor(
        weightCol="weight", numTrees=1, bootstrap=False, minInstancesPerNode=20
    )
    model = regressor.fit(
        newton_steps_df.withColumn("features", array_to_vector("features"))
    )
    assert forest.trees[3].output(matrix) == pytest.approx(
        parse_mllib_tree(model.toDebugString, 5, cuts, 0.5).output(matrix)
    )


def test_model_is_independent_of_task_count(spark, monkeypatch):
    (_, _, train_df), settings = make_checkerboard_df(
        spark, 300, seed=10
    ), BoostingSettings(max_rounds=2, leaves=4, bins=200)
    expected = train_classifier(train_df, settings).to_document()
    monkeypatch.setattr("visitprint.learning.boosting.MAX_TASK_USERS", 50)
    monkeypatch.setattr("visitprint.learning.histograms.SUMS_PER_TASK", 2)
    assert train_classifier(train_df, settings).to_document() == expected


def test_forest_and_tree_agree_on_split_between_adjacent_floats():
    low = np.float32(1 + 2**-23)
    matrix = np.array([[low], [np.nextafter(low, np.float32(2))]])
    tree = empty_tree(9)
    tree.features[0], tree.thresholds[0], tree.values[256] = (
        0,
        matrix.astype(float).mean(),
        1,
    )
    assert (
        Forest((tree,)).margins(matrix).tolist()
        == tree.output(matrix).tolist()
        == [0, 1]
    )


def test_learns_feature_interaction_regardless_of_row_order(spark):
    (_, _, train_df), (_, _, holdout_df) = make_checkerboard_df(
        spark, 1000, seed=3
    ), make_checkerboard_df(spark, 300, seed=4)
    settings = BoostingSettings(max_rounds=30)
    forest = train_classifier(train_df, settings)
    first, last = evaluation_curve(forest, holdout_df, [1, 30])
    assert last.accuracy > 0.9 and last.log_loss < first.log_loss
    assert (
        train_classifier(train_df.repartition(3), settings).to_document()
        == forest.to_document()
    )


def test_trains_on_tiny_dataset_with_extreme_values(spark):
    rows = [
        ("a", 0, [1e300, 0.0]),
        ("b", 1, [-1e300, 0.0]),
        ("c", 1, [float("inf"), 0.0]),
        ("d", 0, [0.0, 0.0]),
    ]
    train_df = create_small_dataframe(spark, rows[:3], EXAMPLE_SCHEMA)
    val_df = create_small_dataframe(spark, rows[3:], EXAMPLE_SCHEMA)
    forest, curve, best_round = train_with_early_stopping(
        train_df, val_df, BoostingSettings(patience=3, max_rounds=10)
    )
    assert 1 <= best_round <= len(curve) == forest.rounds
    assert all(
        metrics.auc is None and np.isfinite(metrics.log_loss) for metrics in curve
    )


@pytest.mark.parametrize(
    "wrong",
    [{"learning_rate": 0}, {"row_fraction": 1.5}, {"patience": 0}, {"leaves": 1}],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(TrainingError):
        BoostingSettings(**wrong)
