"""Tests that scoring features, which need the layout but not the trees, are built concurrently with training."""

from threading import Event

import pytest

from tests import test_jobs
from tests.comparison import assert_same_rows
from visitprint import jobs
from visitprint.features.matrix import user_features
from visitprint.learning.backtesting import backtest
from visitprint.learning.boosting import BoostingSettings
from visitprint.learning.training import train_model
from visitprint.sources.tables import Tables

inputs = test_jobs.inputs


@pytest.fixture
def late_training(monkeypatch):
    """Return a helper that blocks one module's three-round training until another starts building features."""
    features_started = Event()

    def wait_and_train(data, *_):
        assert features_started.wait(120)
        return train_model(data, BoostingSettings(max_rounds=3, min_leaf_users=1))

    def patch_modules(training_module: str, feature_module: str) -> None:
        monkeypatch.setattr(f"visitprint.{training_module}.train_model", wait_and_train)
        monkeypatch.setattr(
            f"visitprint.{feature_module}.user_features",
            lambda *args: features_started.set() or user_features(*args),
        )

    return patch_modules


def test_job_predictions_match_saved_model(spark, inputs, tmp_path, late_training):
    late_training("jobs", "learning.scoring")
    paths = jobs.input_paths(str(inputs))
    output_dir = str(tmp_path / "output")
    predictions_df = jobs.train_and_score(
        spark, paths, output_dir, multiline=test_jobs.MULTILINE_ARGS[1:]
    )
    rescored_df = jobs.score(
        Tables(spark, f"{output_dir}/tables"),
        f"{output_dir}/model",
        str(tmp_path / "afresh"),
    )
    assert_same_rows(predictions_df.collect(), rescored_df.collect())


def test_backtest_builds_scoring_features_during_training(
    spark, small_folder, late_training
):
    late_training("learning.backtesting", "learning.scoring")
    tables = Tables(spark, small_folder)
    scores = backtest(
        tables.train_log, tables.train_labels, tables.referer_vectors, tables.geo_info
    ).collect()
    assert scores and all(0 < row.probability < 1 for row in scores)
