"""Test training's serialization, storage and recomputation costs, and that optimizations keep results exact."""

from pathlib import Path
from threading import Event
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.serializers import CloudPickleSerializer

from tests.test_boosting import make_checkerboard_df
from visitprint.jobs import load_training_data
from visitprint.learning import histograms, training
from visitprint.learning.boosting import (
    Booster,
    BoostingSettings,
    evaluation_curve,
    train_classifier,
    train_with_early_stopping,
)
from visitprint.learning.forest import Forest, Tree
from visitprint.operators.workspace import get_shared_folder
from visitprint.sources.tables import Tables


def test_additional_rounds_do_not_reserialize_library_code(spark, monkeypatch):
    (_, _, train_df), payloads, dumps = (
        make_checkerboard_df(spark, 200, seed=1),
        [],
        CloudPickleSerializer.dumps,
    )
    monkeypatch.setattr(
        CloudPickleSerializer,
        "dumps",
        lambda *args: payloads.append(dumps(*args)) or payloads[-1],
    )

    def count_payloads_with_code(rounds: int) -> int:
        payloads.clear()
        train_classifier(train_df, BoostingSettings(max_rounds=rounds, leaves=4))
        return sum(Tree.places.__qualname__.encode() in payload for payload in payloads)

    assert count_payloads_with_code(5) == count_payloads_with_code(1) > 0


@pytest.mark.parametrize("residual", [-(2**32), -1, 0, 2**32 - 1, 2**32])
@pytest.mark.parametrize("curvature", [0, 2**30 - 1, 2**30])
def test_packed_gradient_sums_are_exact_for_all_block_sizes(residual, curvature):
    sizes = np.arange(1, histograms.MAX_BLOCK_USERS + 1)
    packed = histograms._pack_gradients(
        np.full(len(sizes), float(residual)), np.full(len(sizes), float(curvature))
    )
    assert (
        histograms._unpack_gradients(packed.cumsum())
        == np.outer(sizes, [1, residual, curvature])
    ).all()


@pytest.mark.parametrize("bins", [256, 257])
def test_metrics_from_incremental_margins_match_full_rescoring(
    spark, monkeypatch, bins
):
    monkeypatch.setattr("visitprint.learning.boosting.REPORT_EVERY", 2)
    (_, _, train_df), reports = make_checkerboard_df(spark, 600, seed=2), []
    forest, *_ = train_with_early_stopping(
        train_df,
        train_df,
        BoostingSettings(max_rounds=4, bins=bins),
        report=reports.append,
    )
    expected = evaluation_curve(forest, train_df, [2, 4])
    assert np.allclose(
        [report.on_train for report in reports], expected, rtol=1e-12, atol=0
    )


def test_retains_only_latest_margin_checkpoint(spark, monkeypatch):
    monkeypatch.setattr("visitprint.learning.boosting.TREES_PER_CHECKPOINT", 1)
    (_, _, train_df), folder = make_checkerboard_df(spark, 200, seed=3), Path(
        urlparse(get_shared_folder(spark)).path
    )
    booster = Booster(train_df, BoostingSettings(leaves=2))
    existing_paths = set(folder.iterdir())
    booster.extend(Forest(), 4)
    assert len(set(folder.iterdir()) - existing_paths) == 1


def test_features_are_built_concurrently_with_split(spark, awkward_folder, monkeypatch):
    features_started = Event()
    original_split = training.stratified_split
    build_features = training.user_features

    def delayed_split(users, seed):
        assert features_started.wait(120)
        return original_split(users, seed=seed)

    monkeypatch.setattr(training, "stratified_split", delayed_split)
    monkeypatch.setattr(
        training,
        "user_features",
        lambda *args: features_started.set() or build_features(*args),
    )
    assert not load_training_data(Tables(spark, awkward_folder)).valid.isEmpty()
