"""Tests for training multiple hyperparameter candidates together on the same dataset."""

import numpy as np

from tests.test_boosting import make_checkerboard_df
from visitprint.learning import boosting
from visitprint.learning.boosting import (
    BoostingSettings,
    train_candidates,
    train_with_early_stopping,
)


def test_candidates_reuse_binning_and_match_standalone_runs(spark, monkeypatch):
    (_, _, train_df), (_, _, val_df) = make_checkerboard_df(
        spark, 300, seed=1
    ), make_checkerboard_df(spark, 100, seed=2)
    overrides = (
        {"leaves": 4},
        {"leaves": 7, "learning_rate": 0.5},
        {"leaves": 4, "bins": 8},
    )
    candidates = [BoostingSettings(max_rounds=3, **override) for override in overrides]
    standalone_results = [
        train_with_early_stopping(train_df, val_df, settings) for settings in candidates
    ]
    bin_counts = []
    original_fit_cuts = boosting.fit_cuts
    monkeypatch.setattr(
        boosting,
        "fit_cuts",
        lambda *args: bin_counts.append(args[-1].bins) or original_fit_cuts(*args),
    )
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 2)
    for (forest, curve, best_round), expected in zip(
        train_candidates(train_df, val_df, candidates), standalone_results, strict=True
    ):
        assert (forest.to_document(), best_round) == (
            expected[0].to_document(),
            expected[2],
        )
        assert np.allclose(curve, expected[1], rtol=1e-12, atol=0)
    assert sorted(bin_counts) == [8, 32]
