"""Test the histogram sums per group and bin, which dominate the runtime of each boosting task."""

import numpy as np
import pytest

from visitprint.learning.histograms import TreeLearner, _bin_sums


@pytest.mark.parametrize("size", [1, 17, 256, 300])
def test_bundled_sums_match_reference_and_reuse_ones_array(size, monkeypatch):
    rng = np.random.default_rng(size)
    bins_per_feature = (32, 3, 1, 1500, 31, 7, 2)
    bins = np.array([rng.integers(n_bins, size=900) for n_bins in bins_per_feature])
    user_indices = rng.integers(900, size=2000)
    groups = rng.integers(size, size=2000)
    weights = rng.integers(-99, 99, 2000) + 1j
    expected = np.zeros((size, sum(bins_per_feature)), complex)
    for feature_bins, offset in zip(bins, np.cumsum([0, *bins_per_feature])):
        np.add.at(expected, (groups, offset + feature_bins[user_indices]), weights)
    allocations, original_ones = [], np.ones
    monkeypatch.setattr(
        np, "ones", lambda length: allocations.append(length) or original_ones(length)
    )
    sums = _bin_sums(
        bins,
        TreeLearner(5, bins_per_feature, 1, 1.0, 1.0, 1.0)._bundles,
        user_indices,
        groups,
        size,
        weights,
    )
    assert (sums == expected).all() and len(allocations) == 1
