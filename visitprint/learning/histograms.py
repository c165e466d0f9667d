"""Distributed histogram-based fitting of regression trees, using few aggregations per tree.

Users are cached in blocks of bin indices. Each task sums their residuals and Hessians per node, feature and bin, and
Spark merges these histograms, whose size is independent of the number of users. The sums are integers, so the fitted
tree does not depend on row order or partitioning. Tree thresholds in this module are bin indices.

A node's histogram can be computed only once its ancestors' splits are known, which would take one job per level. To
avoid this, each round's jobs also build speculative drafts of the next trees on slightly stale margins. In a draft's
own round, all its histograms are computed at once on the current margins, and every split is selected again. A
mispredicted draft costs extra jobs but never changes the resulting tree.
"""

import gc
import math
import pickle
import sys
from collections.abc import Iterator, Sequence
from copy import deepcopy
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import accumulate, batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from visitprint.learning.forest import NO_SPLIT, Tree, empty_tree
from visitprint.operators.matrices import as_matrix
from visitprint.operators.totals import ReusableAggregation, sum_task_totals

BATCHES_PER_BLOCK = 3
SUMS_PER_TASK = 64
# Features are bundled and aggregated in one pass if their bins have at most this many combinations.
MAX_JOINT_BINS = 1024

# Residuals and Hessians are quantized to this step, which allows sums over two billion users without overflow.
QUANTIZATION_STEP = 2.0**-32
# Keeps the Newton step finite for confidently wrong predictions.
MIN_HESSIAN = 1e-4
# One complex number holds all three sums exactly for up to this many users; see `_pack_gradients`.
MAX_BLOCK_USERS = 32_000
RESIDUAL_SCALE = 64
CURVATURE_SCALE = 513
MIDDLE_CURVATURE = 2**29

USERS, RESIDUAL, CURVATURE = range(3)

UserBlock = dict[str, np.ndarray]
# Features aggregated in one pass, as a mapping from feature index to number of bins.
FeatureBundle = dict[int, int]


def build_user_blocks(df: DataFrame) -> RDD[UserBlock]:
    """Pack `lot` (sampling hash), `target`, `margin` and `bins` into blocks of arrays, with `bins` feature-major."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in batched(batches, BATCHES_PER_BLOCK):
            for batch in (
                pa.Table.from_batches(group)
                .combine_chunks()
                .to_batches(MAX_BLOCK_USERS)
            ):
                block = {
                    name: batch[name].to_numpy() for name in ("lot", "target", "margin")
                }
                block["bins"] = np.ascontiguousarray(as_matrix(batch["bins"]).T)
                yield pa.record_batch({"block": [pickle.dumps(block)]})

    return df.mapInArrow(serialize_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )


def add_outputs(trees: Sequence[Tree], block: UserBlock) -> UserBlock:
    """Return the block with the tree outputs added to its margins."""
    outputs = (tree.values.take(tree.places(block["bins"])) for tree in trees)
    return block | {"margin": sum(outputs, block["margin"])}


def add_tree_outputs(trees: Sequence[Tree], blocks: RDD[UserBlock]) -> RDD[UserBlock]:
    """Apply `add_outputs` to every block."""
    return blocks.mapPartitions(partial(map, partial(add_outputs, trees)))


def with_leaf_counts(trees: Sequence[Tree], blocks: RDD[UserBlock]) -> list[Tree]:
    """Return the trees with `sizes` set to the number of users in each leaf."""

    def count_leaf_users(block: UserBlock) -> np.ndarray:
        return np.array(
            [
                np.bincount(tree.places(block["bins"]), minlength=len(tree.sizes))
                for tree in trees
            ]
        )

    leaf_counts = sum_task_totals(
        blocks.mapPartitionsWithIndex(
            lambda _, partition: [sum(map(count_leaf_users, partition))]
        ),
        SUMS_PER_TASK,
    )
    return [replace(tree, sizes=sizes) for tree, sizes in zip(trees, leaf_counts)]


class HistogramRequest(NamedTuple):
    """A request for the histograms of `nodes` in `tree`.

    `multiplier` determines the row sample, and the outputs of the `offsets` trees are added to the margins.
    """

    tree: Tree
    nodes: list[int]
    multiplier: np.uint64
    offsets: list[Tree]

    def plain(self) -> tuple:
        return (
            vars(self.tree),
            self.nodes,
            self.multiplier,
            list(map(vars, self.offsets)),
        )


class PartialTree:
    """A round's `tree` under construction. `open` is the frontier: the nodes of the next level to split.

    `guess` is the speculative tree: the splits chosen so far, with those of an earlier attempt below them. Only the
    smaller of two siblings is in `counted` and gets aggregated; the other's histogram is derived by subtraction from
    the parent's. `known` caches the histograms that are still usable.
    """

    def __init__(self, depth: int, seed: Sequence[int]):
        self.seed = seed
        self.guess = empty_tree(depth)
        self.counted = {0}
        self.restart([])

    def restart(self, offsets: list[Tree]) -> None:
        """Reset the tree so that it is rebuilt with the outputs of `offsets` added to the margins."""
        self.draw = np.random.default_rng(self.seed)
        self.multiplier = self.draw.integers(2**64, dtype=np.uint64) | 1
        self.tree, self.open, self.known, self.offsets = (
            empty_tree(self.guess.depth),
            [0],
            {},
            offsets,
        )

    def hides_nodes(self) -> bool:
        """Return whether histograms at deeper levels depend on splits that have not been chosen yet."""
        return bool(self.open) and _node_depth(self.open[0]) < self.tree.depth - 1

    def request(self) -> HistogramRequest:
        nodes = sorted(
            node for node in self.counted - self.known.keys() if node >= self.open[0]
        )
        return HistogramRequest(self.guess, nodes, self.multiplier, self.offsets)

    def settle(self, node: int, smaller_child: int | None) -> None:
        """Copy the node's chosen split into `guess`, keeping the descendant splits if only the threshold changed."""
        feature = self.tree.features[node]
        threshold = self.tree.thresholds[node]
        if (self.guess.features[node], self.guess.thresholds[node]) == (
            feature,
            threshold,
        ):
            return
        for descendant in _iter_descendants(node, len(self.guess.features)):
            self.known.pop(descendant, None)
            if self.guess.features[node] != feature:
                self.guess.features[descendant] = NO_SPLIT
                self.counted.discard(descendant)
                if descendant == smaller_child:
                    self.counted.add(descendant)
        self.guess.features[node], self.guess.thresholds[node] = feature, threshold


@dataclass(frozen=True)
class TreeLearner:
    """Fits trees to the Newton step of the log loss with shrinkage, sampling rows per tree and features per split.

    `widths` holds the number of bins per feature. A histogram concatenates the bins of all features in order.
    """

    depth: int
    widths: tuple[int, ...]
    min_leaf_users: int
    row_fraction: float
    feature_fraction: float
    learning_rate: float

    def counter(self, blocks: RDD[UserBlock]) -> ReusableAggregation:
        """Create the aggregation that `fit` uses to sum histograms over these blocks."""
        return ReusableAggregation(
            blocks,
            _partition_histograms,
            (self._bundles, self.row_fraction),
            SUMS_PER_TASK,
        )

    def fit(
        self,
        aggregate: ReusableAggregation,
        pending: Sequence[Tree],
        drafts: Sequence[PartialTree],
    ) -> Tree:
        """Fit the tree for the first draft's round, advancing the later drafts in the same Spark jobs.

        `pending` holds the earlier trees not yet applied to the blocks' margins.
        """
        current, *upcoming = drafts
        for position, draft in enumerate(upcoming, 1):
            if draft.open == [0]:
                draft.restart(
                    [deepcopy(previous.tree) for previous in drafts[:position]]
                )
        current.restart([])
        while current.open:
            active_drafts = [
                current,
                *(draft for draft in upcoming if draft.hides_nodes()),
            ]
            requests = [draft.request() for draft in active_drafts]
            histograms = iter(
                aggregate(
                    list(map(vars, pending)),
                    list(map(HistogramRequest.plain, requests)),
                )
            )
            for draft, request in zip(active_drafts, requests):
                draft.known.update(zip(request.nodes, histograms))
                while (
                    draft.open
                    and draft.counted.intersection(draft.open) <= draft.known.keys()
                ):
                    self._split_level(draft)
        # The caller adds this tree to the margins next. Cancel it out, as all levels of a draft must use the same margins.
        for draft in upcoming:
            draft.offsets.append(replace(current.tree, values=-current.tree.values))
        return current.tree

    def _split_level(self, draft: PartialTree) -> None:
        tree, histograms, children = draft.tree, draft.known, []
        for node in draft.open:
            if node not in draft.counted:
                histograms[node] = (
                    histograms[(node - 1) // 2]
                    - histograms[node + 1 if node % 2 else node - 1]
                )
            self._set_value(
                tree, node, histograms[node][:, : self.widths[0]].sum(axis=1)
            )
            smaller_child = None
            if split := self._best_split(histograms[node], draft.draw):
                tree.features[node], tree.thresholds[node], left, right = split
                self._set_value(tree, 2 * node + 1, left)
                self._set_value(tree, 2 * node + 2, right)
                smaller_child = 2 * node + 1 + int(right[USERS] < left[USERS])
                children += [2 * node + 1, 2 * node + 2]
            draft.settle(node, smaller_child)
        draft.open = [node for node in children if node < len(tree.features)]

    def _set_value(self, tree: Tree, node: int, sums: np.ndarray) -> None:
        tree.values[tree.first_leaf(node)] = (
            self.learning_rate * sums[RESIDUAL] / max(sums[CURVATURE], 1)
        )

    @cached_property
    def _bundles(self) -> list[FeatureBundle]:
        """Assign each feature to exactly one bundle, using first-fit decreasing on its number of bins."""
        bundles = []
        for feature, num_bins in sorted(
            enumerate(self.widths), key=lambda pair: -pair[1]
        ):
            candidates = (
                bundle
                for bundle in bundles
                if math.prod(bundle.values()) * num_bins <= MAX_JOINT_BINS
            )
            if (target_bundle := next(candidates, None)) is None:
                bundles.append(target_bundle := {})
            target_bundle[feature] = num_bins
        return bundles

    @cached_property
    def _cell_features(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.widths)), self.widths)

    def _best_split(
        self, histogram: np.ndarray, rng: np.random.Generator
    ) -> tuple | None:
        """Return the best split as (feature, last left bin, left sums, right sums), or None if none reduces the loss."""
        total = histogram[:, : self.widths[0]].sum(axis=1, keepdims=True)
        left = histogram.cumsum(axis=1) - total * self._cell_features
        right = total - left
        left_step, right_step = (
            side[RESIDUAL] / side[CURVATURE].clip(min=1) for side in (left, right)
        )
        gains = (left_step - right_step) ** 2 * left[CURVATURE] * right[CURVATURE]
        feature_mask = rng.permutation(len(self.widths)).argsort() < math.ceil(
            self.feature_fraction * len(self.widths)
        )
        gains *= feature_mask[self._cell_features] & (
            np.minimum(left[USERS], right[USERS]) >= self.min_leaf_users
        )
        feature = self._cell_features[best := gains.argmax()]
        return (
            (feature, best - sum(self.widths[:feature]), left[:, best], right[:, best])
            if gains[best] > 0
            else None
        )


def _node_depth(node: int) -> int:
    return (node + 1).bit_length() - 1


def _iter_descendants(node: int, end: int) -> Iterator[int]:
    for child in range(2 * node + 1, min(2 * node + 3, end)):
        yield child
        yield from _iter_descendants(child, end)


def _partition_histograms(
    blocks: Iterator[UserBlock],
    bundles: Sequence[FeatureBundle],
    row_fraction: float,
    pending: list[dict],
    asked: list[tuple],
) -> np.ndarray:
    """Sum `_block_histograms` over a partition's blocks. Trees and requests are passed as plain dicts and tuples."""
    _freeze_gc()
    trees = [Tree(**tree) for tree in pending]
    requests = [
        HistogramRequest(
            Tree(**tree), nodes, multiplier, [Tree(**offset) for offset in offsets]
        )
        for tree, nodes, multiplier, offsets in asked
    ]
    return sum(
        _block_histograms(requests, bundles, row_fraction, add_outputs(trees, block))
        for block in blocks
    )


def _block_histograms(
    requests: Sequence[HistogramRequest],
    bundles: Sequence[FeatureBundle],
    row_fraction: float,
    block: UserBlock,
) -> np.ndarray:
    """Compute the sampled users' count, residual sum and Hessian sum per requested node, feature and bin."""
    *starts, num_nodes = accumulate(
        (len(request.nodes) for request in requests), initial=0
    )
    samples = (
        _sample_node_users(request, start, row_fraction, block)
        for request, start in zip(requests, starts)
    )
    row_indices, positions, residuals, hessians = map(np.concatenate, zip(*samples))
    sums = _bin_sums(
        block["bins"],
        bundles,
        row_indices,
        positions,
        num_nodes,
        _pack_gradients(residuals, hessians),
    )
    for request, start in zip(requests, starts):
        ancestor_positions = _nearest_requested_ancestors(request, start)
        for node in reversed(request.nodes):
            if node and (ancestor_position := ancestor_positions[(node - 1) // 2]) >= 0:
                sums[ancestor_position] += sums[ancestor_positions[node]]
    return _unpack_gradients(sums)


def _pack_gradients(residuals: np.ndarray, hessians: np.ndarray) -> np.ndarray:
    """Pack each user's count, residual and Hessian into a complex number, so that one addition sums all three.

    Each component is a multiple of its scale, plus one for the count. The scales are coprime and their product exceeds
    `MAX_BLOCK_USERS`, so the two remainders of a sum determine its user count. A block's sums stay below 2**53.
    """
    return (
        residuals * RESIDUAL_SCALE
        + 1
        + 1j * ((hessians - MIDDLE_CURVATURE) * CURVATURE_SCALE + 1)
    )


def _unpack_gradients(sums: np.ndarray) -> np.ndarray:
    """Unpack sums of `_pack_gradients` values into user counts, residuals and Hessians along a new second axis."""
    real = sums.real.astype(np.int64)
    imaginary = sums.imag.astype(np.int64)
    quotient = imaginary // CURVATURE_SCALE
    remainder = imaginary - quotient * CURVATURE_SCALE
    # Every `CURVATURE_SCALE` users, the imaginary remainder wraps around and the real remainder increases by one.
    wraps = (real - remainder) & (RESIDUAL_SCALE - 1)
    counts = remainder + wraps * CURVATURE_SCALE
    return np.stack(
        [
            counts,
            (real - counts) // RESIDUAL_SCALE,
            quotient - wraps + counts * MIDDLE_CURVATURE,
        ],
        axis=1,
    )


def _nearest_requested_ancestors(request: HistogramRequest, start: int) -> np.ndarray:
    """Map each node to the position of its nearest requested ancestor or itself, offset by `start`, or -1 if none."""
    positions = {node: position for position, node in enumerate(request.nodes, start)}
    ancestor_positions = []
    for node in range(len(request.tree.features)):
        ancestor_positions.append(
            positions.get(node, ancestor_positions[(node - 1) // 2] if node else -1)
        )
    return np.array(ancestor_positions)


def _sample_node_users(
    request: HistogramRequest, start: int, row_fraction: float, block: UserBlock
) -> tuple[np.ndarray, ...]:
    """Sample the users in the requested nodes.

    Return each user's row index, the position of their deepest requested node, and their quantized residual and Hessian.
    """
    level = _node_depth(request.nodes[-1])
    positions = _nearest_requested_ancestors(request, start)[2**level - 1 :].take(
        request.tree.places(block["bins"], level)
    )
    sample_mask = (
        block["lot"].view(np.uint64) * request.multiplier <= row_fraction * 2.0**64
    )
    row_indices = np.flatnonzero(sample_mask & (positions >= 0))
    probabilities = (
        1 + np.tanh(add_outputs(request.offsets, block)["margin"][row_indices] / 2)
    ) / 2
    residuals = np.rint(
        (block["target"][row_indices] - probabilities) / QUANTIZATION_STEP
    )
    hessians = np.rint(
        np.maximum(probabilities * (1 - probabilities), MIN_HESSIAN) / QUANTIZATION_STEP
    )
    return row_indices, positions[row_indices], residuals, hessians


def _bin_sums(
    bins: np.ndarray,
    bundles: Sequence[FeatureBundle],
    row_indices: np.ndarray,
    groups: np.ndarray,
    num_groups: int,
    weights: np.ndarray,
) -> np.ndarray:
    """Sum the `weights` of the selected rows by group, feature and bin."""
    sums = {}
    flat_indices = np.empty(len(row_indices), np.intp)
    ones = np.ones(MAX_JOINT_BINS)
    groups = groups.astype(np.min_scalar_type(num_groups))
    for bundle in bundles:
        (first_feature, _), *other_features = bundle.items()
        joint_histogram = np.zeros(math.prod(bundle.values()) * num_groups, complex)
        joint_bins = bins[first_feature].astype(
            np.promote_types(np.min_scalar_type(len(joint_histogram)), groups.dtype)
        )
        for feature, num_bins in other_features:
            joint_bins *= num_bins
            np.add(joint_bins, bins[feature], out=joint_bins, casting="unsafe")
        joint_bins *= num_groups
        # Adding in a narrow dtype and upcasting afterwards is faster than adding or indexing with mixed dtypes.
        flat_indices[:] = joint_bins.take(row_indices, mode="wrap") + groups
        np.add.at(joint_histogram, flat_indices, weights)
        (*leading_features, last_feature), marginal = bundle, joint_histogram.view(
            float
        )
        for feature in leading_features:
            table = marginal.reshape(num_bins := bundle[feature], -1, 2 * num_groups)
            sums[feature], marginal = ones[: table.shape[1]] @ table, ones[
                :num_bins
            ] @ table.reshape(num_bins, -1)
        sums[last_feature] = marginal.reshape(-1, 2 * num_groups)
    return (
        np.concatenate([sums[feature] for feature in sorted(sums)])
        .view(complex)
        .T.copy()
    )


def _freeze_gc() -> None:
    """Exclude existing objects from garbage collection, once per worker.

    Workers run the collector after every task, and scanning all loaded modules takes longer than a histogram task.
    """
    if any(obj is sys.modules for obj in gc.get_objects()):
        gc.collect()
        gc.freeze()
