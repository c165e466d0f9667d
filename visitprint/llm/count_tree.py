"""An R-tree over count vectors, queried with each of its own points (after Zhang et al., 2017).

Shingles are hashed into buckets, and each set is represented by its vector of counts per bucket. Two sets cannot share
more shingles in a bucket than the smaller of their counts, so the sum of the element-wise minima is an upper bound on
their overlap. Using the upper corner of a bounding box extends the bound to all points inside, which prunes subtrees.

Boxes are compared with points, never with other boxes: for pages sharing a template, that bound would be too loose.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

FANOUT = 4
PARENTS_PER_STEP = 2048

Pairs = tuple[np.ndarray, np.ndarray]


def meets_jaccard_threshold(
    overlap: np.ndarray, total_size: np.ndarray, percent: int
) -> np.ndarray:
    """Return whether sets with this overlap and combined size have a Jaccard similarity of at least `percent`."""
    return 100 * overlap >= percent * (total_size - overlap)


class Boxes(NamedTuple):
    """Bounding boxes for one tree level: each node's maximum counts and range of set sizes."""

    corner: np.ndarray
    min_size: np.ndarray
    max_size: np.ndarray

    def parents(self) -> "Boxes":
        corners, min_sizes, max_sizes = map(_group_by_parent, self)
        return Boxes(corners.max(axis=1), min_sizes.min(axis=1), max_sizes.max(axis=1))

    def may_link(
        self, nodes: np.ndarray, counts: np.ndarray, sizes: np.ndarray, percent: int
    ) -> np.ndarray:
        """Return whether each node could contain a set similar to the query set with the given counts and size."""
        overlap = np.minimum(counts, self.corner[nodes]).sum(axis=1, dtype=np.int32)
        overlap = np.minimum(overlap, np.minimum(sizes, self.max_size[nodes]))
        return meets_jaccard_threshold(overlap, sizes + self.min_size[nodes], percent)


class CountTree:
    """A bulk-loaded R-tree. Points are compared only within their tile, so one tree can serve many small tiles.

    Points are sorted by their highest-variance dimensions. `comparisons` counts bound checks per level, leaves first.
    """

    def __init__(self, counts: np.ndarray, sizes: np.ndarray, tiles: np.ndarray):
        self.order = np.lexsort(
            (sizes, *counts.T[counts.var(axis=0, dtype=np.float32).argsort()], tiles)
        )
        self.tile_ends = tiles[self.order].searchsorted(tiles[self.order], side="right")
        self.levels = [
            Boxes(*(values[self.order] for values in (counts, sizes, sizes)))
        ]
        while len(self.levels[-1].corner) > 1:
            self.levels.append(self.levels[-1].parents())
        self.comparisons = [0] * len(self.levels)

    def candidates(
        self, percent: int, get_labels: Callable[[], np.ndarray]
    ) -> Iterator[Pairs]:
        """Yield small batches of candidate pairs that have different labels and pass the overlap bound.

        `get_labels` returns a non-negative label per point. It is called again after every batch, so the caller can
        merge labels. Subtrees whose points all share the query point's label are skipped.
        """
        leaves = self.levels[0]
        all_points = np.arange(len(self.order))
        stack = (
            [(len(self.levels) - 2, all_points, np.zeros_like(all_points))]
            if len(self.levels) > 1
            else []
        )
        subtree_labels = self._sole_labels(get_labels())
        while stack:
            height, points, parents = stack.pop()
            if len(points) > PARENTS_PER_STEP:
                stack.append(
                    (height, points[PARENTS_PER_STEP:], parents[PARENTS_PER_STEP:])
                )
            points, nodes = self._children(
                height, points[:PARENTS_PER_STEP], parents[:PARENTS_PER_STEP]
            )
            labels_differ = subtree_labels[0][points] != subtree_labels[height][nodes]
            points = points[labels_differ]
            nodes = nodes[labels_differ]
            self.comparisons[height] += len(points)
            is_candidate = self.levels[height].may_link(
                nodes, leaves.corner[points], leaves.min_size[points], percent
            )
            if not is_candidate.any():
                continue
            if height:
                stack.append((height - 1, points[is_candidate], nodes[is_candidate]))
            else:
                yield self.order[points[is_candidate]], self.order[nodes[is_candidate]]
                subtree_labels = self._sole_labels(get_labels())

    def _children(self, height: int, points: np.ndarray, parents: np.ndarray) -> Pairs:
        """Pair each point with the child nodes containing later points of its tile, so each pair is visited once."""
        points = points.repeat(FANOUT)
        nodes = np.add.outer(FANOUT * parents, np.arange(FANOUT)).ravel()
        width = FANOUT**height
        in_range = np.maximum(nodes * width, points + 1) < np.minimum(
            (nodes + 1) * width, self.tile_ends[points]
        )
        return points[in_range], nodes[in_range]

    def _sole_labels(self, labels: np.ndarray) -> list[np.ndarray]:
        """Return, per level and node, the label shared by all points in its subtree, or -1 if they differ."""
        level_labels = [labels[self.order]]
        while len(level_labels) < len(self.levels):
            first, *others = _group_by_parent(level_labels[-1]).T
            level_labels.append(np.where((first == others).all(axis=0), first, -1))
        return level_labels


def _group_by_parent(values: np.ndarray) -> np.ndarray:
    """Reshape child values into one row per parent, padding with the last child's value."""
    padded = np.concatenate([values, values[-1:].repeat(-len(values) % FANOUT, axis=0)])
    return padded.reshape(-1, FANOUT, *values.shape[1:])
