"""Array-backed tree models that score Arrow batches inside Spark tasks.

MLlib models cannot be truncated at a given round and do not expose per-round scores. Storing the nodes in arrays
supports both, and lets the model be serialized as one small document.
"""

import re
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from visitprint.errors import TrainingError
from visitprint.functions.values import sigmoid
from visitprint.operators.matrices import as_matrix

MAX_FEATURE_VALUE = 3e38
NO_SPLIT = -1
DEBUG_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


def to_float32_features(features: Column) -> Column:
    """Clip and cast features to float32, so that rounding differences from summation order do not affect splits."""
    limit = F.lit(MAX_FEATURE_VALUE)
    return F.transform(
        features, lambda value: F.least(F.greatest(value, -limit), limit).cast("float")
    )


def to_matrix(features: pa.Array) -> np.ndarray:
    """Convert a batch of feature arrays to a users-by-features matrix, rounded like `to_float32_features`."""
    return (
        as_matrix(features)
        .clip(-MAX_FEATURE_VALUE, MAX_FEATURE_VALUE)
        .astype(np.float32)
    )


def to_feature_major(matrix: np.ndarray) -> np.ndarray:
    """Return a copy of the matrix with one row per feature, in float64 to match the thresholds."""
    return np.array(matrix.T, float, order="C")


def node_totals(per_leaf: np.ndarray) -> np.ndarray:
    """Return the sum over each node's leaves, with the nodes in heap order."""
    return np.concatenate(
        [
            per_leaf.reshape(2**level, -1).sum(axis=1)
            for level in range(len(per_leaf).bit_length())
        ]
    )


@dataclass(frozen=True, eq=False)
class Tree:
    """A complete binary tree in heap order. A branch that ends early is padded with splits that always go left.

    `values` holds each leaf's contribution to the log-odds, and `sizes` holds its number of training users.
    """

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    @property
    def depth(self) -> int:
        return len(self.features).bit_length()

    def first_leaf(self, node: int) -> int:
        """Return the index of the leftmost leaf under a node."""
        return ((node + 1) << (self.depth + 1 - (node + 1).bit_length())) - len(
            self.values
        )

    def descend(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Traverse the tree, yielding each user's node index after each level."""
        row_indices = np.arange(len(matrix))
        nodes = np.zeros(len(matrix), np.intp)
        for _ in range(self.depth):
            nodes = (
                2 * nodes
                + 1
                + (matrix[row_indices, self.features[nodes]] > self.thresholds[nodes])
            )
            yield nodes

    def leaves(self, matrix: np.ndarray) -> np.ndarray:
        *_, nodes = self.descend(matrix)
        return nodes - len(self.features)

    def output(self, matrix: np.ndarray) -> np.ndarray:
        return self.values[self.leaves(matrix)]

    def places(self, columns: np.ndarray, max_depth: int | None = None) -> np.ndarray:
        """Return each user's leaf, or node at `max_depth`, indexed from the left. `columns` has one row per feature.

        Comparing whole rows is several times faster than fancy indexing, which pays off when many trees share the input.
        """
        positions = np.zeros(columns.shape[1], np.min_scalar_type(len(self.features)))
        features = self.features.tolist()
        thresholds = self.thresholds.tolist()
        for level in range(self.depth)[:max_depth]:
            right_mask = np.zeros(len(positions), bool)
            for position, node in enumerate(range(2**level - 1, 2 ** (level + 1) - 1)):
                if (feature := features[node]) != NO_SPLIT:
                    right_mask |= (positions == position) & (
                        columns[feature] > columns.dtype.type(thresholds[node])
                    )
            positions += positions + right_mask.view(np.uint8)
        return positions


@dataclass(frozen=True, eq=False)
class Forest:
    """An ensemble with one tree per boosting round. The margin (log-odds of class 1) is the sum of the tree outputs."""

    trees: tuple[Tree, ...] = ()

    @property
    def rounds(self) -> int:
        return len(self.trees)

    def first(self, rounds: int) -> "Forest":
        return Forest(self.trees[:rounds])

    def margins(
        self, matrix: np.ndarray, base_margin: np.ndarray | float = 0.0
    ) -> np.ndarray:
        columns = to_feature_major(matrix)
        return sum(
            (tree.values.take(tree.places(columns)) for tree in self.trees),
            np.zeros(len(matrix)) + base_margin,
        )

    def margin(self, features: Column, base_margin: Column | None = None) -> Column:
        """Add the tree outputs, in order, to the `base_margin` from earlier trees."""

        @F.arrow_udf("double")
        def forest_margin(batch: pa.Array, base_margins: pa.Array) -> pa.Array:
            return pa.array(self.margins(to_matrix(batch), base_margins.to_numpy()))

        return forest_margin(
            features, F.lit(0.0) if base_margin is None else base_margin
        )

    def probability(self, features: Column) -> Column:
        """Return the probability of class 1 for a feature array column."""
        return sigmoid(self.margin(features))

    def to_document(self) -> dict:
        return {
            "trees": [
                {name: nodes.tolist() for name, nodes in vars(tree).items()}
                for tree in self.trees
            ]
        }

    @classmethod
    def from_document(cls, document: dict) -> "Forest":
        trees = [
            Tree(**{name: np.array(nodes) for name, nodes in tree.items()})
            for tree in document["trees"]
        ]
        return cls(tuple(trees))


def empty_tree(depth: int) -> Tree:
    """Create a tree with no splits and all-zero leaves, for the caller to populate."""
    num_leaves = 2**depth
    splits = np.full(num_leaves - 1, NO_SPLIT), np.full(
        num_leaves - 1, sys.float_info.max
    )
    return Tree(*splits, np.zeros(num_leaves), np.zeros(num_leaves, np.int64))


def parse_mllib_tree(
    debug_string: str, depth: int, cuts: Sequence[np.ndarray], learning_rate: float
) -> Tree:
    """Parse the `toDebugString` of an MLlib tree fitted on features binned by `cuts`, scaling it by `learning_rate`."""
    tree, stack = empty_tree(depth), [0]
    for feature, last_bin, prediction in DEBUG_NODE_PATTERN.findall(debug_string):
        node = stack.pop()
        if prediction:
            tree.values[tree.first_leaf(node)] = learning_rate * float(prediction)
        else:
            tree.features[node], tree.thresholds[node] = (
                int(feature),
                cuts[int(feature)][int(float(last_bin))],
            )
            stack += [2 * node + 2, 2 * node + 1]
    if stack:
        raise TrainingError(f"Cannot read this tree: {debug_string}")
    return tree
