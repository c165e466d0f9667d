"""Set similarity join within each tile: the count-vector R-tree generates candidates, which are verified on their runs.

Each row represents one set in one `tile`, with its `size`, its `runs` and their `weights`, and a `label`. Sets with the
same label are already in the same cluster and are not compared.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from visitprint.llm.count_tree import CountTree, meets_jaccard_threshold
from visitprint.llm.tasks import bounded_slices

HASH_GROUPS = 2**14
# Once a set shares its tile with `CROWD` others on average, the tighter bound of longer count vectors is worth the cost.
COORDINATES = 32
CROWDED_COORDINATES = 256
CROWD = 128
RUNS_PER_STEP = 2**16


def find_all_links(members: DataFrame, percent: int) -> DataFrame:
    """Return the `left` and `right` labels of each similar pair in a tile, with shingle counts `n_common` and `n_union`."""

    def emit_pairs(tile_join: TileJoin) -> Iterator[list[np.ndarray]]:
        for left, right, overlap in tile_join.links(percent):
            labels = (
                tile_join.labels[tile_join.label_index[left]],
                tile_join.labels[tile_join.label_index[right]],
            )
            yield [
                np.minimum(*labels),
                np.maximum(*labels),
                overlap,
                tile_join.sizes[left] + tile_join.sizes[right] - overlap,
            ]

    return _map_tiles(members, emit_pairs, ["left", "right", "n_common", "n_union"])


def find_spanning_links(members: DataFrame, percent: int) -> DataFrame:
    """Return (`node`, `root`) label pairs, at most one per member, with the same connected components as all links."""

    def emit_spanning_edges(tile_join: TileJoin) -> Iterator[list[np.ndarray]]:
        for left, right, _ in tile_join.links(percent):
            tile_join.connect(left, right)
        non_roots = np.flatnonzero(tile_join.roots != np.arange(len(tile_join.roots)))
        yield [
            tile_join.labels[non_roots],
            tile_join.labels[tile_join.roots[non_roots]],
        ]

    return _map_tiles(members, emit_spanning_edges, ["node", "root"])


class TileJoin:
    """In-memory similarity join over a batch of complete tiles, tracking connected labels with union-find."""

    def __init__(self, rows: pa.RecordBatch):
        self.sizes = rows["size"].to_numpy()
        self.labels, self.label_index = np.unique(
            rows["label"].to_numpy(), return_inverse=True
        )
        self.roots = np.arange(len(self.labels))

        self.lengths = rows["runs"].value_lengths().to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        row_ids = np.repeat(np.arange(len(rows)), self.lengths)
        runs = rows["runs"].flatten().to_numpy()
        weights = rows["weights"].flatten().to_numpy()
        distinct_runs, run_ids = np.unique(runs, return_inverse=True)
        self.n_runs = len(distinct_runs)
        entries = row_ids * self.n_runs + run_ids
        order = np.argsort(entries)
        self.entries = entries[order]
        self.weights = weights[order]

        tiles = rows["tile"].to_numpy()
        self.tree = CountTree(
            _build_count_vectors(tiles, row_ids, runs, weights), self.sizes, tiles
        )

    def links(
        self, percent: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of verified row pairs with their overlap, skipping pairs that are already connected."""
        for left_candidates, right_candidates in self.tree.candidates(
            percent, lambda: self.roots[self.label_index]
        ):
            for chunk in bounded_slices(self.lengths[left_candidates], RUNS_PER_STEP):
                is_disconnected = self._apart(
                    left_candidates[chunk], right_candidates[chunk]
                )
                left = left_candidates[chunk][is_disconnected]
                right = right_candidates[chunk][is_disconnected]
                overlap = self._overlap(left, right)
                is_similar = meets_jaccard_threshold(
                    overlap, self.sizes[left] + self.sizes[right], percent
                )
                yield left[is_similar], right[is_similar], overlap[is_similar]

    def connect(self, left: np.ndarray, right: np.ndarray) -> None:
        while self._apart(left, right).any():
            pair_roots = (
                self.roots[self.label_index[left]],
                self.roots[self.label_index[right]],
            )
            np.minimum.at(self.roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents

    def _apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.roots[self.label_index[left]] != self.roots[self.label_index[right]]

    def _overlap(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Count common shingles exactly by looking up each run of the left set in the right set."""
        lengths = self.lengths[left]
        pair_ids = np.repeat(np.arange(len(left)), lengths)
        left_indices = (
            np.arange(len(pair_ids))
            + (self.starts[left] - (np.cumsum(lengths) - lengths))[pair_ids]
        )
        lookup_keys = (
            self.entries[left_indices] + (right - left)[pair_ids] * self.n_runs
        )
        found = (
            self.entries.take(self.entries.searchsorted(lookup_keys), mode="clip")
            == lookup_keys
        )
        return np.bincount(
            pair_ids[found], self.weights[left_indices[found]], len(left)
        ).astype(np.int64)


def _build_count_vectors(
    tiles: np.ndarray, row_ids: np.ndarray, runs: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Build each set's count vector. Hash groups are assigned round-robin by variance to separate the most selective."""
    n_sets, groups = len(tiles), runs % HASH_GROUPS
    has_large_tiles = (
        np.square(np.unique(tiles, return_counts=True)[1]).sum() >= CROWD * n_sets
    )
    width = CROWDED_COORDINATES if has_large_tiles else COORDINATES
    sums, squares = (
        np.bincount(groups, weights**power, HASH_GROUPS) for power in (1, 2)
    )
    coordinates = np.empty(HASH_GROUPS, np.int64)
    coordinates[np.argsort(sums**2 / n_sets - squares, kind="stable")] = (
        np.arange(HASH_GROUPS) % width
    )
    counts = np.bincount(row_ids * width + coordinates[groups], weights, n_sets * width)
    return counts.reshape(-1, width).astype(np.min_scalar_type(int(counts.max())))


def _map_tiles(
    members: DataFrame,
    join_fn: Callable[[TileJoin], Iterator[list]],
    output_cols: list[str],
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            yield from (
                pa.record_batch(arrays, output_cols)
                for arrays in join_fn(TileJoin(batch))
                if len(arrays[0])
            )

    sorted_df = (
        members.select("tile", "label", "size", "runs", "weights")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return sorted_df.mapInArrow(
        process_partition, ", ".join(f"{name} bigint" for name in output_cols)
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by tile so that no tile is split across batches."""
    buffered = []
    for batch in filter(len, batches):
        tiles = batch["tile"].to_numpy()
        last_tile_start = tiles.searchsorted(tiles[-1])
        if last_tile_start or (
            buffered and buffered[-1]["tile"][-1].as_py() != tiles[0]
        ):
            yield pa.concat_batches([*buffered, batch[:last_tile_start]])
            buffered = []
        buffered.append(batch[last_tile_start:])
    if buffered:
        yield pa.concat_batches(buffered)
