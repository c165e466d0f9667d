"""k-nearest-neighbour search for low-dimensional vectors, without a cross join.

A k-d tree, fitted to a bounded sample, partitions the space into cells with roughly equal numbers of points. Each query
first searches its own cell to get an upper bound on the neighbour distance, then probes only the cells within that
bound. Large cells are searched in blocks to limit the work per task.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visitprint.operators.limits import group_limit
from visitprint.operators.lookups import lookup_join
from visitprint.operators.matrices import as_matrix
from visitprint.operators.ordering import top_n_per_group
from visitprint.operators.workspace import checkpoint, materialize

POINTS_PER_CELL = 2048
SAMPLE_PER_CELL, MAX_DEPTH = 16, 16
QUERY_BATCH_SIZE = 512


@dataclass(frozen=True, eq=False)
class CellTree:
    """A complete k-d tree whose leaves are the cells. `axes` and `cuts` store the internal nodes' splits in heap order."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> "CellTree":
        node_points = [sample]
        axes = np.zeros(2**depth - 1, int)
        cuts = np.zeros(2**depth - 1)
        for node in range(len(axes)):
            points, node_points[node] = node_points[node], None
            if len(points):
                axes[node] = points.var(axis=0).argmax()
                cuts[node] = np.median(points[:, axes[node]])
            is_above = points[:, axes[node]] > cuts[node]
            node_points += [points[~is_above], points[is_above]]
        return cls(axes, cuts)

    def cells(self, vector: Column, radius: Column) -> Column:
        """Return the cell containing the vector, followed by all other cells closer than `radius`."""

        @F.arrow_udf("array<bigint>")
        def find_nearby_cells(vectors: pa.Array, radii: pa.Array) -> pa.Array:
            batches = (
                slice(start, start + QUERY_BATCH_SIZE)
                for start in range(0, len(vectors), QUERY_BATCH_SIZE)
            )
            return pa.concat_arrays(
                [
                    self._descend(as_matrix(vectors[batch]), radii[batch].to_numpy())
                    for batch in batches
                ]
            )

        return find_nearby_cells.asNondeterministic()(vector, radius)

    def _descend(self, vectors: np.ndarray, radii: np.ndarray) -> pa.Array:
        query_rows = np.arange(len(vectors))
        nodes = np.zeros(len(vectors), int)
        deltas = np.zeros_like(vectors)
        for _ in range(len(self.axes).bit_length()):
            split_deltas = vectors[query_rows, self.axes[nodes]] - self.cuts[nodes]
            far_deltas = deltas.copy()
            far_deltas[np.arange(len(nodes)), self.axes[nodes]] = split_deltas
            visit_far = np.linalg.norm(far_deltas, axis=1) < radii[query_rows]
            nodes = np.append(
                2 * nodes + 1 + (split_deltas > 0),
                (2 * nodes + 2 - (split_deltas > 0))[visit_far],
            )
            query_rows = np.append(query_rows, query_rows[visit_far])
            deltas = np.vstack([deltas, far_deltas[visit_far]])
        offsets = np.append(0, np.bincount(query_rows).cumsum())
        return pa.ListArray.from_arrays(
            offsets, nodes[query_rows.argsort(kind="stable")]
        )


def find_nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    radius_factor: float = 1.0,
    cell_points: int = POINTS_PER_CELL,
) -> DataFrame:
    """Return the `k` nearest `point`s for each `query`, with their Euclidean `distance` and one-based `rank`.

    Both inputs need a unique `id` and a finite `vector` of the same length. A `radius_factor` of 1 gives exact results.
    A lower value prunes cells beyond that fraction of the initial bound, which skips most cells but few neighbours.
    """
    # At most `k` duplicates of a vector can appear in a query's result.
    points = materialize(
        top_n_per_group(points, ["vector"], ["id"], k).select("id", "vector")
    )
    num_points = points.count()
    depth = min(MAX_DEPTH, max(0, (num_points - 1) // cell_points).bit_length())
    sample_df = points.where(
        F.pmod(F.xxhash64("id"), F.lit(num_points)) < SAMPLE_PER_CELL * 2**depth
    )
    tree = CellTree.fit(
        (
            as_matrix(sample_df.select("vector").toArrow()[0].combine_chunks())
            if depth
            else None
        ),
        depth,
    )

    vector = F.col("vector")
    own_cell = tree.cells(vector, F.lit(0.0))[0].alias("cell")
    points, queries = (
        materialize(df.select("id", vector, own_cell)) for df in (points, queries)
    )
    own_cell_matches = materialize(
        _top_k_neighbours(
            _search_cells(queries.withColumn("bound", F.lit(math.inf)), points, k), k
        )
    )
    bounds = own_cell_matches.where(F.col("rank") == k).selectExpr(
        "query AS id", "distance AS bound"
    )
    bounded_queries = queries.join(bounds, "id", "left").fillna({"bound": math.inf})
    other_cells = F.explode(F.array_remove(F.col("near"), F.col("cell")))
    probes = bounded_queries.withColumn(
        "near", tree.cells(vector, radius_factor * F.col("bound"))
    ).withColumn("cell", other_cells)
    return _top_k_neighbours(
        own_cell_matches.drop("rank").union(
            _search_cells(materialize(probes.drop("near")), points, k)
        ),
        k,
    )


def _top_k_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(pairs, ["query"], ["distance", "point"], k)


def _search_cells(probes: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """For each probe, return up to `k` nearest points per block of its `cell` that are closer than its `bound`."""
    max_block_rows = group_limit(probes.sparkSession)

    def count_blocks(df: DataFrame, block_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / max_block_rows).alias(f"{block_col}s")
        )

    block_counts = checkpoint(
        count_blocks(probes, "probe_block").join(
            count_blocks(points, "point_block"), "cell"
        )
    )

    def group_by_block_pair(df: DataFrame, block_col: str, other_block_col: str):
        blocked_df = lookup_join(
            df, block_counts.toDF(*block_counts.columns), "cell", "inner"
        )
        blocked_df = blocked_df.withColumn(
            block_col, F.pmod(F.xxhash64("id"), f"{block_col}s")
        )
        replicated_df = blocked_df.withColumn(
            other_block_col,
            F.explode(F.sequence(F.lit(0), F.col(f"{other_block_col}s") - 1)),
        )
        return replicated_df.drop("probe_blocks", "point_blocks").groupBy(
            "cell", "probe_block", "point_block"
        )

    query_type, point_type = (df.schema["id"].dataType for df in (probes, points))
    schema = (
        StructType()
        .add("query", query_type)
        .add("point", point_type)
        .add("distance", "double")
    )
    arrow_schema = to_arrow_schema(schema)

    def search_block(probe_block: pa.Table, point_block: pa.Table) -> pa.Table:
        if not len(probe_block) or not len(point_block):
            return arrow_schema.empty_table()
        query_vectors, point_vectors = (
            as_matrix(table["vector"].combine_chunks())
            for table in (probe_block, point_block)
        )
        nearest_rows, distances = _find_nearest_rows(
            query_vectors, point_vectors, min(k, len(point_vectors))
        )
        rows, cols = np.nonzero(distances < probe_block["bound"].to_numpy()[:, None])
        matches = (
            probe_block["id"].take(rows),
            point_block["id"].take(nearest_rows[rows, cols]),
            distances[rows, cols],
        )
        return pa.table(list(matches), arrow_schema)

    grouped_inputs = group_by_block_pair(
        probes, "probe_block", "point_block"
    ), group_by_block_pair(points, "point_block", "probe_block")
    return (
        grouped_inputs[0].cogroup(grouped_inputs[1]).applyInArrow(search_block, schema)
    )


def _find_nearest_rows(
    query_vectors: np.ndarray, point_vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and distances of each query's `k` nearest points.

    Points are selected using dot products centred on the block's median. Distances are then computed from differences.
    """
    centre = np.median(point_vectors, axis=0)
    centred_points = point_vectors - centre
    batch_results = []
    for batch in np.array_split(
        query_vectors - centre, math.ceil(len(query_vectors) / QUERY_BATCH_SIZE)
    ):
        scores = (centred_points**2).sum(axis=1) / 2 - batch @ centred_points.T
        batch_results.append(scores.argpartition(k - 1, axis=1)[:, :k].copy())
    nearest_rows = np.vstack(batch_results)
    return nearest_rows, np.linalg.norm(
        query_vectors[:, None] - point_vectors[nearest_rows], axis=2
    )
