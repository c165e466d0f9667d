"""Tall matrices stored as a column of equal-length arrays. Only fixed-size results are collected to the driver."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_matrix(arrays: pa.Array) -> np.ndarray:
    """Convert Arrow lists, or binary values from `as_bytes`, to a NumPy matrix with one row per value."""
    if pa.types.is_binary(arrays.type) or pa.types.is_large_binary(arrays.type):
        return np.frombuffer(
            b"".join(arrays.to_numpy(zero_copy_only=False)), np.uint8
        ).reshape(len(arrays), -1)
    return arrays.flatten().to_numpy().reshape(len(arrays), -1)


def as_arrays(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def as_bytes(matrix: np.ndarray) -> pa.Array:
    """Pack each row of uint8 values into a binary value. Spark copies binaries in bulk, but arrays element by element."""
    buffer = pa.py_buffer(matrix.astype(np.uint8).tobytes())
    return pa.Array.from_buffers(
        pa.binary(matrix.shape[1]), len(matrix), [None, buffer]
    ).cast(pa.binary())


def sum_over_batches(
    df: DataFrame, aggregate_batch: Callable[[pa.RecordBatch], np.ndarray], shape: tuple
) -> np.ndarray:
    """Sum the arrays of the given `shape` that `aggregate_batch` returns. Spark adds the partition sums element-wise."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(map(aggregate_batch, batches), np.zeros(shape)).ravel()
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch({"cell": nonzero_indices, "value": sums[nonzero_indices]})

    totals = (
        df.mapInArrow(sum_partition, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    result = np.zeros(shape)
    result.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return result


def gram_matrix(df: DataFrame, vector: Column, num_columns: int) -> np.ndarray:
    """Compute the Gram matrix: the dot products of all pairs of matrix columns."""

    def compute_batch_gram(batch: pa.RecordBatch) -> np.ndarray:
        matrix = as_matrix(batch[0])
        return matrix.T @ matrix

    return sum_over_batches(
        df.select(vector.alias("vector")),
        compute_batch_gram,
        (num_columns, num_columns),
    )


def multiply_by_matrix(vector: Column, matrix: np.ndarray) -> Column:
    """Multiply each row's vector by a small matrix."""

    @F.arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        return as_arrays(as_matrix(vectors) @ matrix)

    return multiply(vector)
