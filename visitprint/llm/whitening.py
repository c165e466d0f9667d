"""PCA whitening: project embeddings onto their leading principal components, each scaled to unit variance.

Entries are quantized by rounding down to a grid, so the scatter matrix is a sum of integers. It is exact regardless of
the mean, row order or partitioning, and `visitprint.llm.spectrum` derives its components from the exact characteristic
polynomial. Shifting the grid's origin does not affect results. Only partial sums the size of that matrix are shuffled.

Vectors that are null or contain a null or non-finite entry are dropped. Shorter vectors are zero-padded, and entries
are clipped to a magnitude of 2^61 grid steps. Rows are not deduplicated.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitprint.functions.values import finite
from visitprint.llm.columns import input_row_struct
from visitprint.llm.spectrum import leading_eigenpairs
from visitprint.operators.matrices import as_arrays, sum_over_batches

GRID_STEPS = 64
NUM_COMPONENTS = 32
MAX_QUANTIZED_VALUE = 2.0**61

# Products of two limbs of this width, summed over this many rows, are still exact in double precision.
LIMB_BITS, EXACT_ROWS = 16, 2**20
# Partial sums are split into digits of this width so that Spark can aggregate them without overflow.
DIGIT_BITS = 31


@dataclass(frozen=True, eq=False)
class WhiteningModel:
    """PCA whitening model fitted to `count` vectors, with their exact `sums` in units of 1 / `grid_steps`.

    `axes` has a unit column per component, by descending `variances`; `explained` holds the explained variance ratios.
    """

    grid_steps: int
    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def project(self, vectors: pa.Array) -> np.ndarray:
        offsets, remainders = self._centred(vectors)
        return (offsets - remainders / max(self.count, 1)) @ (
            self.axes / np.sqrt(self.variances)
        )

    def deviations(self, vectors: pa.Array) -> np.ndarray:
        """Return the squared distances from the mean, multiplied by the squared count, as exact integers."""
        offsets, remainders = self._centred(vectors)
        max_offset = int(np.abs(offsets).max(initial=0))
        if max_offset * max(max_offset, self.count) * len(remainders) >= 2**63:
            offsets = offsets.astype(object)
        squares = (offsets * offsets).sum(axis=1).astype(object)
        cross_terms = (offsets @ remainders).astype(object)
        return (
            self.count**2 * squares
            - 2 * self.count * cross_terms
            + sum(x**2 for x in remainders.tolist())
        )

    def _centred(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the quantized vectors minus the floor of the mean, and the mean's fractional part times the count."""
        mean_floor = self.sums // max(self.count, 1)
        remainders = self.sums % max(self.count, 1)
        return quantize_vectors(
            vectors, self.grid_steps, len(mean_floor)
        ) - mean_floor.astype(np.int64), remainders.astype(np.int64)


def fit_whitening(
    embeddings: DataFrame,
    column: str = "embedding",
    components: int = NUM_COMPONENTS,
    grid_steps: int = GRID_STEPS,
) -> WhiteningModel:
    """Fit a whitening model to all valid vectors in one pass, using the population covariance (divisor n).

    Zero-variance directions cannot be scaled, so the number of components is capped at the exact rank: zero for an
    empty table or identical vectors. Components with equal variance form an arbitrary orthonormal basis of their space.
    """
    moments = exact_moments(
        _filter_valid_embeddings(embeddings, column).select("vector"), grid_steps
    )
    count, sums = moments[0, 0], moments[0, 1:]
    scatter = count * moments[1:, 1:] - np.outer(sums, sums)
    eigvals, axes = leading_eigenpairs(embeddings.sparkSession, scatter, components)
    return WhiteningModel(
        grid_steps,
        count,
        sums,
        axes,
        eigvals / float(count) ** 2,
        eigvals / float(scatter.trace()),
    )


def whiten(
    embeddings: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Return each valid input `row` with its `whitened` components and exact `deviation` (null if over 38 digits).

    Entries beyond the fitted dimension are ignored.
    """

    @F.arrow_udf("whitened array<double>, deviation decimal(38, 0)")
    def transform(vectors: pa.Array) -> pa.Array:
        deviations = model.deviations(vectors)
        decimals = pa.array(deviations, pa.decimal128(38), mask=deviations >= 10**38)
        return pa.StructArray.from_arrays(
            [as_arrays(model.project(vectors)), decimals], ["whitened", "deviation"]
        )

    return (
        _filter_valid_embeddings(embeddings, column)
        .select("row", transform("vector").alias("result"))
        .select("row", "result.*")
    )


def identity_error(
    embeddings: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> float:
    """Compute the maximum absolute difference between the whitened covariance and the identity, in a separate pass."""
    dim = len(model.variances)

    def compute_gram(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.column_stack(
            [np.ones(len(batch)), model.project(batch["vector"])]
        )
        return augmented.T @ augmented

    sums = sum_over_batches(
        _filter_valid_embeddings(embeddings, column).select("vector"),
        compute_gram,
        (dim + 1, dim + 1),
    )
    means = sums / max(sums[0, 0], 1)
    return float(
        np.abs(means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:]) - np.eye(dim)).max(
            initial=0
        )
    )


def quantize_vectors(
    vectors: pa.Array, grid_steps: int, width: int | None = None
) -> np.ndarray:
    """Quantize finite vectors to an integer matrix of grid steps. `width` defaults to the longest vector's length."""
    vectors = vectors if width is None else pc.list_slice(vectors, 0, width + 1)
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width or 0)), np.int64)
    entries = (
        vectors.flatten()
        .to_numpy()
        .astype(float)
        .clip(-MAX_QUANTIZED_VALUE / grid_steps, MAX_QUANTIZED_VALUE / grid_steps)
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.floor(
        entries * grid_steps
    )
    return matrix[:, :width]


def exact_moments(vectors: DataFrame, grid_steps: int) -> np.ndarray:
    """Sum the outer products of (1, vector) as Python integers. The first row holds the count and the sums."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((0, 0), object)
        for batch in batches:
            for start in range(0, len(batch), EXACT_ROWS):
                points = quantize_vectors(
                    batch[0][start : start + EXACT_ROWS], grid_steps
                )
                smaller, total = sorted(
                    [total, _exact_gram_matrix(np.insert(points, 0, 1, axis=1))],
                    key=len,
                )
                total[: len(smaller), : len(smaller)] += smaller
        rows, columns = np.nonzero(np.triu(total))
        for place, digits in enumerate(_split_digits(total[rows, columns], DIGIT_BITS)):
            indices = {
                "row": rows,
                "column": columns,
                "place": np.full_like(rows, place),
            }
            yield pa.record_batch({**indices, "digit": digits.astype(np.int64)})

    partial_sums = vectors.mapInArrow(
        sum_partition, "row bigint, column bigint, place bigint, digit bigint"
    )
    digit_sums = partial_sums.groupBy("row", "column", "place").sum("digit").toArrow()
    rows, columns, places, sums = (array.to_numpy() for array in digit_sums.columns)
    upper = np.zeros((columns.max(initial=0) + 1,) * 2, object)
    np.add.at(
        upper,
        (rows, columns),
        sums.astype(object) << (DIGIT_BITS * places).astype(object),
    )
    return upper + np.triu(upper, 1).T


def _exact_gram_matrix(points: np.ndarray) -> np.ndarray:
    limbs = list(
        enumerate(limb.astype(float) for limb in _split_digits(points, LIMB_BITS))
    )
    products = (
        ((left.T @ right).astype(np.int64), i + j)
        for i, left in limbs
        for j, right in limbs
    )
    return sum(
        product.astype(object) << LIMB_BITS * place for product, place in products
    )


def _split_digits(numbers: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """Yield as many base 2^`bits` digits as the largest number needs, least significant first. The last is signed."""
    while np.abs(numbers).max(initial=0) >> bits:
        yield numbers & (2**bits - 1)
        numbers = numbers >> bits
    yield numbers


def _filter_valid_embeddings(embeddings: DataFrame, column: str) -> DataFrame:
    all_finite = F.forall(column, lambda entry: finite(entry).isNotNull())
    return embeddings.filter(all_finite).select(
        input_row_struct(), F.col(column).alias("vector")
    )
