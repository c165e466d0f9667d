"""Compute the leading eigenpairs of a positive semidefinite integer matrix from its exact characteristic polynomial.

Rank, eigenvalue order and ties are determined in integer arithmetic, even for badly scaled matrices. Spark runs the
two expensive steps: Hessenberg reduction per prime, and root isolation with inverse iteration per component.
Polynomials are represented as coefficient lists, constant term first.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from decimal import Decimal, localcontext
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

# Root precision in bits. Roots that are indistinguishable at this precision are treated as one repeated root.
ROOT_BITS = 192
INVERSE_ITERATIONS = 2

RESIDUE_SCHEMA = pa.schema({"prime": pa.int64(), "coefficients": pa.list_(pa.int64())})
EIGENPAIR_SCHEMA = pa.schema(
    {"rank": pa.int64(), "value": pa.float64(), "vector": pa.list_(pa.float64())}
)


def leading_eigenpairs(
    spark: SparkSession, matrix: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `n_components` positive eigenvalues, largest first, and their orthonormal eigenvectors as columns."""
    polynomial = np.trim_zeros(characteristic_polynomial(spark, matrix), "f")
    n_components = min(n_components, len(polynomial) - 1)

    def compute_eigenspace(rank: int) -> Iterator[tuple]:
        root, first_rank, multiplicity = isolate_root(polynomial, rank)
        if rank == first_rank:
            basis = null_space(
                matrix, root, min(multiplicity, n_components - rank), seed=rank
            )
            yield from (
                (i, float(root), vector) for i, vector in enumerate(basis.T, rank)
            )

    eigenpairs = _parallel_flat_map(
        spark, range(n_components), compute_eigenspace, EIGENPAIR_SCHEMA
    ).sort_by("rank")
    return (
        eigenpairs["value"].to_numpy(),
        np.reshape(eigenpairs["vector"].to_pylist(), (n_components, len(matrix))).T,
    )


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Compute the exact polynomial by the Chinese remainder theorem, with enough primes for its largest coefficient."""
    # By Maclaurin's inequality, equal eigenvalues maximize the coefficients for a given trace.
    bound = (2 + int(matrix.trace()) // max(len(matrix), 1)) ** len(matrix)
    primes = [
        prime
        for prime, _ in zip(_generate_primes(), range(bound.bit_length() // 30 + 1))
    ]
    residues = _parallel_flat_map(
        spark,
        primes,
        lambda prime: [(prime, characteristic_polynomial_mod(matrix, prime))],
        RESIDUE_SCHEMA,
    )
    modulus, total = math.prod(primes), 0
    for row in residues.to_pylist():
        partial_modulus = modulus // row["prime"]
        total += np.array(row["coefficients"], object) * (
            partial_modulus * pow(partial_modulus, -1, row["prime"])
        )
    return ((total + modulus // 2) % modulus - modulus // 2).tolist()


def characteristic_polynomial_mod(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Compute the polynomial modulo a prime below 2^31 by Hessenberg reduction and expansion of the leading minors."""
    hessenberg = (matrix % prime).astype(np.int64)
    size = len(matrix)
    for row in range(1, size - 1):
        pivot = row + hessenberg[row:, row - 1].argmax()
        if hessenberg[pivot, row - 1]:
            hessenberg[[row, pivot]] = hessenberg[[pivot, row]]
            hessenberg[:, [row, pivot]] = hessenberg[:, [pivot, row]]
            factors = (
                hessenberg[row + 1 :, row - 1]
                * pow(int(hessenberg[row, row - 1]), -1, prime)
                % prime
            )
            hessenberg[row + 1 :] = (
                hessenberg[row + 1 :] - np.outer(factors, hessenberg[row])
            ) % prime
            hessenberg[:, row] = (
                hessenberg[:, row]
                + (hessenberg[:, row + 1 :] * factors % prime).sum(axis=1)
            ) % prime
    minors = np.eye(size + 1, dtype=np.int64)
    subdiagonal_products = np.zeros(0, np.int64)
    for k in range(size):
        subdiagonal_products = np.append(
            subdiagonal_products * hessenberg[k, k - 1] % prime, 1
        )
        weights = subdiagonal_products * hessenberg[: k + 1, k] % prime
        expansion = (weights[:, None] * minors[: k + 1] % prime).sum(axis=0)
        minors[k + 1] = (np.roll(minors[k], 1) - expansion) % prime
    return minors[size]


def isolate_root(polynomial: Sequence[int], rank: int) -> tuple[Fraction, int, int]:
    """Bisect for the root at `rank` (0 is the largest) and return a tight upper bound, its first rank and multiplicity.

    The polynomial must be monic with only positive roots, so Descartes' rule of signs gives the exact number of roots
    above any point. Once the interval contains a single root, checking the sign of the polynomial is sufficient.
    """
    low = Fraction(0)
    high = Fraction(2 ** polynomial[-2].bit_length())
    roots_above_low = len(polynomial) - 1
    roots_above_high = 0
    while (high - low) * 2**ROOT_BITS > low:
        mid = (low + high) / 2
        terms = _taylor_coefficients(polynomial, mid)
        if roots_above_low - roots_above_high > 1:
            roots_above_mid = sum(
                sign != next_sign
                for sign, next_sign in pairwise(term > 0 for term in terms if term)
            )
        else:
            roots_above_mid = (
                roots_above_high
                if next(terms) * (-1) ** roots_above_high >= 0
                else roots_above_low
            )
        if roots_above_mid > rank:
            low, roots_above_low = mid, roots_above_mid
        else:
            high, roots_above_high = mid, roots_above_mid
    return high + (high - low) / 3, roots_above_high, roots_above_low - roots_above_high


def null_space(
    matrix: np.ndarray, shift: Fraction, n_vectors: int, seed: int
) -> np.ndarray:
    """Return orthonormal columns in the approximate null space of `matrix - shift * I`, by Decimal inverse iteration."""
    size = len(matrix)
    to_decimal = np.frompyfunc(Decimal, 1, 1)
    with localcontext(
        prec=(ROOT_BITS + int(matrix.trace() / shift).bit_length()) // 3 + 20
    ):
        lu = to_decimal(matrix)
        permutation = np.arange(size)
        lu[permutation, permutation] -= Decimal(shift.numerator) / shift.denominator
        for row in range(size):
            pivot = row + np.abs(lu[row:, row]).argmax()
            lu[[row, pivot]], permutation[[row, pivot]] = (
                lu[[pivot, row]],
                permutation[[pivot, row]],
            )
            lu[row + 1 :, row] /= lu[row, row]
            lu[row + 1 :, row + 1 :] -= np.outer(lu[row + 1 :, row], lu[row, row + 1 :])
        basis = to_decimal(np.random.default_rng(seed).normal(size=(size, n_vectors)))
        for _ in range(INVERSE_ITERATIONS):
            basis = basis[permutation]
            for row in range(size):
                basis[row + 1 :] -= np.outer(lu[row + 1 :, row], basis[row])
            for row in reversed(range(size)):
                basis[row] /= lu[row, row]
                basis[:row] -= np.outer(lu[:row, row], basis[row])
            for column, vector in enumerate(basis.T):
                vector /= (vector @ vector).sqrt().copy_sign(max(vector, key=abs))
                basis[:, column + 1 :] -= np.outer(
                    vector, vector @ basis[:, column + 1 :]
                )
    return basis.astype(float)


def _taylor_coefficients(polynomial: Sequence[int], point: Fraction) -> Iterator[int]:
    """Yield positive multiples of the Taylor coefficients at `point`, constant first, by repeated synthetic division."""
    numerator, denominator = point.as_integer_ratio()
    terms = [
        coefficient * denominator**power
        for power, coefficient in enumerate(reversed(polynomial))
    ]
    while terms:
        terms = list(accumulate(terms, lambda acc, term: acc * numerator + term))
        yield terms.pop()


def _generate_primes() -> Iterator[int]:
    """Generate 31-bit primes of the form 4k + 3. Miller-Rabin with these three bases is deterministic in this range."""
    return (
        n
        for n in range(2**31 - 1, 2**30, -4)
        if all(pow(base, n // 2, n) in (1, n - 1) for base in (2, 7, 61))
    )


def _parallel_flat_map(
    spark: SparkSession, items: Sequence, func: Callable, schema: pa.Schema
) -> pa.Table:
    """Apply `func` to each item in Spark tasks and collect the resulting rows into an Arrow table."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                dict(zip(schema.names, row))
                for i in batch[0].to_pylist()
                for row in func(items[i])
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    n_partitions = max(1, min(len(items), spark.sparkContext.defaultParallelism))
    return (
        spark.range(len(items), numPartitions=n_partitions)
        .mapInArrow(process_batches, from_arrow_schema(schema))
        .toArrow()
    )
