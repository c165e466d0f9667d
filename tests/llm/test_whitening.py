"""Test whitening against NumPy, using exact arithmetic where floating-point precision is insufficient."""

import math
from fractions import Fraction

import numpy as np
import pytest

from tests.llm.samples import with_conflicting_columns
from tests.samples import INF, NAN
from visitprint.llm.queries import summarize_whitening, read_table, whitening_report
from visitprint.llm.spectrum import characteristic_polynomial, isolate_root
from visitprint.llm.whitening import fit_whitening, identity_error, whiten
from visitprint.operators.frames import create_small_dataframe


def make_embeddings_df(spark, vectors):
    return with_conflicting_columns(
        create_small_dataframe(
            spark, enumerate(vectors), "vec_id bigint, embedding array<double>"
        )
    ).coalesce(2)


def quantize_with_offset(vectors) -> np.ndarray:
    return np.array(
        [
            [math.floor(64 * value) + 1_000_000 for value in vector]
            for vector in vectors
        ],
        object,
    )


def exact_squared_deviations(points: np.ndarray) -> list[int]:
    return ((len(points) * points - points.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_report_matches_numpy_eigendecomposition(spark, small_folder):
    vectors = [
        row.embedding
        for row in read_table(spark, small_folder, "embeddings")
        .orderBy("vec_id")
        .collect()
    ]
    points = quantize_with_offset(vectors)
    centered = (len(points) * points - points.sum(axis=0)).astype(float) / len(points)
    eigenvalues, eigenvectors = (
        array[..., ::-1]
        for array in np.linalg.eigh(centered.T @ centered / len(points))
    )
    expected = centered @ eigenvectors[:, :32] / np.sqrt(eigenvalues[:32])
    result_df = whitening_report(spark, small_folder)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    report = result_df.toPandas().pivot(index="vec_id", columns="component")
    whitened = report.whitened.to_numpy()
    assert list(report.whitened.columns) == list(range(1, 33)) and (
        report.n == len(points)
    ).all(axis=None)
    assert np.allclose(
        whitened * np.sign((whitened * expected).sum(axis=0)),
        expected,
        rtol=0,
        atol=1e-10,
    )
    assert report.deviation[32].tolist() == exact_squared_deviations(points)
    assert np.allclose(
        report.explained, eigenvalues[:32] / eigenvalues.sum(), rtol=1e-12, atol=0
    )
    assert 0 < report.identity_error.max(axis=None) < 1e-13


def test_characteristic_polynomial_is_exact_beyond_double_precision(spark):
    factor = np.random.default_rng(1).integers(-(10**15), 10**15, (5, 7)).astype(
        object
    ) * np.array([1, 0, *[1] * 5])
    matrix = factor.T @ factor
    expected, product = [1], np.zeros((7, 7), object)
    for step in range(1, 8):
        product = matrix @ (product + np.eye(7, dtype=object) * expected[0])
        expected.insert(0, -product.trace() // step)
    assert (
        characteristic_polynomial(spark, matrix) == expected
        and expected[:2] == [0, 0] != expected[1:3]
    )


def test_isolates_close_roots_and_reports_multiplicity():
    roots = [10**30 + 1, 10**30, 8, 8, 8, 1]
    polynomial = np.array([1], object)
    for root in roots:
        polynomial = np.append(0, polynomial) - root * np.append(polynomial, 0)
    for rank, root in enumerate(roots):
        estimate, first_rank, multiplicity = isolate_root(polynomial.tolist(), rank)
        assert 0 < estimate / root - 1 < Fraction(1, 10**50)
        assert (first_rank, multiplicity) == (roots.index(root), roots.count(root))


def test_tied_eigenvalues_get_orthonormal_axes_and_zero_variance_axes_are_dropped(
    spark,
):
    embeddings_df = make_embeddings_df(
        spark,
        [[*(sign * row), 5.0] for row in np.diag([2.0, 1, 1, 1]) for sign in (1, -1)],
    )
    model = fit_whitening(embeddings_df)
    assert model.explained == pytest.approx([4 / 7, 1 / 7, 1 / 7, 1 / 7], rel=1e-14)
    assert (
        np.allclose(model.axes.T @ model.axes, np.eye(4), atol=1e-15)
        and identity_error(embeddings_df, model) < 1e-14
    )


def test_preserves_precision_with_large_mean_and_mixed_scales(spark):
    noise = np.random.default_rng(2).normal(size=(60, 4))
    vectors = ((noise + noise[:, :1]) * [1, 1e14, 1e6, 1] + [0, 0, 0, 1e13]).tolist()
    embeddings_df = make_embeddings_df(spark, vectors)
    model = fit_whitening(embeddings_df)
    actual = sorted(
        whiten(embeddings_df, model)
        .select("row.vec_id", "deviation", "whitened")
        .collect()
    )
    expected = [
        value if value < 10**38 else None
        for value in exact_squared_deviations(quantize_with_offset(vectors))
    ]
    assert [row.deviation for row in actual] == expected
    assert np.allclose(
        np.cov([row.whitened for row in actual], rowvar=False, ddof=0),
        np.eye(4),
        rtol=0,
        atol=1e-12,
    )


def test_drops_invalid_vectors_pads_short_vectors_and_keeps_duplicates(spark):
    valid_vectors = [[1.0, 2.0], [1.0, 2.0], [-0.01], [], [3.0, -1.0]]
    rows = summarize_whitening(
        make_embeddings_df(
            spark, [*valid_vectors, None, [1.0, None], [NAN, 0.0], [0.0, -INF]]
        )
    ).collect()
    deviations = exact_squared_deviations(
        quantize_with_offset([[*vector, 0, 0][:2] for vector in valid_vectors])
    )
    expected = [
        (vec_id, component, 5, deviations[vec_id])
        for vec_id in range(5)
        for component in (1, 2)
    ]
    assert sorted(row[:4] for row in rows) == expected


@pytest.mark.parametrize(
    "vectors",
    [[], [[1e300, 2.0]] * 3, [[]]],
    ids=["empty table", "all equal", "no entries"],
)
def test_zero_variance_input_returns_no_components(spark, vectors):
    assert summarize_whitening(make_embeddings_df(spark, vectors)).collect() == []
