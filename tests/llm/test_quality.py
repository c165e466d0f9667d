import re
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.samples import make_documents_df, collect_id_and_text, prose
from visitprint.llm.quality import (
    QUALITY_SIGNALS,
    QualityRules,
    drop_low_quality,
    fit_thresholds,
    evaluate_quality,
    compute_document_metrics,
    sketch_signals,
)
from visitprint.llm.quantiles import (
    RELATIVE_ERROR,
    build_sketches,
    merge_sketches,
    estimate_quantiles,
)
from visitprint.llm.queries import quality_report, read_table
from visitprint.operators.frames import create_small_dataframe

SMALL_GROUP_RULES = QualityRules(min_documents=20)


def make_symbol_heavy_text(seed) -> str:
    return prose(seed, 120).replace(" ", "# ")


@pytest.fixture(scope="module")
def two_sources():
    """Documents where symbols are normal in `code` but outliers in `web`. Other groups need fallback thresholds."""
    return [
        *((i, prose(i, 120), "en", "web") for i in range(100)),
        *((100 + i, make_symbol_heavy_text(100 + i), "en", "code") for i in range(25)),
        (200, make_symbol_heavy_text(200), "en", "web"),
        (201, make_symbol_heavy_text(201), "en", "rare source"),
        (202, make_symbol_heavy_text(202), "rare language", None),
        (203, prose(203, 120), None, None),
    ]


def test_base_counts_match_brute_force(spark, corpus, corpus_folder):
    report = quality_report(spark, corpus_folder).collect()
    expected = [
        (doc_id, *brute_force.reference_quality_signals(text))
        for doc_id, text in collect_id_and_text(corpus)
    ]
    assert_same_rows([row[:7] for row in report], expected)
    assert not any(row.kept for row in report if row.base_failed)


def test_base_rules_at_boundary_values(spark):
    repeated_ngram = "a b c d e x a b c d e "
    texts = [
        prose(0, 9),
        prose(0, 10),
        repeated_ngram + prose(0, 39),
        repeated_ngram + prose(0, 38),
        "a a a a a",
        "a a a a a a",
    ]
    actual = (
        compute_document_metrics(make_documents_df(spark, enumerate(texts)))
        .select("n_repeat_words", "base_failed")
        .collect()
    )
    assert actual == [
        (0, True),
        (0, False),
        (10, False),
        (10, True),
        (0, True),
        (6, True),
    ]


def test_thresholds_are_per_group_with_fallback_for_small_groups(
    spark, two_sources, as_if_large
):
    rejected = (
        evaluate_quality(make_documents_df(spark, two_sources), SMALL_GROUP_RULES)
        .filter("NOT kept")
        .collect()
    )
    assert sorted(row.row.doc_id for row in rejected) == [200, 201, 202]
    assert all("symbols" in row.out_of_range for row in rejected)


def test_threshold_shrinkage_decreases_with_group_size(spark):
    bucket_counts = {f"code {size}": (0, size) for size in (1, 50, 99, 100, 101)} | {
        "web": (-2000, 100_000)
    }
    rows = [
        ("en", source, signal, *bucket)
        for source, bucket in bucket_counts.items()
        for signal in ("n_words", "symbols")
    ]
    sketches_df = create_small_dataframe(
        spark,
        rows,
        "lang string, source string, signal string, bucket bigint, n bigint",
    )
    actual = sorted(row.symbols_high for row in fit_thresholds(sketches_df).collect())
    assert actual == pytest.approx(
        [0, 0.01, 0.5, 0.99, 1, 1], rel=2 * RELATIVE_ERROR, abs=1e-6
    )


def reference_signals(text: str) -> list[float]:
    """Return the word count followed by the signal values in `QUALITY_SIGNALS` order."""
    n_words, n_letters, n_symbols, n_repeated_lines, *_ = (
        brute_force.reference_quality_signals(text)
    )
    words = re.findall(brute_force.WORD_PATTERN, text)
    categories = list(map(unicodedata.category, text))
    n_lines = sum(
        bool(re.search(brute_force.WORD_PATTERN, line)) for line in text.split("\n")
    )
    uppercase_ratio = categories.count("Lu") / n_letters
    punctuation_ratio = sum(category[0] in "PS" for category in categories) / n_letters
    n_adjacent_repeats = sum(left == right for left, right in zip(words, words[1:]))
    return [
        n_words,
        n_letters / n_words,
        n_symbols / n_words,
        uppercase_ratio,
        punctuation_ratio,
        n_repeated_lines / n_lines,
        n_adjacent_repeats / n_words,
    ]


def test_filter_decisions_match_exact_quartile_reference(spark, medium_folder):
    rows = read_table(spark, medium_folder, "documents").collect()
    rows = [
        row for row in rows if not brute_force.reference_quality_signals(row.text)[-1]
    ]
    values = np.array([reference_signals(row.text) for row in rows])
    actual = dict(
        quality_report(spark, medium_folder).select("doc_id", "kept").collect()
    )
    min_spreads, two_sided = np.array(
        [(signal.min_spread, signal.two_sided) for signal in QUALITY_SIGNALS]
    ).T

    def compute_smoothed_quartiles(group: tuple) -> np.ndarray:
        group_values = values[
            [(row.lang, row.source)[: len(group)] == group for row in rows]
        ]
        quartiles = np.quantile(
            group_values, [0.25, 0.5, 0.75], axis=0, method="inverted_cdf"
        )
        weight = min(len(group_values) / 100, 1)
        return (
            weight * quartiles + (1 - weight) * compute_smoothed_quartiles(group[:-1])
            if group
            else quartiles
        )

    quartiles_by_group = {
        group: compute_smoothed_quartiles(group)
        for group in {(row.lang, row.source) for row in rows}
    }
    expected = {}
    for row, (n_words, *signals) in zip(rows, values):
        q1, median, q3 = quartiles_by_group[row.lang, row.source]
        margin = 6 * np.maximum(
            (q3 - q1)[1:] * max(median[0] / n_words, 1) ** 0.5, min_spreads
        )
        outlier_score = (
            np.maximum(signals - q3[1:], (q1[1:] - signals) * two_sided) / margin
        ).max()
        # Skip documents near a threshold, where sketch error could flip the decision.
        if abs(outlier_score - 1) > 0.05:
            expected[row.doc_id] = outlier_score < 1
    assert {doc_id: actual[doc_id] for doc_id in expected} == expected
    assert len(expected) > 0.99 * len(rows) and not all(expected.values())


def test_historical_sketches_reject_low_quality_batch(spark, two_sources):
    low_quality_df = make_documents_df(
        spark, [(i, make_symbol_heavy_text(i)) for i in range(5)]
    )
    historical_sketches_df = sketch_signals(
        compute_document_metrics(make_documents_df(spark, two_sources))
    )
    assert (
        evaluate_quality(
            low_quality_df, SMALL_GROUP_RULES, earlier_sketches=historical_sketches_df
        )
        .filter("kept")
        .isEmpty()
    )


def test_filter_decisions_match_labels(spark, medium_folder):
    labeled_df = quality_report(spark, medium_folder).join(
        read_table(spark, medium_folder, "labels"), "doc_id"
    )
    pass_rates = dict(
        labeled_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] >= 0.995 and pass_rates[0] <= 0.05


def test_filter_preserves_schema_and_duplicate_rows(odd_documents):
    filtered_df = drop_low_quality(odd_documents)
    assert filtered_df.dtypes == odd_documents.dtypes
    prose_rows = [
        row
        for row in odd_documents.collect()
        if re.fullmatch(r"([a-z ]+\n){3,}[a-z ]+", row.text or "")
    ]
    assert_same_rows(filtered_df.collect(), prose_rows)
    assert [row.doc_id for row in prose_rows].count(201) == 3


def test_empty_input_returns_no_rows(no_documents):
    assert drop_low_quality(no_documents).collect() == []


def test_sketches_merge_exactly_and_stay_within_error_bound(spark):
    values = np.concatenate(
        [np.zeros(300), np.random.default_rng(0).lognormal(0, 3, 2701)]
    )
    df = create_small_dataframe(
        spark,
        [(i % 7, value) for i, value in enumerate([*values, None])],
        "part int, value double",
    )
    partial_sketches_df = build_sketches(df, ["part"], "value")
    assert_same_rows(
        merge_sketches(partial_sketches_df, []).collect(),
        build_sketches(df, [], "value").collect(),
    )
    probabilities = {"p5": 0.05, "p25": 0.25, "p50": 0.5, "p99": 0.99}
    count, *estimates = estimate_quantiles(
        partial_sketches_df, [], probabilities
    ).first()
    assert count == len(values)
    assert estimates == pytest.approx(
        np.quantile(values, list(probabilities.values()), method="inverted_cdf"),
        rel=RELATIVE_ERROR,
    )
