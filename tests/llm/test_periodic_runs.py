"""Test periodic run detection against a brute-force search over all periods. The repetitive texts are synthetic."""

import re
from fractions import Fraction
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows
from tests.llm.samples import (
    make_documents_df,
    collect_id_and_text,
    prose,
    with_conflicting_columns,
)
from visitprint.errors import InputError
from visitprint.llm.periodic_runs import collapse_runs, find_runs
from visitprint.llm.queries import summarize_runs
from visitprint.llm.run_tiles import RunConfig, split_into_tiles

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_runs(
    text: str | None, rule: RunConfig = RunConfig()
) -> list[tuple[int, int, int]]:
    word_ids = np.unique(
        np.array(WORD_PATTERN.findall(text or ""), object), return_inverse=True
    )[1]
    min_period_by_span = {}
    for period in range(len(word_ids) // rule.min_repeats, 0, -1):
        match_bounds = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        for start, end in match_bounds.reshape(-1, 2).tolist():
            if end - start + period >= max(rule.min_words, rule.min_repeats * period):
                min_period_by_span[start, end - start + period] = period
    return sorted(
        (start, period, length)
        for (start, length), period in min_period_by_span.items()
    )


def reference_report(text: str | None) -> tuple:
    runs = reference_runs(text)
    dropped_positions = {
        i
        for start, period, length in runs
        for i in range(start + period, start + length)
    }
    collapsed_text = " ".join(
        word
        for i, word in enumerate(WORD_PATTERN.findall(text or ""))
        if i not in dropped_positions
    )
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, period, length in runs
    )
    run_stats = [
        (start, length, period, 1000 * length // period)
        for start, period, length in runs
    ]
    most_repeated_run = max(
        run_stats, key=lambda run: Fraction(run[1], run[2]), default=(None,) * 4
    )
    return (
        len(runs),
        *most_repeated_run,
        *(
            sha256(part.encode()).hexdigest()
            for part in (serialized_runs, collapsed_text)
        ),
    )


def nested_repeats(seed: int) -> str:
    """Generate nested runs over a tiny vocabulary, randomly truncated so many just miss or just meet the thresholds."""
    rng = Random(seed)

    def generate_words(depth: int) -> list[str]:
        if not depth:
            return rng.choices("abA", k=rng.randint(1, 4))
        unit = [
            word
            for _ in range(rng.randint(1, 3))
            for word in generate_words(rng.randrange(depth))
        ]
        return (unit * 7)[
            : rng.choice(
                [4 * len(unit) - 1, 4 * len(unit), rng.randint(1, 7 * len(unit))]
            )
        ]

    return " ".join(word for _ in range(3) for word in generate_words(rng.randrange(4)))


@pytest.mark.parametrize(
    "rule",
    [RunConfig(), RunConfig(tile_words=1), RunConfig(2, 3, 20)],
    ids=["usual", "one boundary a tile", "squares"],
)
def test_finds_all_runs_regardless_of_tile_size(spark, rule):
    previous, fibonacci = "a", "a b"
    while len(fibonacci) < 3000:
        previous, fibonacci = fibonacci, f"{fibonacci} {previous}"
    texts = [fibonacci, *map(nested_repeats, range(400))]
    runs_by_doc = dict(
        find_runs(make_documents_df(spark, enumerate(texts)), rule)
        .select("row.doc_id", "runs")
        .collect()
    )
    assert [runs_by_doc[doc_id] for doc_id in range(len(texts))] == [
        reference_runs(text, rule) for text in texts
    ]
    assert sum(map(len, runs_by_doc.values())) > 1000


def test_report_handles_edge_cases_and_ties_with_shuffle_join(
    spark, as_if_large, corpus
):
    extra_rows = [
        (300, "x y " * 6 + "z " * 6),
        (301, "a " * 5),
        *[(302, " a\ta\na  a\ra\x0ba \n")] * 50,
    ]
    docs_df = corpus.union(
        with_conflicting_columns(make_documents_df(spark, extra_rows))
    )
    expected = [
        (doc_id, *reference_report(text))
        for doc_id, text in collect_id_and_text(docs_df)
    ]
    assert_same_rows(summarize_runs(docs_df).collect(), expected)


def test_tiling_splits_long_repetitive_text_and_skips_prose(spark):
    text = "start " + "ha " * 50_000 + (prose("loop", 20_000) + " ") * 5
    assert find_runs(make_documents_df(spark, [(1, text)])).first().runs == [
        (1, 1, 50_000),
        (50_001, 20_000, 100_000),
    ]
    assert len(list(split_into_tiles(pa.array([text]), RunConfig()))) > 100
    assert not list(
        split_into_tiles(pa.array([prose("plain", 50_000), ""]), RunConfig())
    )


def test_collapse_runs_preserves_whitespace_and_other_columns(spark, no_documents):
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark,
            [(1, " Buy\tnow" * 9 + "\nThe end.\n"), (2, None), (3, " as  it is ")],
        )
    )
    collapsed_df = collapse_runs(docs_df)
    actual = [
        tuple(row)
        for row in sorted(collapsed_df.select("doc_id", "text", "n_chars").collect())
    ]
    assert actual == [
        (1, " Buy\tnow\nThe end.\n", 18),
        (2, None, None),
        (3, " as  it is ", 11),
    ]
    assert (
        collapsed_df.columns == docs_df.columns
        and summarize_runs(no_documents).collect() == []
    )
    with pytest.raises(InputError):
        RunConfig(min_repeats=1)
