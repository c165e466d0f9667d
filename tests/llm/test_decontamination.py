import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import assert_same_rows, executed_plans
from tests.llm import brute_force
from tests.llm.samples import make_documents_df, collect_id_and_text, prose
from visitprint.llm.decontamination import (
    ContaminationThresholds,
    decontaminate,
    find_contamination,
)
from visitprint.llm.item_index import ItemIndex
from visitprint.llm.queries import contamination_report, read_table
from visitprint.llm.suffix_automaton import Item, SuffixAutomaton
from visitprint.operators.frames import create_small_dataframe

QUESTION_WORDS = prose("question", 30).split()
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION_WORDS)),
    (9, "Preface: " + " ".join(QUESTION_WORDS[:15])),
    (2, "Käse, WHAT now?"),
    (2, "what else"),
    (3, "now"),
    (None, "nameless item"),
    (4, None),
    (5, " ?! "),
]
ITEM_WORDS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14)
TEXT_WORDS = st.lists(st.sampled_from([b"a", b"b", b"c", b"x"]), max_size=40)


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_small_dataframe(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize("matcher", [SuffixAutomaton, ItemIndex])
@given(st.lists(ITEM_WORDS, max_size=5), TEXT_WORDS, st.integers(1, 7))
def test_matcher_finds_all_matching_ngrams(matcher, item_words, words, window):
    items = [
        Item(name, sequence, min(window, len(sequence)))
        for name, sequence in enumerate(item_words)
    ]
    actual = {
        (start, end, name)
        for start, end, names in matcher(items).matches(words)
        for name in names
    }
    assert actual == {
        (offset, offset + item.window, item.name)
        for item in items
        for offset, ngram in enumerate(brute_force.windows(words, item.window))
        if ngram and ngram in brute_force.windows(item.words, item.window)
    }


def test_index_matches_each_ngram_of_long_item_in_isolation():
    words = prose("long item", 500).encode().split()
    index = ItemIndex([Item("long", words, 13)])
    for start in range(len(words) - 12):
        assert list(index.matches(words[start : start + 13])) == [(0, 13, {"long"})]
        assert not list(index.matches(words[start : start + 12]))


def test_benchmark_over_automaton_limit_uses_single_scan(spark):
    items = [(item_id, prose(item_id, 200)) for item_id in range(2500)]
    assert sum(len(text) for _, text in items) > ContaminationThresholds.automaton_bytes
    rows = [
        (i, f"{prose(-1, 300)} {' '.join(items[25 * i][1].split()[i : i + i % 20])}")
        for i in range(100)
    ]
    with executed_plans(spark) as plans:
        actual = find_contamination(
            make_documents_df(spark, rows), make_benchmark_df(spark, items)
        )
        actual = actual.select(
            "row.doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        ).collect()
    assert_same_rows(actual, brute_force.reference_contamination(rows, items))
    (scan_plan,) = (plan for plan in plans if "ArrowEvalPython" in plan)
    assert "Exchange" not in scan_plan and any(row.contaminated for row in actual)


def test_report_matches_brute_force(spark, corpus, corpus_folder):
    items = read_table(spark, corpus_folder, "benchmark").collect()
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            brute_force.sha256(",".join(item_ids)),
            contaminated,
        )
        for doc_id, n_words, n_hit, item_ids, contaminated in brute_force.reference_contamination(
            collect_id_and_text(corpus), items
        )
    ]
    assert_same_rows(contamination_report(spark, corpus_folder).collect(), expected)
    assert any(row[-1] for row in expected)


@pytest.mark.parametrize("shard_bytes", [2**21, 150])
def test_window_size_short_items_and_contamination_threshold(spark, shard_bytes):
    matching_ngram = " ".join(QUESTION_WORDS[2:15])
    texts = [
        " ".join(QUESTION_WORDS[:12]),
        ";\n".join(QUESTION_WORDS).upper(),
        f"{prose(1, 247)} {matching_ngram}",
        f"{prose(1, 248)} {matching_ngram}",
        "KäSE_what[now]what else, KÄSE what",
        "a nameless item",
        None,
    ]
    rows = [*enumerate(texts), (1, texts[1]), (None, texts[4])]
    result_df = find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark),
        ContaminationThresholds(shard_bytes=shard_bytes),
    )
    expected = brute_force.reference_contamination(rows, BENCHMARK_ITEMS)
    assert_same_rows(
        result_df.select(
            "row.doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        ).collect(),
        expected,
    )
    assert [row[-1] for row in expected[:4]] == [False, True, True, False] and expected[
        1
    ][3] == ["10", "9"]


def test_item_coverage_allows_partial_match_of_short_item(spark):
    docs_df = make_documents_df(spark, [(1, "b c d"), (2, "c d")])
    benchmark_df = make_benchmark_df(spark, [(1, "a b c d")])
    assert [
        row.n_hit
        for row in find_contamination(
            docs_df, benchmark_df, ContaminationThresholds(item_coverage=0.75)
        ).collect()
    ] == [3, 0]


def test_drops_contaminated_documents_and_removes_spans_from_others(spark):
    prefix = f"😀 é {prose(1, 400)} ("
    suffix = f") {prose(2, 400)}\n"
    passage = ", ".join(QUESTION_WORDS[5:20])
    rows = [(1, passage + ".\n" + prefix + passage + suffix), (2, passage), (3, suffix)]
    cleaned_rows = (
        decontaminate(make_documents_df(spark, rows), make_benchmark_df(spark))
        .select("doc_id", "text", "n_chars")
        .collect()
    )
    assert cleaned_rows == [
        (1, ".\n" + prefix + suffix, 2 + len(prefix + suffix)),
        (3, suffix, len(suffix)),
    ]


@pytest.mark.parametrize("shard_bytes", [2**21, 150])
def test_removes_matches_created_by_span_removal(spark, shard_bytes):
    prefix, suffix = prose(1, 40), prose(2, 40)
    nested_passage = " ".join(
        [*QUESTION_WORDS[:7], "what now else", *QUESTION_WORDS[7:14]]
    )
    benchmark_df = make_benchmark_df(
        spark, [(1, " ".join(QUESTION_WORDS)), (2, "what else"), (3, "now")]
    )
    docs_df = make_documents_df(
        spark, [(1, f"{prefix} ({nested_passage}) {suffix}"), (2, suffix)]
    )
    cleaned_df = decontaminate(
        docs_df, benchmark_df, ContaminationThresholds(shard_bytes=shard_bytes)
    )
    assert sorted(collect_id_and_text(cleaned_df)) == [
        (1, f"{prefix} () {suffix}"),
        (2, suffix),
    ]


def test_removes_all_matches_at_any_nesting_depth(spark):
    rng = random.Random(0)
    items = [(1, "a b"), (2, "c a c"), (3, "b b c c")]
    texts = [" ".join(rng.choices("abc", k=size % 40)) for size in range(400)]
    rows = [*enumerate(texts), (-1, "x" + " a" * 20_000 + " b" * 20_000 + " x")]
    thresholds = ContaminationThresholds(document_percent=100)
    cleaned_texts = dict(
        collect_id_and_text(
            decontaminate(
                make_documents_df(spark, rows),
                make_benchmark_df(spark, items),
                thresholds,
            )
        )
    )
    assert not any(
        n_hit
        for _, _, n_hit, _, _ in brute_force.reference_contamination(
            cleaned_texts.items(), items
        )
    )
    assert cleaned_texts[-1] == "x  x"
    for doc_id, n_words, n_hit, _, _ in brute_force.reference_contamination(
        enumerate(texts), items
    ):
        assert (
            (doc_id in cleaned_texts) == (n_hit < n_words)
            if n_hit
            else cleaned_texts[doc_id] == texts[doc_id]
        )


def test_cleaned_text_is_independent_of_shard_count(spark):
    rng = random.Random(1)
    benchmark_df = make_benchmark_df(spark, [(1, "a b"), (2, "b c d"), (3, "x")])
    texts = [
        "a x b c x d",
        "c a x b x d",
        *(" ".join(rng.choices("abcdx", k=7)) for _ in range(300)),
    ]
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, text.replace(" ", ", ") + " end")
            for doc_id, text in enumerate(texts)
        ],
    )
    single_shard_df, multi_shard_df = (
        decontaminate(
            docs_df,
            benchmark_df,
            ContaminationThresholds(document_percent=100, shard_bytes=size),
        )
        for size in (1000, 40)
    )
    assert (
        dict(collect_id_and_text(single_shard_df))
        == dict(collect_id_and_text(multi_shard_df))
        and dict(collect_id_and_text(single_shard_df))[0] == " end"
    )
    indexed_df = decontaminate(
        docs_df,
        benchmark_df,
        ContaminationThresholds(document_percent=100, automaton_bytes=0),
    )
    assert dict(collect_id_and_text(indexed_df)) == dict(
        collect_id_and_text(single_shard_df)
    )


@pytest.mark.parametrize("items", [BENCHMARK_ITEMS, []])
def test_uncontaminated_edge_case_rows_are_unchanged(spark, odd_documents, items):
    cleaned_df = decontaminate(odd_documents, make_benchmark_df(spark, items))
    assert cleaned_df.dtypes == odd_documents.dtypes
    assert_same_rows(cleaned_df.collect(), odd_documents.collect())


def test_empty_input_returns_no_rows(spark, no_documents):
    assert decontaminate(no_documents, make_benchmark_df(spark)).collect() == []
