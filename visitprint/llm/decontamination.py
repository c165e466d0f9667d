"""Detect and remove benchmark contamination in training documents.

Each document's words are streamed through a suffix automaton of the benchmark items, without a shuffle. If the
benchmark is too large for one automaton, `item_index` selects candidate passages for each document. If even its text
does not fit in memory, it is split into size-bounded shards, each of which costs one more pass over the documents.
Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitprint.errors import InputError
from visitprint.llm.columns import (
    input_row_struct,
    row_key,
    text_or_empty,
    replace_text,
)
from visitprint.llm.item_index import ItemIndex
from visitprint.llm.suffix_automaton import Item, SuffixAutomaton
from visitprint.llm.tasks import map_text_rows
from visitprint.operators.frames import union_all
from visitprint.operators.lookups import lookup_join
from visitprint.operators.ordering import add_running_totals
from visitprint.operators.workspace import materialize

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
NORMALIZATION_TABLE = bytes(
    byte if WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
SPANS_TYPE = "array<struct<first_word: int, end_word: int, start: int, end: int>>"
SCAN_RESULT_TYPE = f"struct<n_words: bigint, n_hit: bigint, item_ids: array<string>, spans: {SPANS_TYPE}, cuts: {SPANS_TYPE}>"
ITEM_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class ContaminationThresholds:
    """A match requires at least `window` words, or the `item_coverage` fraction of the item if that is fewer.

    A document is contaminated when matches cover `document_percent` of its words. Each pass loads `shard_bytes` of
    items, plus at most one more item. Shards of up to `automaton_bytes` use a single automaton, which needs about 100
    times that much memory in each Python worker. Neither size limit affects the results.
    """

    window: int = 13
    item_coverage: float = 1.0
    document_percent: int = 5
    shard_bytes: int = 2**26
    automaton_bytes: int = 2**21

    def __post_init__(self):
        if self.window < 1 or not 0 < self.item_coverage <= 1:
            raise InputError(
                "window must be positive, and item_coverage above 0 and at most 1"
            )

    def window_of(self, n_item_words: int) -> int:
        return min(self.window, ceil(self.item_coverage * n_item_words))


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
) -> DataFrame:
    """Return each input `row` with `n_words`, `n_hit`, the sorted `item_ids` as strings, `spans` and `contaminated`.

    `benchmark` has `item_id` and `text`. Spans are the maximal runs of matched words, given as zero-based, half-open
    word and code point offsets. Items without words match nothing, item ids are deduplicated, and an item with a null
    id can match but is not listed. Null text has no words, long texts are never truncated, and an empty benchmark
    matches nothing.
    """
    return _find(
        documents, _shard_benchmark(benchmark, thresholds.shard_bytes), thresholds
    ).drop("cuts")


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
) -> DataFrame:
    """Drop contaminated documents and remove all matching spans from the rest, leaving everything else unchanged.

    Removing a span joins the surrounding text, which may create a new match, e.g. when one passage is nested in
    another. Each iteration removes all current spans, until none remain. The shard count does not affect the result.
    """
    shards = _shard_benchmark(benchmark, thresholds.shard_bytes)
    clean_dfs = []
    scanned = _find(documents, shards, thresholds).filter(~F.col("contaminated"))
    # A single-shard scan sees all items and iterates internally. With multiple shards, edited texts must be rescanned.
    while len(shards) > 1:
        scanned = materialize(scanned)
        if (matched := scanned.filter("n_hit > 0")).isEmpty():
            break
        clean_dfs.append(scanned.filter("n_hit = 0"))
        scanned = _find(_apply_cuts(matched), shards, thresholds)
    return _apply_cuts(union_all([*clean_dfs, scanned]))


def _find(
    documents: DataFrame, shards: list[DataFrame], thresholds: ContaminationThresholds
) -> DataFrame:
    *earlier_shards, last_shard = shards
    rows = documents.select(input_row_struct(), row_key())
    earlier_matches = []
    if earlier_shards:
        rows = lookup_join(
            rows, _find_matches(rows, earlier_shards, thresholds), "row_key"
        )
        earlier_matches = [
            F.coalesce(name, F.array()) for name in ("spans", "item_ids")
        ]
    scanned = rows.select(
        "row", _scan_shard(last_shard, thresholds, *earlier_matches)
    ).select("row", "found.*")
    meets_threshold = 100 * F.col("n_hit") >= thresholds.document_percent * F.col(
        "n_words"
    )
    return scanned.withColumn("contaminated", (F.col("n_hit") > 0) & meets_threshold)


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().cast("binary").alias("text")
    )
    item_bytes = (
        F.octet_length("text")
        + F.zeroifnull(F.octet_length("item_id"))
        + ITEM_OVERHEAD_BYTES
    )
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= shard_bytes:
        return [items]
    with_totals = add_running_totals(
        items.withColumn("size", item_bytes), [], ["item_id", "text"], ["size"]
    )
    sharded = materialize(
        with_totals.selectExpr(
            "item_id", "text", f"(size_running - size) DIV {shard_bytes} AS shard"
        )
    )
    shard_ids = sorted(
        row.shard for row in sharded.select("shard").distinct().collect()
    )
    return [
        sharded.filter(F.col("shard") == shard_id).drop("shard")
        for shard_id in shard_ids
    ]


def _find_matches(
    rows: DataFrame, shards: list[DataFrame], thresholds: ContaminationThresholds
) -> DataFrame:
    """Aggregate matched spans and item ids across shards by `row_key`, omitting rows with no matches."""
    scans = (
        rows.select("row_key", _scan_shard(shard, thresholds))
        .filter("found.n_hit > 0")
        .distinct()
        for shard in shards
    )
    aggregations = [
        F.flatten(F.collect_list(f"found.{name}")).alias(name)
        for name in ("spans", "item_ids")
    ]
    return union_all(map(materialize, scans)).groupBy("row_key").agg(*aggregations)


def _scan_shard(
    shard: DataFrame, thresholds: ContaminationThresholds, *earlier_matches: Column
) -> Column:
    broadcast_items = shard.sparkSession.sparkContext.broadcast(
        [(item_id, bytes(text)) for item_id, text in shard.collect()]
    )

    def build_scanner() -> Callable:
        tokenized = ((item_id, _words(text)) for item_id, text in broadcast_items.value)
        items = (
            Item(item_id, words, thresholds.window_of(len(words)))
            for item_id, words in tokenized
        )
        fits_automaton = (
            sum(len(text) + ITEM_OVERHEAD_BYTES for _, text in broadcast_items.value)
            <= thresholds.automaton_bytes
        )
        return partial(
            _scan_text,
            SuffixAutomaton(list(items)) if fits_automaton else ItemIndex(items),
        )

    text = text_or_empty("row.text").cast("binary")
    return map_text_rows(
        shard.sparkSession, build_scanner, SCAN_RESULT_TYPE, text, *earlier_matches
    ).alias("found")


def _words(text: bytes) -> list[bytes]:
    return text.translate(NORMALIZATION_TABLE).split()


def _scan_text(
    automaton: SuffixAutomaton | ItemIndex,
    text: bytes,
    earlier_spans: list[dict] | None = None,
    earlier_items: Iterable[str] = (),
) -> tuple:
    words = _words(text)
    ranges = [(span["first_word"], span["end_word"]) for span in earlier_spans or []]
    item_id_sets = set()
    for start, end, matched_ids in automaton.matches(words):
        ranges.append((start, end))
        item_id_sets.add(matched_ids)
    if not ranges:
        return len(words), 0, [], [], []
    merged_ranges = _merged(ranges)
    cuts = (
        _find_iterative_cuts(automaton, words, merged_ranges)
        if earlier_spans is None
        else merged_ranges
    )
    offsets = [
        word.span() for word in WORD_PATTERN.finditer(text.decode(errors="replace"))
    ]

    def to_spans(word_ranges: list[tuple[int, int]]) -> list[tuple]:
        return [
            (start, end, offsets[start][0], offsets[end - 1][1])
            for start, end in word_ranges
        ]

    item_ids = sorted(set(earlier_items).union(*item_id_sets) - {None})
    return (
        len(words),
        sum(end - start for start, end in merged_ranges),
        item_ids,
        to_spans(merged_ranges),
        to_spans(cuts),
    )


def _merged(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _find_iterative_cuts(
    automaton: SuffixAutomaton | ItemIndex,
    words: list[bytes],
    ranges: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the word ranges to remove so that no match remains. Only words near the latest cuts are rescanned."""
    next_index, prev_index, cuts = {}, {}, []

    def iter_remaining(index: int, step: int) -> Iterator[int]:
        while 0 <= index < len(words):
            yield index
            index = (next_index if step > 0 else prev_index).get(index, index + step)

    while ranges:
        cuts += ranges
        boundaries, matched = [
            (prev_index.get(start, start - 1), next_index.get(end - 1, end))
            for start, end in ranges
        ], set()
        for left, right in boundaries:
            next_index[left], prev_index[right] = right, left
        for boundary in boundaries:
            sides = (
                islice(iter_remaining(i, step), automaton.longest_window)
                for i, step in zip(boundary, (-1, 1))
            )
            context_indices = sorted(chain(*sides))
            for start, end, _ in automaton.matches([words[i] for i in context_indices]):
                matched.update(context_indices[start:end])
        ranges = _merged(
            (i, next_index[i] if next_index.get(i) in matched else i + 1)
            for i in matched
        )
    outermost: list[tuple[int, int]] = []
    for cut in sorted(cuts):
        if not outermost or cut[0] >= outermost[-1][1]:
            outermost.append(cut)
    return outermost


def _apply_cuts(scanned: DataFrame) -> DataFrame:
    text, cuts = F.col("row.text"), F.col("cuts")
    starts = F.array_prepend(cuts["end"], 0)
    ends = F.array_append(cuts["start"], F.length(text))
    segments = F.zip_with(
        starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
    )
    return replace_text(scanned, F.col("n_hit") > 0, F.array_join(segments, ""))
