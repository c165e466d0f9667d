"""Pure-Python reference implementations of the operators. Rows are (id, text) pairs."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ITEM_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def windows(words: list[str], width: int) -> list[tuple]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def reference_quality_signals(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngram_counts = Counter(windows(words, 5))
    repeated_positions = {
        i + k
        for i, ngram in enumerate(windows(words, 5))
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def reference_contamination(
    rows: list[tuple], items: list[tuple], window: int = 13
) -> list[tuple]:
    """Return (id, word count, matched word count, sorted item ids, contamination flag) for each row."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := re.findall(ITEM_WORD_PATTERN, lower(text)):
            for ngram in windows(words, min(window, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    results = []
    for doc_id, text in rows:
        words, hit_positions, matched_ids = (
            re.findall(ITEM_WORD_PATTERN, lower(text)),
            set(),
            set(),
        )
        for size in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(windows(words, size)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        item_ids = sorted(str(item_id) for item_id in matched_ids - {None})
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                item_ids,
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return results


def reference_line_dedup(rows: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return lower(line).strip(" \t\n\x0b\x0c\r")

    ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            ids_by_line[normalize(line)] |= {doc_id} - {None}

    def should_keep(doc_id, line: str) -> bool:
        return (
            len(normalize(line)) < 20
            or len(ids_by_line[normalize(line)]) < 3
            or doc_id == max(ids_by_line[normalize(line)])
        )

    return [
        (
            i,
            text
            and "\n".join(line for line in text.split("\n") if should_keep(i, line)),
        )
        for i, text in rows
    ]


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = re.findall(WORD_PATTERN, lower(text))
    return frozenset(windows(words, min(width, len(words))) if words else ())


def is_jaccard_similar(
    left: frozenset, right: frozenset, threshold_percent: int = 75
) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= threshold_percent * (
        len(left) + len(right) - overlap
    )


def reference_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_near_duplicates(
    rows: list[tuple], width: int = 5, threshold_percent: int = 75
) -> list[tuple]:
    """Return (id, shingle count, smallest id in the component, component size) for each row."""
    shingle_sets = [shingles(text, width) for _, text in rows]
    indices = range(len(rows))
    components = reference_components(
        indices,
        (
            (a, b)
            for a, b in combinations(indices, 2)
            if is_jaccard_similar(shingle_sets[a], shingle_sets[b], threshold_percent)
        ),
    )
    min_ids = {
        i: min({rows[j][0] for j in components[i]} - {None}, default=None)
        for i in indices
    }
    return [
        (rows[i][0], len(shingle_sets[i]), min_ids[i], len(components[i]))
        for i in indices
    ]


def reference_secret_spans(text: str | None) -> list[tuple]:
    """Return (kind, start, end) for each detected secret, ordered by start offset."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", f"(?ai){assignment_pattern}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    )
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
