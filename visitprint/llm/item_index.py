"""An inverted index for matching against benchmarks that are too large for one suffix automaton.

An automaton needs about 100 times the memory of its items, but each text matches only a few of them. Items are
therefore stored as plain text, split into overlapping passages and indexed by *anchors*: word n-gram hashes, spaced so
that every window contains one. A text is streamed through automata built only from passages that share an anchor with
it. Anchors only select candidate passages, so hash collisions cost time but do not affect the results.
"""

from array import array
from collections.abc import Hashable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, islice, repeat

import numpy as np

from visitprint.llm.suffix_automaton import Item, SuffixAutomaton

WINDOWS_PER_PASSAGE = 96
PASSAGES_PER_AUTOMATON = 32
MAX_CACHED_AUTOMATA = 64


class ItemIndex:
    """Finds the same matches as a `SuffixAutomaton` of all items, using about three times the items' size in memory.

    Words must not contain whitespace. Anchors use Python's built-in hash, so an index is valid only in the process
    that built it.
    """

    def __init__(self, items: Iterable[Item]):
        self.passages: list[tuple[Hashable, bytes, int]] = []
        anchors, passage_ids = array("q"), array("i")
        for name, words, window in chain.from_iterable(map(_split_passages, items)):
            length = _anchor_length(window)
            anchors.extend(
                islice(_hash_ngrams(words, length), 0, None, window - length + 1)
            )
            passage_ids.extend(
                repeat(len(self.passages), len(anchors) - len(passage_ids))
            )
            self.passages.append((name, b" ".join(words), window))
        order = np.argsort(anchors)
        self.anchors = np.asarray(anchors)[order]
        self.owners = np.asarray(passage_ids)[order]
        windows = {window for _, _, window in self.passages}
        self.anchor_lengths = set(map(_anchor_length, windows))
        self.longest_window = max(windows, default=1)
        self._automaton = lru_cache(MAX_CACHED_AUTOMATA)(self._build)

    def matches(self, words: Sequence[bytes]) -> Iterator[tuple[int, int, frozenset]]:
        """Yield (start word, end word, item names) for every matching window, unordered and possibly duplicated."""
        candidate_ids = self._touched(words)
        for start in range(0, len(candidate_ids), PASSAGES_PER_AUTOMATON):
            yield from self._automaton(
                tuple(candidate_ids[start : start + PASSAGES_PER_AUTOMATON])
            ).matches(words)

    def _touched(self, words: Sequence[bytes]) -> list[int]:
        """Return the sorted ids of the passages that have an anchor in `words`."""
        query_hashes = np.fromiter(
            chain.from_iterable(
                _hash_ngrams(words, length) for length in self.anchor_lengths
            ),
            np.int64,
        )
        positions = self.anchors.searchsorted(query_hashes)
        starts = np.unique(
            positions[self.anchors.take(positions, mode="clip") == query_hashes]
        )
        ends = self.anchors.searchsorted(self.anchors[starts], side="right")
        return sorted(
            {
                passage_id
                for start, end in zip(starts, ends)
                for passage_id in self.owners[start:end].tolist()
            }
        )

    def _build(self, passage_ids: tuple[int, ...]) -> SuffixAutomaton:
        passages = map(self.passages.__getitem__, passage_ids)
        return SuffixAutomaton(
            [Item(name, text.split(), window) for name, text, window in passages]
        )


def _split_passages(item: Item) -> Iterator[Item]:
    """Split an item into overlapping passages of bounded length that together cover all of its windows."""
    n_windows = len(item.words) - item.window + 1 if item.words else 0
    for start in range(0, n_windows, WINDOWS_PER_PASSAGE):
        yield Item(
            item.name,
            item.words[start : start + WINDOWS_PER_PASSAGE + item.window - 1],
            item.window,
        )


def _anchor_length(window: int) -> int:
    """Round `window` down to a power of two, to limit the number of n-gram lengths hashed for each text."""
    return 2 ** (window.bit_length() - 1)


def _hash_ngrams(words: Sequence[bytes], length: int) -> Iterator[int]:
    return map(hash, zip(*(words[offset:] for offset in range(length))))
