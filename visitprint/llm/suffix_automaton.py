"""A generalised suffix automaton (Blumer et al., 1987) for matching word n-grams against a set of indexed items."""

from collections.abc import Hashable, Iterator, Sequence
from math import inf
from typing import NamedTuple


class Item(NamedTuple):
    """A named word sequence to index. Any `window` consecutive words from it count as a match."""

    name: Hashable
    words: Sequence[bytes]
    window: int


class SuffixAutomaton:
    """An n-gram matcher with size and build time linear in the indexed words, and scan time linear in the input.

    Each state represents substrings with the same end positions. `longest` holds their maximum length, and
    `link` is the suffix link to the state of the next shorter suffixes.
    """

    def __init__(self, items: Sequence[Item]):
        self.moves: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.longest = [0]
        for item in items:
            state = 0
            for word in item.words:
                state = self._extend(state, word)
        self.windows = self._mark_windows(items)
        self.shortest_window = [
            min((size for size, _ in windows), default=inf) for windows in self.windows
        ]
        self.longest_window = max([1, *(item.window for item in items)])

    def matches(self, words: Sequence[bytes]) -> Iterator[tuple[int, int, frozenset]]:
        """Yield (start, end, item names) for every matching window, ordered by end position."""
        transitions = self.moves
        suffix_links = self.link
        max_lengths = self.longest
        min_window_sizes = self.shortest_window
        vocabulary = transitions[0]
        state = match_length = 0
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state = match_length = 0
                continue
            while word not in transitions[state]:
                state = suffix_links[state]
                match_length = max_lengths[state]
            state = transitions[state][word]
            match_length += 1
            if match_length >= min_window_sizes[state]:
                for size, names in self.windows[state]:
                    if size <= match_length:
                        yield end - size, end, names

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.moves[last]:
            return self._state_after(last, word)
        state = self._add_state({}, 0, self.longest[last] + 1)
        while last >= 0 and word not in self.moves[last]:
            self.moves[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._state_after(last, word)
        return state

    def _state_after(self, source: int, word: bytes) -> int:
        """Return the state whose longest string is that of `source` plus `word`, cloning the target state if needed."""
        target = self.moves[source][word]
        if self.longest[target] == self.longest[source] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.link[target], self.longest[source] + 1
        )
        self.link[target] = clone
        while source >= 0 and self.moves[source].get(word) == target:
            self.moves[source][word] = clone
            source = self.link[source]
        return clone

    def _add_state(
        self, transitions: dict[bytes, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1

    def _mark_windows(
        self, items: Sequence[Item]
    ) -> list[tuple[tuple[int, frozenset], ...]]:
        """For each state, return the size and item names of every window that is a suffix of its longest string."""
        direct_matches: dict[int, dict[int, set]] = {}
        for item in items:
            state = 0
            for end, word in enumerate(item.words, 1):
                state = self.moves[state][word]
                while self.longest[self.link[state]] >= item.window:
                    state = self.link[state]
                if end >= item.window:
                    direct_matches.setdefault(state, {}).setdefault(
                        item.window, set()
                    ).add(item.name)
        windows = [()] * len(self.moves)
        for state in sorted(range(1, len(self.moves)), key=self.longest.__getitem__):
            state_windows = tuple(
                (size, frozenset(names))
                for size, names in direct_matches.get(state, {}).items()
            )
            windows[state] = windows[self.link[state]] + state_windows
        return windows
