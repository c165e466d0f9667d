"""Vectorized SentencePiece BPE merges for batches of words, stored as flat symbol arrays.

Each round takes the segmented minimum of the pair ranks, merges the leftmost best-ranked pair of every word at once,
and compacts the arrays, dropping words with no mergeable pairs left.

A word needs one round per merge, so long words are split into overlapping windows. The result is still exact: a
sequence of pieces is a valid encoding if every adjacent pair is the encoding of its own text. Two windows can therefore
be joined at any piece they have in common. If there is none, the window is re-encoded from an earlier piece.
"""

from collections.abc import Mapping
from functools import lru_cache

import numpy as np

from visitprint.errors import InputError

WINDOW, OVERLAP = 128, 32
MAX_CACHED_WINDOWS = 1024

# Output sentinel for a character that continues the preceding piece.
INSIDE_PIECE = -1


class MergeTable:
    """Lookup table of piece pairs that concatenate to another piece. Higher scores get lower ranks; ties share one."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray):
        merges = sorted(
            (ids[piece[:split]] << 32 | ids[piece[split:]], merged_id)
            for piece, merged_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        )
        if len({merged_id for _, merged_id in merges}) < sum(
            len(piece) > 1 for piece in ids
        ):
            raise InputError(
                "The model has pieces that no merge forms, so it is not a plain BPE model"
            )
        self.no_merge = len(merges)
        self.pairs, self.merged = np.array([*merges, (2**62, 0)]).T.copy()
        self.ranks = (
            np.append(
                np.unique(-scores[self.merged[:-1]], return_inverse=True)[1],
                self.no_merge,
            )
            << 32
        )
        # Long mismatches between windows occur only in repetitive text, where the same windows recur, so cache them.
        self._merge_alone = lru_cache(MAX_CACHED_WINDOWS)(self._merge_word)

    def apply(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the piece id starting at each character, or `INSIDE_PIECE`. `bounds` must delimit non-empty words."""
        stride = WINDOW - OVERLAP
        window_counts = np.maximum(
            1, (np.diff(bounds) - OVERLAP + stride - 1) // stride
        )
        word_idx = np.repeat(np.arange(len(window_counts)), window_counts)
        window_in_word = _segment_positions(window_counts)
        starts = bounds[word_idx] + window_in_word * stride
        sizes = np.minimum(WINDOW, bounds[word_idx + 1] - starts)
        positions = np.repeat(starts, sizes) + _segment_positions(sizes)
        window_pieces = self.merge_rounds(symbols[positions], sizes)
        ends = sizes.cumsum()
        pieces = np.full_like(symbols, INSIDE_PIECE)
        in_first_window = np.repeat(window_in_word == 0, sizes)
        pieces[positions[in_first_window]] = window_pieces[in_first_window]
        for window in np.flatnonzero(window_in_word):
            prefix = slice(bounds[word_idx[window]], starts[window] + sizes[window])
            self._join_window(
                pieces[prefix],
                symbols[prefix],
                window_pieces[ends[window - 1] : ends[window]],
            )
        return pieces

    def merge_rounds(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Encode words of the given sizes like `apply`, but without windowing."""
        symbols, positions, pieces = (
            symbols.copy(),
            np.arange(len(symbols)),
            np.full_like(symbols, INSIDE_PIECE),
        )
        merges = self._find(symbols, np.roll(symbols, -1))
        merges[sizes.cumsum() - 1] = self.no_merge
        while len(sizes):
            ends = sizes.cumsum()
            best = (
                np.minimum.reduceat(
                    self.ranks[merges] | np.arange(len(merges)), ends - sizes
                )
                & 0xFFFFFFFF
            )
            can_merge = merges[best] != self.no_merge
            active = np.repeat(can_merge, sizes)
            finished = np.flatnonzero(~active)
            pieces[positions[finished]] = symbols[finished]
            merge_pos = best[can_merge]
            ends = ends[can_merge]
            sizes = sizes[can_merge]
            symbols[merge_pos], merges[merge_pos], active[merge_pos + 1] = (
                self.merged[merges[merge_pos]],
                self.no_merge,
                False,
            )
            with_left = merge_pos[merge_pos > ends - sizes]
            with_right = merge_pos[merge_pos + 2 < ends]
            merges[with_left - 1] = self._find(
                symbols[with_left - 1], symbols[with_left]
            )
            merges[with_right] = self._find(
                symbols[with_right], symbols[with_right + 2]
            )
            active = np.flatnonzero(active)
            symbols = symbols[active]
            positions = positions[active]
            merges = merges[active]
            sizes = sizes - 1
        return pieces

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = self.pairs.searchsorted(pairs)
        return np.where(self.pairs[indices] == pairs, indices, self.no_merge)

    def _join_window(
        self, pieces: np.ndarray, symbols: np.ndarray, candidate: np.ndarray
    ) -> None:
        """Extend an encoded prefix in place through the last window, which it overlaps by `OVERLAP` symbols."""
        start = len(pieces) - len(candidate)
        prefix_end = start + OVERLAP
        while start:
            matches = np.flatnonzero(
                (pieces[start:prefix_end] == candidate[: prefix_end - start])
                & (pieces[start:prefix_end] != INSIDE_PIECE)
            )
            if len(matches):
                start = start + matches[0]
                candidate = candidate[matches[0] :]
                break
            start = max(0, 2 * start - prefix_end)
            while pieces[start] == INSIDE_PIECE:
                start -= 1
            candidate = self._merge_alone(symbols[start:].tobytes())
        pieces[start:] = candidate

    def _merge_word(self, word: bytes) -> np.ndarray:
        symbols = np.frombuffer(word, np.int32)
        return self.merge_rounds(symbols, np.array([len(symbols)]))


def _segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its segment, for consecutive segments of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(sizes.cumsum() - sizes, sizes)
