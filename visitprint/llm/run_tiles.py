"""Split texts into tiles for each octave of periods, and find fragments of periodic runs within a tile.

Position i matches at period q if words i and i + q are equal, and a run is a long interval of matches. Boundaries are
spaced so that every such interval contains one. At each boundary, two Z-functions extend the matches forward and
backward for all periods in [octave, 2 * octave) at once. A tile is a group of boundaries plus their context words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from visitprint.errors import InputError

NO_RECURRENCE = 2**31 - 1


@dataclass(frozen=True)
class RunConfig:
    """A run spans at least `min_words` words and `min_repeats` periods. `tile_words` does not affect results."""

    min_repeats: int = 4
    min_words: int = 6
    tile_words: int = 4096

    def __post_init__(self) -> None:
        if min(self.min_repeats, self.min_words) < 2:
            raise InputError("A run needs at least two words and two periods")

    def stride(self, octave: int) -> int:
        """Return the minimum number of matches in a run whose period is in [octave, 2 * octave)."""
        periods = range(octave, min(2 * octave, octave + self.min_words))
        return min(
            max(self.min_words, self.min_repeats * period) - period
            for period in periods
        )


def has_tiles(texts: pa.Array, rule: RunConfig) -> pa.Array:
    """Return whether each non-null text could contain a run."""
    codes, offsets = _encode_words(texts)
    return pa.array(
        np.isin(
            np.arange(len(texts)),
            [
                text_index
                for text_index, *_ in _find_candidate_ranges(codes, offsets, rule)
            ],
        )
    )


def split_into_tiles(
    texts: pa.Array, rule: RunConfig
) -> Iterator[tuple[int, int, int, int, bytes]]:
    """Yield (text index, octave, word offset, boundary count, word codes) for each tile. Texts must be non-null."""
    codes, offsets = _encode_words(texts)
    for text_index, octave, stride, range_start, range_end in _find_candidate_ranges(
        codes, offsets, rule
    ):
        step = stride * max(1, rule.tile_words // stride)
        for start in range(range_start, range_end - stride + 1, step):
            end = min(
                min(start + step + stride, range_end) + 2 * octave,
                offsets[text_index + 1],
            )
            yield text_index, octave, start - offsets[text_index], min(
                step, range_end - start
            ) // stride, codes[start:end].tobytes()


def find_tile_matches(
    codes: bytes, octave: int, n_boundaries: int, rule: RunConfig
) -> list[list[int]]:
    """Return [period, start, end] intervals that together cover the matches of every run at the tile's boundaries."""
    words = np.frombuffer(codes, np.int32).tolist()
    stride = rule.stride(octave)
    fragments, last_by_period = [], {}
    for boundary in range(stride - 1, n_boundaries * stride, stride):
        for period, start, end in _find_boundary_matches(
            words, boundary, octave, stride
        ):
            if period in last_by_period and start <= last_by_period[period][2]:
                last_by_period[period][2] = max(end, last_by_period[period][2])
            else:
                last_by_period[period] = [period, start, end]
                fragments.append(last_by_period[period])
    return fragments


def z_function(items: list[int], count: int) -> list[int]:
    """Return the longest common prefix length of `items` and each of its first `count` suffixes, with 0 at index 0."""
    size = len(items)
    lengths = [0] * min(count, len(items))
    left = 0
    right = 0
    for i in range(1, len(lengths)):
        length = min(right - i, lengths[i - left]) if i < right else 0
        while i + length < size and items[length] == items[i + length]:
            length += 1
        lengths[i] = length
        if i + length > right:
            left, right = i, i + length
    return lengths


def _find_boundary_matches(
    words: list[int], boundary: int, octave: int, stride: int
) -> Iterator[tuple[int, int, int]]:
    """Yield intervals of `stride` or more matches through a boundary, scanning at least to the adjacent boundaries."""
    forward_lengths = z_function(
        words[boundary : boundary + stride + 2 * octave], 2 * octave
    )
    periods, multiples = [], set()
    for period, match_length in enumerate(forward_lengths):
        # Skip non-primitive periods, whose words are repetitions of a shorter period.
        if match_length and period not in multiples:
            multiples.update(
                range(2 * period, min(period + match_length + 1, 2 * octave), period)
            )
            if period >= octave:
                periods.append(period)
    if not periods:
        return
    max_period = periods[-1]
    reversed_words = words[boundary - stride + 1 : boundary + max_period][::-1]
    backward_lengths = z_function(
        [*reversed_words[max_period:], -1, *reversed_words],
        stride + max_period - periods[0] + 1,
    )
    for period in periods:
        start = boundary - backward_lengths[stride + max_period - period]
        end = boundary + forward_lengths[period]
        if end - start >= stride:
            yield period, start, end


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the words and return the flattened codes and each text's offset into them."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    return words.values.dictionary_encode().indices.to_numpy(), words.offsets.to_numpy()


def _find_candidate_ranges(
    codes: np.ndarray, offsets: np.ndarray, rule: RunConfig
) -> Iterator[tuple[int, ...]]:
    """Yield (text index, octave, stride, start, end) for each word range that needs tiling.

    A word can match only if it recurs within the octave's longest period. A run requires enough consecutive words
    with this property, which prunes almost all ordinary prose.
    """
    gaps = _recurrence_gaps(codes, offsets)
    for octave in (
        2**power
        for power in range(
            (int(np.diff(offsets).max()) // rule.min_repeats).bit_length()
        )
    ):
        stride = rule.stride(octave)
        spans = np.flatnonzero(np.diff(gaps < 2 * octave, prepend=False)).reshape(-1, 2)
        spans = spans[spans[:, 1] - spans[:, 0] >= stride]
        text_indices = offsets.searchsorted(spans[:, 0], "right") - 1
        yield from (
            (text_index, octave, stride, *span)
            for text_index, span in zip(text_indices.tolist(), spans.tolist())
        )


def _recurrence_gaps(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the distance from each word to its next occurrence in the same text, or `NO_RECURRENCE`."""
    positions = np.arange(len(codes))
    sorted_keys = np.sort(codes.astype(np.int64) << 32 | positions)
    gaps = np.empty_like(positions)
    gaps[sorted_keys & 0xFFFFFFFF] = np.diff(sorted_keys, append=2**62)
    return np.where(
        positions + gaps < np.repeat(offsets[1:], np.diff(offsets)), gaps, NO_RECURRENCE
    ).astype(np.int32)
