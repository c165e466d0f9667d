"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton lists the vocabulary pieces that end at each character. The Viterbi recursion keeps, per
position, only the best score and the number of tokens on that path, so there is no lattice and no backtracking. Ties
are broken as in SentencePiece and the tokenizers library: among equal scores, the longest last piece wins. Scores are
summed in double precision, as in the tokenizers library. No shuffle is required.
"""

from math import inf, log
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from visitprint.llm.columns import text_or_empty
from visitprint.llm.tasks import WordCache, map_text_batches

# SentencePiece's whitespace marker, and its penalty for an unknown character relative to the lowest piece score.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0
# Multiples of this step sum without rounding error, so a word's score does not depend on its position.
SCORE_STEP = 2**-10


def count_tokens(documents: DataFrame, model_file: str | Path) -> DataFrame:
    """Add or replace the `n_tokens` column. Null or empty text has 0 tokens, and no special tokens are added.

    `model_file` is a SentencePiece model that provides the normalizer and scores (see `get_piece_scores`). The count is
    that of the best-scoring segmentation. For a BPE model, this only approximates the count from its own encoder.
    """
    model = Path(model_file).read_bytes()
    text = text_or_empty().cast("binary")
    token_count = map_text_batches(
        documents.sparkSession, lambda: UnigramCounter(model).count, "bigint", text
    )
    return documents.withColumn("n_tokens", token_count)


def get_piece_scores(processor: SentencePieceProcessor) -> dict[str, float]:
    """Return the log-probability of each piece that can match text. BPE models store ranks, converted by Zipf's law."""
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    ids = [
        i
        for i in range(processor.get_piece_size())
        if not any(is_special(i) for is_special in special_checks)
    ]
    scores = {processor.id_to_piece(i): processor.get_score(i) for i in ids}
    if not all(score.is_integer() for score in scores.values()):
        return scores
    ranked = list(enumerate(sorted(scores, key=scores.get, reverse=True), 1))
    harmonic_sum = sum(1 / rank for rank, _ in ranked)
    return {
        piece: round(-log(rank * harmonic_sum) / SCORE_STEP) * SCORE_STEP
        for rank, piece in ranked
    }


class UnigramCounter:
    """Normalizes texts, splits them at boundaries no piece can span, and caches the token count of each segment."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        scores = get_piece_scores(self.processor)
        byte_fallback = any(
            map(self.processor.is_byte, range(self.processor.get_piece_size()))
        )
        self.cuts_words = SPACE_MARKER in scores and not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in scores
        )
        self.cuts_lines = byte_fallback and not any("\n" in piece for piece in scores)
        self.viterbi = ViterbiSegmenter(scores, byte_fallback)
        self.memo = WordCache(self._count_segments)

    def count(self, texts: pa.Array) -> pa.Array:
        normalized = [
            self.processor.normalize(text.decode(errors="replace")).encode()
            for text in texts.to_pylist()
        ]
        content = np.frombuffer(b"".join(normalized), np.uint8)
        text_offsets = np.cumsum([0, *map(len, normalized)])
        is_boundary = self._safe_cuts(content)
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        segments = pa.Array.from_buffers(
            pa.binary(),
            len(offsets) - 1,
            [None, *map(pa.py_buffer, (offsets, content))],
        )
        cumulative_counts = np.append(0, self.memo(segments).to_numpy().cumsum())
        return pa.array(np.diff(cumulative_counts[offsets.searchsorted(text_offsets)]))

    def _safe_cuts(self, content: np.ndarray) -> np.ndarray:
        """Mark split points that preserve the count: before space runs and around newlines, if the vocabulary allows."""
        is_boundary = np.zeros(len(content) + 1, bool)
        if self.cuts_words:
            first, second, third = SPACE_MARKER.encode()
            spaces = np.flatnonzero(
                (content[:-2] == first)
                & (content[1:-1] == second)
                & (content[2:] == third)
            )
            is_boundary[spaces[np.diff(spaces, prepend=-4) > 3]] = True
        if self.cuts_lines:
            newlines = np.flatnonzero(content == ord("\n"))
            is_boundary[newlines] = is_boundary[newlines + 1] = True
        return is_boundary

    def _count_segments(self, segments: pa.Array) -> pa.Array:
        texts = segments.view(pa.string()).to_numpy(zero_copy_only=False)
        return pa.array(
            np.fromiter(map(self.viterbi.count, texts), np.int32, len(texts))
        )


class ViterbiSegmenter:
    """Viterbi token counter. Unknown characters count as one token per byte with `byte_fallback`, else one per run."""

    def __init__(self, scores: dict[str, float], byte_fallback: bool):
        self.byte_fallback = byte_fallback
        self.unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self.pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()

    def count(self, text: str) -> int:
        path_scores, counts = [0.0], [0]
        prev_unknown = False
        # Matches are ordered by end position, longest first, so only a strictly higher score may replace an earlier one.
        matches = self.pieces.iter(text)
        match = next(matches, None)
        for position, character in enumerate(text):
            best_score, count, length = -inf, 0, 0
            while match is not None and match[0] == position:
                length, score = match[1]
                if path_scores[-length] + score > best_score:
                    best_score = path_scores[-length] + score
                    count = counts[-length] + 1
                match = next(matches, None)
            is_unknown = (
                length != 1 and path_scores[-1] + self.unknown_score > best_score
            )
            if is_unknown:
                best_score = path_scores[-1] + self.unknown_score
                count = counts[-1] + (
                    len(character.encode()) if self.byte_fallback else not prev_unknown
                )
            prev_unknown = is_unknown
            path_scores.append(best_score)
            counts.append(count)
        return counts[-1]
