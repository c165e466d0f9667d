"""Encode and decode with a SentencePiece BPE model, producing the same ids and texts as the SentencePiece library.

The library is used only to load the model file and normalize text. Texts are then split into words, each distinct word
is encoded once by `visitprint.llm.merge_rounds`, and ids are decoded with a lookup table. No shuffle is required.

Each input row produces one output row, including duplicates; empty input gives empty output. A null text is treated as
empty. Texts are never truncated, and time and memory are linear in their length. An existing column with the same name
as an output column is overwritten.
"""

import re
import sys
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from visitprint.errors import InputError
from visitprint.llm.columns import text_or_empty
from visitprint.llm.merge_rounds import INSIDE_PIECE, MergeTable
from visitprint.llm.tasks import (
    WordCache,
    bounded_slices,
    map_text_batches,
    cache_per_worker,
)

# SentencePiece's whitespace marker.
SPACE_MARKER = "▁"
ID_LIST_TYPE = pa.list_(pa.int32())
ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")

# Words are merged in slices that fit in the CPU cache.
MERGE_SLICE_BYTES = 2**18
TEXT_SLICE_BYTES = 2**22
DECODE_SLICE_IDS = 2**21


def encode_pieces(
    documents: DataFrame, model_file: str | Path, begin: bool = False, end: bool = False
) -> DataFrame:
    """Add `token_ids`, optionally with BOS (`begin`) and EOS (`end`) ids. On ties, the leftmost pair merges first."""
    encode = partial(PieceCodec.encode, begin=begin, end=end)
    return documents.withColumn(
        "token_ids", _map_texts_with_codec(documents, model_file, encode, "array<int>")
    )


def decode_pieces(df: DataFrame, model_file: str | Path) -> DataFrame:
    """Decode `token_ids` into a `decoded` text column.

    Null lists and control ids decode to an empty string, null and out-of-range ids to the unknown token's text, and
    each invalid UTF-8 byte to U+FFFD.
    """
    get_codec = cache_per_worker(df.sparkSession, _make_codec_factory(model_file))

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        chunks = bounded_slices(
            pc.list_value_length(id_lists).to_numpy(), DECODE_SLICE_IDS
        )
        return pa.concat_arrays(
            [get_codec().decode(id_lists[chunk]) for chunk in chunks]
        )

    return df.withColumn(
        "decoded",
        decode(F.coalesce(F.col("token_ids").try_cast("array<int>"), F.array())),
    )


def round_trip_pieces(
    documents: DataFrame, model_file: str | Path, begin: bool = False, end: bool = False
) -> DataFrame:
    """Run the equivalent of `encode_pieces` followed by `decode_pieces` in a single Python UDF."""

    def encode_and_decode(codec: PieceCodec, texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts, begin, end)
        return pa.StructArray.from_arrays(
            [ids, codec.decode(ids)], ["token_ids", "decoded"]
        )

    result = _map_texts_with_codec(
        documents, model_file, encode_and_decode, "token_ids array<int>, decoded string"
    )
    fields = {name: F.col("token_ids")[name] for name in ("token_ids", "decoded")}
    return documents.withColumn("token_ids", result).withColumns(fields)


class PieceCodec:
    """Encodes arrays of UTF-8 texts and decodes arrays of token id lists."""

    def __init__(self, model: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        all_ids = list(range(processor.get_piece_size()))
        pieces = processor.id_to_piece(all_ids)
        scores = np.array(processor.get_score(all_ids))
        if any(processor.is_unused(all_ids)) or (scores % 1).any():
            raise InputError(
                "The model's scores are not the ranks of a plain BPE model"
            )
        self.unknown = processor.unk_id()
        self.silent = np.array(processor.is_control(all_ids))
        self.byte_ids = np.flatnonzero(processor.is_byte(all_ids))
        special_ids = {self.unknown, *np.flatnonzero(self.silent), *self.byte_ids}
        vocab = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece_id not in special_ids
        }

        self.merges = MergeTable(vocab, scores)
        chars = [piece for piece in vocab if len(piece) == 1]
        self.letter_ids = np.full(sys.maxunicode + 1, self.unknown, np.int32)
        self.letter_ids[list(map(ord, chars))] = [vocab[char] for char in chars]
        self.spaces_start_words = SPACE_MARKER in vocab and all(
            SPACE_MARKER not in piece.lstrip(SPACE_MARKER) for piece in vocab
        )
        self.words = WordCache(self._encode_words)

        # Each piece has a second surface form for the start of a text, without the normalizer's dummy prefix space.
        strips_spaces = processor.normalize(" a") == processor.normalize("a")
        dummy_prefix = (
            SPACE_MARKER if strips_spaces or processor.normalize("a") != "a" else ""
        )
        if strips_spaces and SPACE_MARKER in vocab:
            self.silent[vocab[SPACE_MARKER]] = True
        special_surfaces = {
            piece_id: processor.decode([int(piece_id)]).encode()
            for piece_id in special_ids
        }
        special_surfaces |= {
            piece_id: bytes([value]) for value, piece_id in enumerate(self.byte_ids)
        }
        variants = (
            (piece_id, piece.removeprefix(prefix))
            for prefix in ("", dummy_prefix)
            for piece_id, piece in enumerate(pieces)
        )
        self.surfaces = pa.array(
            [
                special_surfaces.get(
                    piece_id, piece.replace(SPACE_MARKER, " ").encode()
                )
                for piece_id, piece in variants
            ]
        )

    def encode(
        self, texts: pa.Array, begin: bool = False, end: bool = False
    ) -> pa.ListArray:
        normalized = [
            self.processor.normalize(text.decode(errors="replace")).encode()
            for text in texts.to_pylist()
        ]
        content = np.frombuffer(b"".join(normalized), np.uint8)
        text_bounds = np.cumsum([0, *map(len, normalized)])
        is_word_start = np.zeros(len(content) + 1, bool)
        is_word_start[text_bounds] = True
        if self.spaces_start_words:
            is_word_start[_find_space_run_starts(content)] = True
        word_bounds = np.flatnonzero(is_word_start).astype(np.int32)
        buffers = [None, pa.py_buffer(word_bounds), pa.py_buffer(content)]
        encoded_words = self.words(
            pa.Array.from_buffers(pa.binary(), len(word_bounds) - 1, buffers)
        )
        ids = encoded_words.values.to_numpy()
        offsets = encoded_words.offsets.to_numpy()[
            word_bounds.searchsorted(text_bounds)
        ]
        if begin:
            ids = np.insert(ids, offsets[:-1], self.processor.bos_id())
            offsets = offsets + np.arange(len(offsets))
        if end:
            ids = np.insert(ids, offsets[1:], self.processor.eos_id())
            offsets = offsets + np.arange(len(offsets))
        return pa.ListArray.from_arrays(offsets, ids, ID_LIST_TYPE)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        vocab_size = len(self.silent)
        offsets = np.append(0, pc.list_value_length(id_lists).to_numpy().cumsum())
        ids = id_lists.flatten().fill_null(self.unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self.unknown)
        visible_positions = np.append(np.flatnonzero(~self.silent[ids]), len(ids))
        for start, stop, first_visible in zip(
            offsets,
            offsets[1:],
            visible_positions[visible_positions.searchsorted(offsets)],
        ):
            ids[start : min(first_visible + 1, stop)] += vocab_size
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.surfaces.take(ids)), b""
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [
                    ESCAPED_BYTE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
                    for text in escaped
                ]
            )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        chunks = bounded_slices(pc.binary_length(words).to_numpy(), MERGE_SLICE_BYTES)
        return pa.chunked_array(
            [self._merge(words[chunk]) for chunk in chunks], ID_LIST_TYPE
        ).combine_chunks()

    def _merge(self, words: pa.Array) -> pa.ListArray:
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), b"")[
            0
        ].as_py()
        byte_bounds = np.append(0, pc.binary_length(words).to_numpy().cumsum())
        content = np.frombuffer(joined, np.uint8)
        char_offsets = np.flatnonzero(content & 0xC0 != 0x80)
        symbols = self.letter_ids[
            np.frombuffer(joined.decode().encode("utf-32-le"), "<u4")
        ]
        ids = np.full(len(content), INSIDE_PIECE, np.int32)
        ids[char_offsets] = self.merges.apply(
            symbols, char_offsets.searchsorted(byte_bounds)
        )
        # Unknown characters use byte fallback. Without byte pieces, consecutive unknowns collapse to one unknown id.
        is_unknown = np.repeat(
            symbols == self.unknown, np.diff(char_offsets, append=len(content))
        )
        if len(self.byte_ids):
            ids[is_unknown] = self.byte_ids[content[is_unknown]]
        else:
            ids[1:][is_unknown[1:] & is_unknown[:-1]] = INSIDE_PIECE
        starts = np.flatnonzero(ids != INSIDE_PIECE)
        return pa.ListArray.from_arrays(
            starts.searchsorted(byte_bounds), ids[starts], ID_LIST_TYPE
        )


def _find_space_run_starts(content: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each run of `SPACE_MARKER`. The input must be valid UTF-8."""
    marker = SPACE_MARKER.encode()
    offsets = np.flatnonzero(content == marker[0])
    offsets = offsets[
        (content[offsets + 1] == marker[1]) & (content[offsets + 2] == marker[2])
    ]
    return offsets[np.diff(offsets, prepend=-2 * len(marker)) > len(marker)]


def _make_codec_factory(model_file: str | Path) -> Callable[[], PieceCodec]:
    """Return a codec factory that ships the model with the job. Call it once to validate before any task starts."""
    build_codec = partial(PieceCodec, Path(model_file).read_bytes())
    build_codec()
    return build_codec


def _map_texts_with_codec(
    documents: DataFrame, model_file: str | Path, func: Callable, return_type: str
) -> Column:
    build_codec = _make_codec_factory(model_file)
    text = text_or_empty().cast("binary")
    return map_text_batches(
        documents.sparkSession,
        lambda: partial(func, build_codec()),
        return_type,
        text,
        slice_bytes=TEXT_SLICE_BYTES,
    )
