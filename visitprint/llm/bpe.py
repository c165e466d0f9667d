"""Vectorized byte-pair encoding (BPE) and decoding for byte-level vocabularies in the `tokenizers` format.

If two bytes are never adjacent in any vocabulary token, no merge can join them, so the text can be split between
them. Encoding these fragments separately and concatenating the results gives the same ids as merging the whole word.
The fragments are independent, so each merge step is vectorized across thousands of them in NumPy. No shuffle is needed.
"""

import json
import re
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from visitprint.errors import InputError
from visitprint.llm.columns import text_or_empty
from visitprint.llm.tasks import bounded_slices, map_text_batches
from visitprint.llm.tokenizer_files import make_word_cached_encoder, pre_tokenize

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest to code points starting at U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(PRINTABLE_BYTES))
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
    chr(256 + i): byte for i, byte in enumerate(NON_PRINTABLE_BYTES)
}

UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
DECODE_SLICE_IDS = 2**19
ROUND_TRIP_SLICE_BYTES = 2**22


def encode_texts(documents: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Encode `text` into `token_ids`, replacing any existing column of that name. Null or empty text has no tokens.

    Special tokens found in the text are mapped to their ids, but none are inserted. Texts are never truncated or padded.
    """
    encoder_factory = partial(_build_encoder, _read_definition(tokenizer_file))
    token_ids = map_text_batches(
        documents.sparkSession,
        encoder_factory,
        "array<int>",
        text_or_empty().cast("binary"),
    )
    return documents.withColumn("token_ids", token_ids)


def decode_ids(encoded_df: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Decode `token_ids` into `decoded`, replacing any existing column of that name. Special tokens are kept.

    A tokenizer with a byte-level decoder returns the original text; one without a decoder returns the tokens joined by
    spaces. Null and unknown ids are skipped, and a null array decodes to an empty string.
    """
    decode_udf = F.arrow_udf(_build_decoder(_read_definition(tokenizer_file)), "string")
    return encoded_df.withColumn("decoded", decode_udf("token_ids"))


def round_trip(documents: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Fuse `encode_texts` and `decode_ids` into one step, which needs one Python worker per task instead of two."""
    definition = _read_definition(tokenizer_file)
    decode = _build_decoder(definition)

    def build_round_trip() -> Callable[[pa.Array], pa.StructArray]:
        encode = _build_encoder(definition)

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            token_ids = encode(texts)
            return pa.StructArray.from_arrays(
                [token_ids, decode(token_ids)], ["token_ids", "decoded"]
            )

        return encode_and_decode

    return_type = "struct<token_ids: array<int>, decoded: string>"
    text = text_or_empty().cast("binary")
    results = map_text_batches(
        documents.sparkSession,
        build_round_trip,
        return_type,
        text,
        slice_bytes=ROUND_TRIP_SLICE_BYTES,
    )
    fields = {name: F.col("token_ids")[name] for name in ("token_ids", "decoded")}
    return documents.withColumn("token_ids", results).withColumns(fields)


class FragmentEncoder:
    """Applies a vocabulary's BPE merges. `tokenizers` only runs the configured normalization and pre-tokenization.

    A byte code is a byte value, plus 256 if it ends a word. `joinable` marks the code pairs adjacent in some token.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        self.end_letters = 256 if word_suffix else 0
        self.byte_of = np.zeros(2 * 256, np.int64)
        self.byte_of[list(map(ord, CHAR_TO_BYTE))] = list(CHAR_TO_BYTE.values())
        alphabet = sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get)
        self.letter_ids = np.array(
            [vocab[char + suffix] for suffix in ("", word_suffix) for char in alphabet]
        )

        tokens = [token for token in vocab if set(token) <= CHAR_TO_BYTE.keys()]
        stems = [token.removesuffix(word_suffix) or token for token in tokens]
        byte_codes, is_last = self._letters(
            stems, np.array([stem != token for stem, token in zip(stems, tokens)])
        )
        self.joinable = np.zeros((2 * 256, 2 * 256), bool)
        self.joinable[byte_codes[~is_last], np.roll(byte_codes, -1)[~is_last]] = True

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        left_ids, right_ids, self.merged = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        ).T
        self.ranks = pd.Index(left_ids << 32 | right_ids)
        rank_by_token_id = np.full(max(vocab.values()) + 1, -1)
        rank_by_token_id[self.merged] = np.arange(len(self.merged))
        if (
            np.maximum(rank_by_token_id[left_ids], rank_by_token_id[right_ids])
            > np.arange(len(self.merged))
        ).any():
            raise InputError(
                "The vocabulary has a merge that comes before one of its own parts"
            )

        self.added = _added_tokens(config)
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.splitter = Tokenizer.from_str(
            json.dumps(config | {"model": model | {"vocab": {}, "merges": []}})
        )

    def encode(self, text: str) -> np.ndarray:
        return np.concatenate(
            [self._encode_part(part) for part in self.added_pattern.split(text)]
        ).astype(np.int32)

    def fragments(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte token ids of pre-tokenized words and a mask of fragment ends, which no token can cross."""
        byte_codes, is_last = self._letters(words, True)
        return (
            self.letter_ids[byte_codes],
            is_last | ~self.joinable[byte_codes, np.roll(byte_codes, -1)],
        )

    def _encode_part(self, part: str) -> np.ndarray:
        if part in self.added:
            return np.array([self.added[part]])
        return self._merge(*self.fragments(pre_tokenize(self.splitter, part)))

    def _letters(
        self, words: list[str], has_word_end: np.ndarray | bool
    ) -> tuple[np.ndarray, np.ndarray]:
        byte_codes = self.byte_of[
            np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        ]
        is_last = np.zeros(len(byte_codes), bool)
        is_last[np.fromiter(map(len, words), np.int64).cumsum() - 1] = True
        byte_codes[is_last] += self.end_letters * has_word_end
        return byte_codes, is_last

    def _merge(self, symbols: np.ndarray, is_end: np.ndarray) -> np.ndarray:
        """Encode all fragments at once. Each step applies every active fragment's lowest-rank merge, left to right."""
        no_merge_rank, tombstone = len(self.merged), -1
        positions, ranks, is_stale = (
            np.arange(len(symbols)),
            np.full(len(symbols), no_merge_rank),
            ~is_end,
        )
        while len(positions):
            idx = np.flatnonzero(is_stale & ~is_end)
            ranks[is_stale] = no_merge_rank
            ranks[idx] = self.ranks.get_indexer(
                symbols[positions[idx]] << 32 | symbols[positions[idx + 1]]
            ) % (no_merge_rank + 1)
            bounds = np.append(0, np.flatnonzero(is_end) + 1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, bounds[:-1]), np.diff(bounds)
            )
            is_active = min_ranks < no_merge_rank
            idx = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[positions[idx]], symbols[positions[idx + 1]] = (
                self.merged[ranks[idx]],
                tombstone,
            )
            is_end[idx], is_active[idx + 1] = is_end[idx + 1], False
            is_stale = np.zeros(len(positions), bool)
            is_stale[idx] = True
            positions, ranks, is_end, is_stale = (
                values[is_active] for values in (positions, ranks, is_end, is_stale)
            )
            is_stale[:-1] |= is_stale[1:]
        return symbols[symbols != tombstone]


def _build_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    encoder = FragmentEncoder(definition)
    return make_word_cached_encoder(encoder.splitter, encoder.encode)


def _build_decoder(definition: str) -> Callable[[pa.Array], pa.Array]:
    config = json.loads(definition)
    has_decoder = config["decoder"] is not None
    id_to_bytes = {
        token_id: (
            bytes(map(CHAR_TO_BYTE.get, token))
            if has_decoder and set(token) <= CHAR_TO_BYTE.keys()
            else token.encode()
        )
        for token, token_id in (
            config["model"]["vocab"] | _added_tokens(config)
        ).items()
    }
    vocab = pa.array(
        [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)],
        pa.binary(),
    )

    def decode_slice(id_lists: pa.Array) -> pa.Array:
        texts = pc.binary_join(
            _ids_to_tokens(id_lists, vocab), b"" if has_decoder else b" "
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def decode(id_lists: pa.Array) -> pa.Array:
        chunks = bounded_slices(
            pc.list_value_length(id_lists).fill_null(0).to_numpy(), DECODE_SLICE_IDS
        )
        return pa.chunked_array(
            [decode_slice(id_lists[chunk]) for chunk in chunks], pa.string()
        ).combine_chunks()

    return decode


def _drop_overlapping_pairs(starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in 'aaaa'), starting with the first."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(starts, prepend=-2) > 1, starts, 0)
    )
    return starts[(starts - run_starts) % 2 == 0]


def _added_tokens(config: dict) -> dict[str, int]:
    return {token["content"]: token["id"] for token in config["added_tokens"]}


def _read_definition(tokenizer_file: str | Path) -> str:
    """Read the tokenizer JSON, rejecting options that would make the ids differ from those of `tokenizers`."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    config = json.loads(definition)
    model = config["model"]
    suffixes = {"", model.get("end_of_word_suffix") or ""}
    if (
        model.get("type") != "BPE"
        or '"ByteLevel"' not in json.dumps(config["pre_tokenizer"])
        or not all(
            char + suffix in model["vocab"]
            for char in CHAR_TO_BYTE
            for suffix in suffixes
        )
    ):
        raise InputError(f"{tokenizer_file} is not a byte-level BPE vocabulary")
    unsupported = [option for option in UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    unsupported += [
        option
        for token in config["added_tokens"]
        for option in UNSUPPORTED_TOKEN_OPTIONS
        if token[option]
    ]
    if config["decoder"] is not None and config["decoder"]["type"] != "ByteLevel":
        unsupported.append(config["decoder"]["type"])
    if unsupported:
        raise InputError(
            f"{tokenizer_file} uses {unsupported[0]}, which is not supported"
        )
    return definition


def _ids_to_tokens(id_lists: pa.ListArray, vocab: pa.Array) -> pa.ListArray:
    """Map each list of ids to its tokens, dropping null and unknown ids."""
    ids = id_lists.flatten()
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(vocab)))
    tokens = vocab.take(pc.if_else(in_range, ids, None))
    parent_indices = (
        pc.list_parent_indices(id_lists).filter(tokens.is_valid()).to_numpy()
    )
    offsets = parent_indices.searchsorted(range(len(id_lists) + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), tokens.drop_null())
