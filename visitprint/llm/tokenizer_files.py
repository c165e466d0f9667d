"""Tokenizer vocabulary files. They are read at submission and shipped with the job, so executors need no local copy."""

import os
import re
from collections.abc import Callable
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from visitprint.errors import InputError
from visitprint.llm.tasks import WordCache, bounded_slices

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
WHITE_SPACE_PROBE = " a b\tc\nd\re\x0bf\x0cg  1 2 . . "
ID_LIST_TYPE = pa.list_(pa.int32())

# Words are encoded in batches, with this rare word as a delimiter so the ids can be split per word afterwards.
WORD_SEPARATOR = b" \x01 "
BYTES_PER_CALL = 2**14


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise InputError(
            f"Name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(folder, name)


def pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """Split text into pieces with the tokenizer's normalizer and pre-tokenizer. Tokens never span two pieces."""
    normalized = (
        tokenizer.normalizer.normalize_str(text)
        if tokenizer.normalizer is not None
        else text
    )
    if tokenizer.pre_tokenizer is None:
        return [normalized]
    return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)]


def make_word_cached_encoder(
    tokenizer: Tokenizer, encode: Callable[[str], np.ndarray]
) -> Callable[[pa.Array], pa.ListArray]:
    """Wrap `encode` for arrays of UTF-8 texts. If the tokenizer drops whitespace, each distinct word is encoded once."""

    def encode_each(texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [encode(text.decode(errors="replace")) for text in texts.to_pylist()],
            ID_LIST_TYPE,
        )

    sep_ids = encode(WORD_SEPARATOR.decode())
    if len(sep_ids) != 1 or not _drops_white_space(tokenizer):
        return encode_each

    def encode_batch(words: pa.Array) -> pa.ListArray:
        joined = (
            pc.binary_join(
                pa.ListArray.from_arrays([0, len(words)], words), WORD_SEPARATOR
            )[0].as_py()
            + WORD_SEPARATOR
        )
        ids = encode(joined.decode(errors="replace"))
        ends = np.flatnonzero(ids == sep_ids)
        if len(ends) == len(words):
            return pa.ListArray.from_arrays(
                np.append(0, ends - np.arange(len(ends))),
                ids[ids != sep_ids],
                ID_LIST_TYPE,
            )
        # A word's own encoding contains the separator id, so bisect the batch until that word is isolated.
        mid = len(words) // 2
        return (
            pa.concat_arrays([encode_batch(words[:mid]), encode_batch(words[mid:])])
            if mid
            else encode_each(words)
        )

    def encode_in_chunks(words: pa.Array) -> pa.ListArray:
        chunks = bounded_slices(pc.binary_length(words).to_numpy(), BYTES_PER_CALL)
        return pa.chunked_array(
            [encode_batch(words[chunk]) for chunk in chunks], ID_LIST_TYPE
        ).combine_chunks()

    cache = WordCache(encode_in_chunks)
    trailing_punctuation = re.escape(_find_trailing_punctuation(tokenizer))

    def encode_by_word(texts: pa.Array) -> pa.ListArray:
        if trailing_punctuation:
            texts = pc.replace_substring_regex(
                texts, f"([A-Za-z])([{trailing_punctuation}])", r"\1 \2"
            )
        words = pc.ascii_split_whitespace(texts.view(pa.string()))
        ids = cache(words.values.view(pa.binary()))
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    return encode_by_word


def make_library_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build an encoder backed by the tokenizers library, with no truncation, special tokens or padding."""
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> np.ndarray:
        return np.array(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.int32,
        )

    return make_word_cached_encoder(tokenizer, encode)


def _get_added_tokens(tokenizer: Tokenizer) -> list[str]:
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]


def _find_trailing_punctuation(tokenizer: Tokenizer) -> str:
    """Return punctuation the tokenizer splits from a preceding letter. Pre-splitting it gives far fewer distinct words."""
    candidates = (
        char
        for char in punctuation
        if char not in "".join(["'", *_get_added_tokens(tokenizer)])
    )
    return "".join(
        char
        for char in candidates
        if pre_tokenize(tokenizer, f"ab{char}cd") == ["ab", char, "cd"]
    )


def _drops_white_space(tokenizer: Tokenizer) -> bool:
    all_single_words = all(
        token.split() == [token] for token in _get_added_tokens(tokenizer)
    )
    return (
        all_single_words
        and pre_tokenize(tokenizer, WHITE_SPACE_PROBE) == WHITE_SPACE_PROBE.split()
    )
