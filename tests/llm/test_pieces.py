"""Test SentencePiece encoding and decoding against the reference `sentencepiece` library."""

from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.comparison import assert_same_rows
from tests.llm.samples import collect_id_and_text
from visitprint.errors import InputError
from visitprint.llm.merge_rounds import INSIDE_PIECE, MergeTable
from visitprint.llm.pieces import (
    ID_LIST_TYPE,
    PieceCodec,
    decode_pieces,
    encode_pieces,
    round_trip_pieces,
)
from visitprint.llm.queries import PIECE_FILE, piece_report
from visitprint.llm.tokenizer_files import resolve_tokenizer_path
from visitprint.operators.frames import create_small_dataframe

FRAGMENTS = [
    " ",
    " " * 15,
    "▁",
    "\r",
    "\n",
    "a",
    "the",
    "ing",
    "=",
    "-" * 40,
    "<s>",
    "<0x41>",
    "é",
    "日本",
    "\U0001fae8",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(resolve_tokenizer_path(PIECE_FILE)))


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(resolve_tokenizer_path(PIECE_FILE).read_bytes())


def assert_matches_sentencepiece(codec, library, texts: list[str]) -> None:
    ids = codec.encode(
        pa.array([text.encode() for text in texts], pa.binary()), end=True
    )
    assert ids.to_pylist() == library.encode(texts, add_eos=True)
    assert codec.decode(ids).to_pylist() == library.decode(ids.to_pylist())


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join),
        min_size=1,
    )
)
def test_codec_matches_sentencepiece_on_arbitrary_texts(codec, library, texts):
    assert_matches_sentencepiece(codec, library, texts)


def test_codec_matches_sentencepiece_on_very_long_words(codec, library):
    rng = Random(0)
    repetitive_texts = [
        prefix + unit * (100_000 // len(unit)) + "!"
        for prefix in ("", "xyz")
        for unit in (" ", "a", "=", "abc")
    ]
    random_texts = [
        "".join(rng.choices(alphabet, k=30_000))
        for alphabet in ("ACGT", "etaoinshr", "-=*.", "日本語\U0001fae8")
    ]
    assert_matches_sentencepiece(
        codec,
        library,
        repetitive_texts + random_texts + ["a" * size for size in range(120, 330)],
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.integers(3, 300) | st.sampled_from([0, 259, 28705]) | st.integers(300, 31999)
    )
)
def test_decode_matches_sentencepiece_on_arbitrary_ids(codec, library, ids):
    id_lists = [ids, [], [1, *ids, 2], [2]]
    assert codec.decode(pa.array(id_lists, ID_LIST_TYPE)).to_pylist() == [
        library.decode(ids) for ids in id_lists
    ]


@pytest.mark.parametrize("seed", range(10))
def test_windowed_merges_match_greedy_bpe_with_arbitrary_and_tied_scores(seed):
    rng, pieces = Random(seed), ["a", "b"]
    while len(pieces) < 30:
        pieces = list(
            dict.fromkeys([*pieces, rng.choice(pieces[:8]) + rng.choice(pieces)])
        )
    scores = {piece: -rng.randrange(6) for piece in pieces}
    word = "".join(rng.choice(pieces) * rng.choice([1, 1, 60]) for _ in range(20))[:700]
    expected = list(word)
    while candidates := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(zip(expected, expected[1:]))
        if a + b in scores
    ]:
        _, i = min(candidates)
        expected[i : i + 2] = [expected[i] + expected[i + 1]]
    merge_table = MergeTable(
        {piece: piece_id for piece_id, piece in enumerate(pieces)},
        np.array(list(scores.values())),
    )
    merged_ids = merge_table.apply(
        np.array(list(map(pieces.index, word)), np.int32), np.array([0, len(word)])
    )
    assert [
        pieces[piece_id] for piece_id in merged_ids if piece_id != INSIDE_PIECE
    ] == expected
    with pytest.raises(InputError, match="no merge forms"):
        MergeTable({"a": 0, "aaa": 1}, np.zeros(2))


def test_report_matches_sentencepiece_on_sample_and_edge_case_rows(
    spark, library, corpus, corpus_folder
):
    expected = []
    for doc_id, text in collect_id_and_text(corpus):
        ids = library.encode(text or "", add_eos=True)
        hash_inputs = " ".join(map(str, ids)), library.decode(ids)
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert_same_rows(piece_report(spark, corpus_folder).collect(), expected)


def test_standalone_encode_and_decode_handle_conflicting_columns_and_invalid_ids(
    spark, library, odd_documents, no_documents
):
    model_path = resolve_tokenizer_path(PIECE_FILE)
    decoded_df = decode_pieces(
        encode_pieces(odd_documents, model_path, begin=True), model_path
    )
    assert decoded_df.columns == odd_documents.columns
    for row in decoded_df.collect():
        assert (row.token_ids, row.decoded) == (
            library.encode(row.text or "", add_bos=True),
            row.text or "",
        )
    edge_case_ids_df = create_small_dataframe(
        spark, [(None,), ([],), ([None, -1, 2**40],)], "token_ids array<bigint>"
    )
    assert [
        row.decoded for row in decode_pieces(edge_case_ids_df, model_path).collect()
    ] == ["", "", library.decode([0, 0, 0])]
    assert round_trip_pieces(no_documents, model_path).collect() == []
