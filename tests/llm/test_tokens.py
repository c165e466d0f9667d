"""Test BPE, token counts and record files against the reference tokenizer libraries."""

import json
import struct
import zlib
from itertools import accumulate
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from tests.comparison import assert_same_rows
from tests.llm.brute_force import sha256
from tests.llm.samples import make_documents_df, collect_id_and_text, prose
from visitprint.errors import InputError, StorageError
from visitprint.llm.bpe import FragmentEncoder, decode_ids, encode_texts, round_trip
from visitprint.llm.queries import (
    BPE_FILE,
    PIECE_FILE,
    bpe_report,
    token_count_report,
    token_records,
)
from visitprint.llm.records import (
    _RecordExtent,
    _read_extents,
    read_records,
    write_records,
)
from visitprint.llm.token_counts import (
    UnigramCounter,
    ViterbiSegmenter,
    count_tokens,
    get_piece_scores,
)
from visitprint.llm.tokenizer_files import (
    make_word_cached_encoder,
    resolve_tokenizer_path,
)
from visitprint.operators.frames import create_small_dataframe

LOSSLESS_TOKENIZER_FILE = "byte_bpe_50k.json"
BYTE_FALLBACK_PIECES = [
    ("<unk>", 0.0),
    *((f"<0x{byte:02X}>", 0.0) for byte in range(256)),
]
FRAGMENTS = [
    "the",
    "ing",
    "aaa",
    "'s",
    " ",
    "  ",
    "\n",
    "́",
    "Σ",
    "▁",
    "1",
    "\x01",
    "<|endoftext|>",
    "</w>",
    "<s>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
    "".join
)


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path(name)))


@pytest.fixture(scope="module")
def corpus_ids(corpus):
    encode = load_reference_tokenizer(BPE_FILE).encode
    return [
        (doc_id, encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in collect_id_and_text(corpus)
    ]


@pytest.fixture(scope="module", params=[BPE_FILE, LOSSLESS_TOKENIZER_FILE])
def encoder_and_tokenizer(request):
    return FragmentEncoder(
        resolve_tokenizer_path(request.param).read_text(encoding="utf-8")
    ), load_reference_tokenizer(request.param)


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a SentencePiece unigram model with the given piece scores as protobuf."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    unknown_piece = encode_field(1, b"<unk>") + b"\x18\x02"
    pieces = [
        encode_field(1, piece.encode()) + b"\x15" + struct.pack("<f", score)
        for piece, score in scores.items()
    ]
    return (
        b"".join(encode_field(1, piece) for piece in [unknown_piece, *pieces])
        + encode_field(2, b"\x18\x01")
        + encode_field(3, b"")
    )


def test_bpe_report_matches_reference_tokenizer(spark, corpus_folder, corpus_ids):
    decode = load_reference_tokenizer(BPE_FILE).decode
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in corpus_ids
    ]
    assert_same_rows(bpe_report(spark, corpus_folder).collect(), expected)


def test_round_trip_matches_encode_then_decode_with_one_python_eval(
    spark, odd_documents
):
    tokenizer_path = resolve_tokenizer_path(BPE_FILE)
    fused_df = round_trip(odd_documents, tokenizer_path)
    stepwise_df = decode_ids(
        encode_texts(odd_documents, tokenizer_path), tokenizer_path
    )
    assert (
        fused_df._jdf.queryExecution().optimizedPlan().toString().count("EvalPython")
        == 1
    )
    assert fused_df.dtypes == stepwise_df.dtypes
    assert fused_df.collect() == stepwise_df.collect()


@settings(max_examples=500, deadline=None)
@given(st.lists(st.lists(TEXTS, min_size=1, max_size=3), min_size=1, max_size=3))
def test_fragment_encoder_matches_reference_across_batches(
    encoder_and_tokenizer, batches
):
    encoder, tokenizer = encoder_and_tokenizer
    encode = make_word_cached_encoder(encoder.splitter, encoder.encode)
    for texts in batches:
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (
            encode(pa.array(["skipped", *texts], pa.binary())[1:]).to_pylist()
            == expected
        )


def test_words_split_only_at_pairs_absent_from_vocabulary(encoder_and_tokenizer):
    encoder, _ = encoder_and_tokenizer
    _, end_mask = encoder.fragments(["thinking", "theĀthe"])
    assert np.diff(np.flatnonzero(end_mask), prepend=-1).tolist() == [8, 3, 1, 3]


def test_lossless_tokenizer_round_trips_all_texts(odd_documents):
    tokenizer_path = resolve_tokenizer_path(LOSSLESS_TOKENIZER_FILE)
    rows = decode_ids(
        encode_texts(odd_documents, tokenizer_path), tokenizer_path
    ).collect()
    assert len(rows) == odd_documents.count() and all(
        row.decoded == (row.text or "") for row in rows
    )


def test_decoding_skips_invalid_token_ids(spark):
    ids_df = create_small_dataframe(
        spark,
        [(None,), ([],), ([-1, 320, None, 10**6, 49407],), ([320],)],
        "token_ids array<int>",
    )
    decoded = decode_ids(ids_df.coalesce(1), resolve_tokenizer_path(BPE_FILE)).collect()
    assert [row.decoded for row in decoded] == ["", "", "a</w> <|endoftext|>", "a</w>"]


def test_rejects_unsupported_tokenizer_config(no_documents, tmp_path):
    config = json.loads(resolve_tokenizer_path(BPE_FILE).read_text(encoding="utf-8"))
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(InputError, match="dropout"):
        encode_texts(no_documents, tmp_path / "random.json")


def test_document_token_counts_match_reference_unigram_model(
    spark, corpus, corpus_folder
):
    processor = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_FILE))
    )
    model = Unigram(
        [*BYTE_FALLBACK_PIECES, *get_piece_scores(processor).items()], 0, True
    )
    expected = [
        (doc_id, len(model.tokenize(processor.normalize(text or ""))))
        for doc_id, text in collect_id_and_text(corpus)
    ]
    assert_same_rows(token_count_report(spark, corpus_folder).collect(), expected)


@settings(max_examples=500, deadline=None)
@given(
    st.dictionaries(
        st.text("ab▁", min_size=1, max_size=3),
        st.sampled_from([-0.5, -1.0, -1.5, -2.0]),
    ),
    st.text("ab x\n", max_size=20),
)
def test_counts_match_sentencepiece_on_unigram_models(scores, text):
    model = build_unigram_model(scores | {"z": -2.5})
    texts = [text, text[::-1], ""]
    expected = map(len, map(SentencePieceProcessor(model_proto=model).encode, texts))
    assert UnigramCounter(model).count(
        pa.array(texts, pa.binary())
    ).to_pylist() == list(expected)


@settings(max_examples=1000, deadline=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        min_size=1,
    ),
    st.text("abéx", max_size=20),
    st.booleans(),
)
def test_viterbi_matches_reference_on_ties_and_unknown_characters(
    scores, text, byte_fallback
):
    model = Unigram([*BYTE_FALLBACK_PIECES, *scores.items()], 0, byte_fallback)
    assert ViterbiSegmenter(scores, byte_fallback).count(text) == len(
        model.tokenize(text)
    )


def test_records_read_back_in_id_order(spark, corpus_folder, corpus_ids, as_if_large):
    actual = sorted(
        token_records(spark, corpus_folder).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4")))
        for doc_id, ids in corpus_ids
    ]
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in actual], expected
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    assert actual == sorted(
        actual, key=lambda row: (row.doc_id is None, row.doc_id or 0)
    )


def test_record_format_shuffled_reads_and_corruption_detection(spark, tmp_path):
    rows = [(i, prose(i, i)) for i in reversed(range(30))]
    output_dir = tmp_path / "with space"
    write_records(
        make_documents_df(spark, rows),
        str(output_dir),
        resolve_tokenizer_path(LOSSLESS_TOKENIZER_FILE),
        end_id=70_000,
        shards=3,
    )
    tokenizer = load_reference_tokenizer(LOSSLESS_TOKENIZER_FILE)
    expected = [[*tokenizer.encode(text).ids, 70_000] for _, text in sorted(rows)]

    def compute_masked_crc32(data: bytes) -> int:
        return ((zlib.crc32(data) >> 15 | zlib.crc32(data) << 17) + 0xA282EAD8) % 2**32

    shards = sorted(output_dir.glob("data-*/records/*"))
    content = b"".join(shard.read_bytes() for shard in shards)
    records = []
    while content:
        length, length_checksum = struct.unpack_from("<QI", content)
        payload, checksum = struct.unpack_from(f"<{length}sI", content, 12)
        assert (length_checksum, checksum) == (
            compute_masked_crc32(content[:8]),
            compute_masked_crc32(payload),
        )
        records.append(np.frombuffer(payload, "<u4").tolist())
        content = content[16 + length :]
    assert len(shards) == 3 and records == expected

    first_read, second_read = (
        read_records(spark, str(output_dir), shuffle_seed=7).collect() for _ in range(2)
    )
    assert (
        first_read == second_read != sorted(first_read)
        and [row.token_ids for row in sorted(first_read)] == expected
    )

    with pytest.raises(StorageError, match="not empty"):
        write_records(
            make_documents_df(spark, rows),
            str(output_dir),
            resolve_tokenizer_path(BPE_FILE),
            end_id=1,
        )
    # Flip one payload bit to simulate corruption.
    corrupted = bytearray(shards[1].read_bytes())
    corrupted[14] ^= 1
    shards[1].write_bytes(corrupted)
    with pytest.raises(PythonException, match="is damaged"):
        read_records(spark, str(output_dir)).collect()


def test_failed_write_can_be_retried(spark, tmp_path, monkeypatch):
    tokenizer_path = resolve_tokenizer_path(LOSSLESS_TOKENIZER_FILE)
    output_dir = str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("visitprint.llm.records._shard_totals", lambda index: 1 / 0)
        write_records(
            make_documents_df(spark, [(i, prose(i, 9)) for i in range(9)]),
            output_dir,
            tokenizer_path,
            end_id=1,
            shards=3,
        )
    with pytest.raises(InputError, match="Nothing is saved"):
        read_records(spark, output_dir)
    write_records(
        make_documents_df(spark, [(5, None)]), output_dir, tokenizer_path, end_id=1
    )
    assert read_records(spark, output_dir).collect() == [(5, 0, [1])]


def test_write_rejects_directory_with_unrelated_files(no_documents, tmp_path):
    (tmp_path / "data-of-mine").touch()
    with pytest.raises(StorageError, match="not empty"):
        write_records(
            no_documents, str(tmp_path), resolve_tokenizer_path(BPE_FILE), end_id=1
        )


def test_contiguous_records_are_fetched_in_one_read():
    mock_file = Mock(wraps=pa.BufferReader(b"0123456789"))
    extents = [
        _RecordExtent(0, start, end, row)
        for row, (start, end) in enumerate([(1, 3), (3, 4), (6, 8), (8, 12)])
    ]
    assert [record for _, record in _read_extents(mock_file, extents)] == [
        b"12",
        b"3",
        b"67",
        b"89",
    ]
    assert mock_file.read_at.call_count == 2


def test_empty_input_returns_no_rows(spark, no_documents, tmp_path):
    tokenizer_path = resolve_tokenizer_path(BPE_FILE)
    write_records(no_documents, str(tmp_path), tokenizer_path, end_id=1)
    assert read_records(spark, str(tmp_path)).collect() == []
    assert (
        decode_ids(encode_texts(no_documents, tokenizer_path), tokenizer_path).collect()
        == []
    )
    assert (
        count_tokens(no_documents, resolve_tokenizer_path(PIECE_FILE)).collect() == []
    )
