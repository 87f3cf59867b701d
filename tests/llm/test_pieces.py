"""Tests for SentencePiece encoding and decoding, using the sentencepiece library as the reference."""

import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from kithgraph.llm import piece_model, queries
from kithgraph.llm.corpus import read_corpus_table, resolve_tokenizer_path
from kithgraph.llm.piece_model import PieceModel
from kithgraph.llm.pieces import (
    PARITY_PROBES,
    ParityError,
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
)
from tests.llm.support import EDGE_CASE_ROWS, collect_and_check_rows, make_documents

FRAGMENTS = [
    *"ab  \n▁é日\U0001f9a9\x00ぁ1",
    "   ",
    " " * 13,
    "the",
    "<s>",
    "<unk>",
    "<0x41>",
]


def random_texts(count):
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(count)]


def protobuf_field(field_number, payload):
    """Encode a length-delimited Protocol Buffers field. The payload must be under 128 bytes."""
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def tiny_unigram(
    byte_fallback, add_dummy_prefix, remove_extra_whitespaces, extra_pieces=()
):
    """Build a small serialized unigram model with random scores."""
    rng = random.Random(1)
    entries = [
        ("<unk>", piece_model.UNKNOWN),
        ("<s>", piece_model.CONTROL),
        *extra_pieces,
    ]
    entries += [
        (f"<0x{byte:02X}>", piece_model.BYTE) for byte in range(256 * byte_fallback)
    ]
    tokens = [*"▁abthe<>sunk0x41é", "ab", "▁a", "▁ab", "ba", "th", "he", "▁the", "the"]
    pieces = [
        protobuf_field(1, token.encode())
        + struct.pack("<BfBB", 21, -rng.uniform(2, 6), 24, piece_type)
        for token, piece_type in entries
        + [(token, piece_model.NORMAL) for token in tokens]
    ]
    trainer_spec = bytes([24, piece_model.UNIGRAM, 0x98, 2, byte_fallback])
    normalizer_spec = bytes([24, add_dummy_prefix, 32, remove_extra_whitespaces])
    return (
        b"".join(protobuf_field(1, p) for p in pieces)
        + protobuf_field(2, trainer_spec)
        + protobuf_field(3, normalizer_spec)
    )


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.PIECE_MODEL_FILE)


def assert_parity(model_proto):
    reference = SentencePieceProcessor(model_proto=model_proto)
    texts = PARITY_PROBES + random_texts(3000)
    ids = (
        PieceEncoder(model_proto, audit_every=10**9)
        .encode(pa.array(texts))
        .field("ids")
    )
    assert list(zip(texts, ids.to_pylist())) == list(
        zip(texts, reference.encode(texts))
    )
    decoded = PieceDecoder(PieceModel.parse(model_proto)).decode(ids)
    assert decoded.to_pylist() == [
        reference.decode(row_ids) or "" for row_ids in ids.to_pylist()
    ]


def test_bpe_model_matches_reference(path):
    assert_parity(Path(path).read_bytes())


@pytest.mark.parametrize(
    "options", [(1, 1, 0), (1, 1, 1), (0, 1, 1), (1, 0, 0), (0, 0, 1)]
)
def test_unigram_model_matches_reference(options):
    assert_parity(tiny_unigram(*options))


@pytest.mark.parametrize("rules", ["nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("options", [(1, 1, 1), (1, 1, 0), (0, 0, 1)])
def test_model_with_normalization_rules_matches_reference(rules, options):
    # Concatenated Protocol Buffers messages parse as one merged message.
    normalizer_proto = SentencePieceNormalizer(rule_name=rules).serialized_model_proto()
    model_proto = normalizer_proto + tiny_unigram(*options)
    assert PieceModel.parse(model_proto).charsmap
    assert_parity(model_proto)


def test_query_matches_reference_ids_and_round_trips(spark, small_dir, path):
    texts = dict(
        row[:2] for row in read_corpus_table(spark, small_dir, "documents").collect()
    )
    expected = zip(
        texts, SentencePieceProcessor(model_file=path).encode(list(texts.values()))
    )
    result_rows = queries.piece_ids(spark, small_dir).collect()
    assert sorted(result_rows) == sorted(
        (doc_id, ids, len(ids), True) for doc_id, ids in expected
    )


def test_edge_case_rows_round_trip(spark, path):
    result_df = decode_pieces(
        encode_pieces(make_documents(spark, EDGE_CASE_ROWS), path, audit_every=1), path
    )
    result_rows = collect_and_check_rows(
        result_df, EDGE_CASE_ROWS, "token_ids", "n_tokens", "round_trip", "decoded"
    )
    assert all(
        row.round_trip and row.decoded == (row.text or "") for row in result_rows
    )
    assert (
        not encode_pieces(make_documents(spark, [(1, "a▁marker")]), path)
        .first()
        .round_trip
    )
    assert (
        decode_pieces(encode_pieces(make_documents(spark, []), path), path).collect()
        == []
    )


def test_decodes_edge_case_token_ids(spark, path):
    reference = SentencePieceProcessor(model_file=path)
    valid_ids = [
        [1, 272, 2, 272],
        [0, 272],
        [3 + 0xE2, 3 + 0x96, 272],
        [28705, 28705],
        [3 + 0x20, 272],
    ]
    rows = [(ids,) for ids in [*valid_ids, None, [], [None, -1, 32000]]]
    result_rows = decode_pieces(
        spark.createDataFrame(rows, "token_ids array<int>"), path
    ).collect()
    assert [row.decoded for row in result_rows] == [
        *reference.decode(valid_ids),
        "",
        "",
        " ⁇ " * 3,
    ]


def test_tokenizer_mismatch_raises_parity_error(spark, path, monkeypatch):
    wrong_tokenizer = PieceModel.parse(tiny_unigram(1, 1, 0)).tokenizer()
    monkeypatch.setattr(PieceModel, "tokenizer", lambda self: wrong_tokenizer)
    with pytest.raises(ParityError):
        encode_pieces(make_documents(spark, []), path)


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"plain text",
        tiny_unigram(1, 1, 1)[:-3],
        tiny_unigram(1, 1, 1, [("<u>", 4)]),
    ],
    ids=["empty", "text", "cut off", "user-defined piece"],
)
def test_rejects_invalid_or_unsupported_model_files(content):
    with pytest.raises(ValueError, match="SentencePiece"):
        PieceModel.parse(content)
