"""Distributed SentencePiece encoding and decoding, built on the tokenizers library."""

import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from kithgraph.llm.corpus import pack_rows, unpack_rows, valid_text
from kithgraph.llm.piece_model import CONTROL, SPACE_MARKER, PieceModel
from kithgraph.llm.tasks import (
    bytes_of,
    map_values,
    sizes_to_offsets,
    share,
    get_lengths,
    to_binary_array,
)

ENCODED_SCHEMA = "struct<ids: array<int>, round_trip: boolean>"
# Limit the batch size: the tokenizers library uses about 100 bytes of memory per token.
SLICE_BYTES = 1 << 19
AUDIT_EVERY, THREADS = 100, 2
# Edge cases where converted tokenizers tend to diverge from the reference implementation.
PARITY_PROBES = [
    "",
    " a  b ",
    "\ta\n\nb\r\n",
    f"a{SPACE_MARKER} b {SPACE_MARKER}",
    "<s> <unk> <0x41> </s>",
    "café cafe\u0301 ﬁ 日本 \U0001f9a9 12345",
    "ＡＢ① ｶﾞ \u1112\u1161\u11ab ﬁ\u0301 e\u0323\u0302",
    *(" " * n_spaces + "the end" for n_spaces in range(40)),
]
# "surrogateescape" decodes each invalid UTF-8 byte to a lone surrogate; map each one to U+FFFD.
INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), 0xFFFD)


class ParityError(RuntimeError):
    """Raised when the converted tokenizer and the sentencepiece library produce different ids."""


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    audit_every: int = AUDIT_EVERY,
    threads: int = THREADS,
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the text).

    No BOS or EOS token is added. The model file is read only on the driver, and each task encodes
    with ``threads`` threads. Parity with the sentencepiece library is checked on known edge cases
    first, then on every ``audit_every``-th text in the tasks. Any mismatch fails the job.

    Texts are not truncated, and a null text is treated as empty and gets no ids. Rows are encoded
    independently, so null document ids and duplicate rows are preserved, and empty input returns
    no rows. No shuffle is required.
    """
    content = Path(model_path).read_bytes()
    PieceEncoder(content, 1, threads).encode(pa.array(PARITY_PROBES))
    encoder = share(docs.sparkSession, PieceEncoder(content, audit_every, threads))
    encoded = map_values(
        valid_text(),
        lambda batch: encoder.value.encode(batch),
        ENCODED_SCHEMA,
        SLICE_BYTES,
    )
    return unpack_rows(
        pack_rows(docs, encoded.alias("found")),
        token_ids=F.col("found.ids"),
        n_tokens=F.size("found.ids").cast("long"),
        round_trip=F.col("found.round_trip"),
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode the ``token_ids`` column into a new ``decoded`` text column.

    Control tokens are dropped and invalid UTF-8 bytes become U+FFFD. Null or out-of-vocabulary ids
    decode as the unknown piece. A null list is treated as empty.
    """
    model = PieceModel.parse(Path(model_path).read_bytes())
    decoder = share(encoded.sparkSession, PieceDecoder(model))
    text = map_values(
        F.col("token_ids"), lambda ids: decoder.value.decode(ids), "string"
    )
    return unpack_rows(pack_rows(encoded, text.alias("text")), decoded=F.col("text"))


class PieceEncoder:
    """Encodes batches of texts, with a parity check on a sample and a round-trip check on all."""

    def __init__(
        self, content: bytes, audit_every: int = AUDIT_EVERY, threads: int = THREADS
    ):
        if min(audit_every, threads) < 1:
            raise ValueError("audit_every and threads must be positive")
        model = PieceModel.parse(content)
        self._tokenizer = model.tokenizer()
        self._decoder = PieceDecoder(model)
        self._content = content
        self._audit_every = audit_every
        self._threads = threads
        self._has_rules = bool(model.charsmap)
        self._next_audit = 0

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text into a struct of token ``ids`` and a ``round_trip`` flag."""
        # The tokenizers library reads this on its first parallel call. By default, every worker
        # would start one thread per core on the machine.
        os.environ.setdefault("RAYON_NUM_THREADS", str(self._threads))
        raw_texts = texts.to_pylist()
        normalized = (
            list(map(self._original.normalize, raw_texts))
            if self._has_rules
            else raw_texts
        )
        id_lists = [
            encoding.ids for encoding in self._tokenizer.encode_batch_fast(normalized)
        ]
        for row in range(self._next_audit, len(raw_texts), self._audit_every):
            if id_lists[row] != self._original.encode(raw_texts[row]):
                raise ParityError(
                    f"the ids differ for the text that starts {raw_texts[row][:80]!r}"
                )
        self._next_audit = (self._next_audit - len(raw_texts)) % self._audit_every

        ids = pa.array(id_lists, pa.list_(pa.int32()))
        round_trip = pc.equal(self._decoder.decode(ids), texts)
        return pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])

    @cached_property
    def _original(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)


class PieceDecoder:
    """Decodes batches of token id lists using a lookup table of each piece's bytes."""

    def __init__(self, model: PieceModel) -> None:
        surfaces = model.surfaces()
        strip_prefix = model.dummy_prefix or model.squeezes_spaces
        # The second half of the lookup table holds the surface forms used at the start of a text.
        leading_surfaces = [
            surface[1:] if strip_prefix and piece.startswith(SPACE_MARKER) else surface
            for surface, piece in zip(surfaces, model.pieces)
        ]
        self._surfaces = pa.array(surfaces + leading_surfaces)
        self._unknown = model.unknown_id
        # These pieces emit nothing at the start of a text, so the next space marker is dropped too.
        is_stripped_space = np.array(
            [model.squeezes_spaces and piece == SPACE_MARKER for piece in model.pieces]
        )
        self._silent = is_stripped_space | (np.array(model.kinds) == CONTROL)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        row_offsets = sizes_to_offsets(get_lengths(id_lists))
        ids = np.where(
            (ids < 0) | (ids >= len(self._silent)), self._unknown, ids
        ).astype(np.intp)
        n_emitted = sizes_to_offsets(~self._silent[ids])
        at_start = n_emitted[:-1] == np.repeat(
            n_emitted[row_offsets[:-1]], np.diff(row_offsets)
        )
        data, byte_offsets = bytes_of(
            self._surfaces.take(ids + at_start * len(self._silent))
        )
        texts = to_binary_array(data, byte_offsets[row_offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [text.translate(INVALID_BYTE_REPLACEMENTS) for text in escaped],
                pa.string(),
            )
