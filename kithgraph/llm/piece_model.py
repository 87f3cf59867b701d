"""Parse a SentencePiece model file and convert it for the tokenizers library."""

import struct
from collections import defaultdict
from dataclasses import dataclass

from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"
# Piece type and model type enum values from the SentencePiece file format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
# Protobuf wire types: the two variable-length types, and the byte sizes of the fixed-width types.
VARINT, DELIMITED = 0, 2
FIXED_WIRE_TYPE_SIZES = {1: 8, 5: 4}


@dataclass(frozen=True)
class PieceModel:
    """The model fields needed for encoding and decoding. Lists are indexed by piece id."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    charsmap: bytes
    dummy_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a serialized model, raising ``ValueError`` if it cannot be converted faithfully."""
        fields = _parse_fields(content)
        entries = [_parse_fields(entry) for entry in fields[1]]
        trainer, normalizer, denormalizer = (
            _parse_fields(b"".join(fields[n])) for n in (2, 3, 5)
        )
        parsed = cls(
            pieces=[_get_last_value(entry, 1, b"").decode() for entry in entries],
            scores=[
                struct.unpack("<f", _get_last_value(entry, 2, bytes(4)))[0]
                for entry in entries
            ],
            kinds=[_get_last_value(entry, 3, NORMAL) for entry in entries],
            algorithm=_get_last_value(trainer, 3, UNIGRAM),
            byte_fallback=bool(_get_last_value(trainer, 35, False)),
            unknown_surface=_get_last_value(trainer, 44, " ⁇ ".encode()).decode(),
            charsmap=_get_last_value(normalizer, 2, b""),
            dummy_prefix=bool(_get_last_value(normalizer, 3, True)),
            squeezes_spaces=bool(_get_last_value(normalizer, 4, True)),
        )
        unsupported = {
            "no unknown piece": UNKNOWN not in parsed.kinds,
            "an algorithm other than unigram or BPE": parsed.algorithm
            not in (UNIGRAM, BPE),
            "user-defined or unused pieces": {USER_DEFINED, UNUSED} & set(parsed.kinds),
            "its marker after words": _get_last_value(trainer, 24, False),
            "no marker for spaces": not _get_last_value(normalizer, 5, True),
            "rules for decoding": _get_last_value(denormalizer, 2, b""),
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ValueError(f"cannot rebuild a SentencePiece model with {reasons[0]}")
        return parsed

    @property
    def unknown_id(self) -> int:
        """The id of the piece used for out-of-vocabulary input."""
        return self.kinds.index(UNKNOWN)

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes (surface form) of each piece, indexed by id."""
        decoders = {
            NORMAL: lambda piece: piece.replace(SPACE_MARKER, " ").encode(),
            UNKNOWN: lambda piece: self.unknown_surface.encode(),
            CONTROL: lambda piece: b"",
            BYTE: lambda piece: bytes([int(piece[1:-1], 16)]),
        }
        return [decoders[kind](piece) for piece, kind in zip(self.pieces, self.kinds)]

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer that produces the same ids as the SentencePiece model.

        If the model has a ``charsmap``, texts must be normalized beforehand. The tokenizers library
        would apply those rules per grapheme instead of by longest match, losing combining marks.
        """
        tokenizer = Tokenizer(self._bpe() if self.algorithm == BPE else self._unigram())
        if not self.charsmap:
            tokenizer.normalizer = self._normalizer()
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            SPACE_MARKER, "never", split=False
        )
        return tokenizer

    def _normalizer(self) -> normalizers.Normalizer:
        steps = []
        if self.squeezes_spaces:
            steps.append(
                normalizers.Replace(Regex(rf"\A +|[ {SPACE_MARKER}]+\z|(?<= ) +"), "")
            )
        if self.dummy_prefix:
            # Metaspace would omit the prefix when a text already starts with a space.
            steps.append(normalizers.Prepend(" "))
        return normalizers.Sequence(steps)

    def _bpe(self) -> models.BPE:
        """Build a BPE model, deriving merges from the vocabulary because the file stores none.

        Any two pieces that concatenate to another piece can merge. Higher scores merge first.
        """
        vocab = {piece: id_ for id_, piece in enumerate(self.pieces)}
        normal_pieces = {
            piece for piece, kind in zip(self.pieces, self.kinds) if kind == NORMAL
        }
        # Equal scores merge left to right, so break ties by the longest left piece.
        merges = sorted(
            (-self.scores[vocab[piece]], -split, piece[:split], piece[split:])
            for piece in normal_pieces
            for split in range(1, len(piece))
            if piece[:split] in normal_pieces and piece[split:] in normal_pieces
        )
        return models.BPE(
            vocab,
            [merge[2:] for merge in merges],
            unk_token=self.pieces[self.unknown_id],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )

    def _unigram(self) -> models.Unigram:
        # Penalize special pieces so that a literal such as <s> is always tokenized as plain text.
        penalty_per_char = min(*self.scores, 0) - 1
        vocab = [
            (piece, score if kind == NORMAL else penalty_per_char * len(piece))
            for piece, score, kind in zip(self.pieces, self.scores, self.kinds)
        ]
        return models.Unigram(vocab, self.unknown_id, self.byte_fallback)


def _parse_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of integer or bytes values, keyed by field number."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == VARINT:
            value, offset = _read_varint(message, offset)
        elif wire_type == DELIMITED or wire_type in FIXED_WIRE_TYPE_SIZES:
            fixed_size = FIXED_WIRE_TYPE_SIZES.get(wire_type)
            size, offset = (
                (fixed_size, offset) if fixed_size else _read_varint(message, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        else:
            break
        fields[field_number].append(value)
    if offset != len(message):
        raise ValueError("not a SentencePiece model file")
    return fields


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("not a SentencePiece model file")


def _get_last_value(fields: dict[int, list], field_number: int, default):
    return fields[field_number][-1] if fields[field_number] else default
