"""Parse the vocabulary and settings from a SentencePiece model file."""

import struct
from collections import defaultdict
from typing import NamedTuple

# Piece types, model types and field numbers from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_KIND, SPACE_AS_SUFFIX = 3, 24
DUMMY_PREFIX = 3

SPACE_MARK = "▁"


class PieceModel(NamedTuple):
    """A model's ``pieces``, ``scores`` and ``kinds``, indexed by id, and its serialized bytes."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    is_bpe: bool
    adds_leading_space: bool
    serialized: bytes

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse a unigram or BPE model. It must use leading spaces and have no unused pieces."""
        model = _fields(serialized)
        trainer, normalizer = (
            _fields(b"".join(model[field])) for field in (TRAINER, NORMALIZER)
        )
        entries = [_fields(entry) for entry in model[PIECES]]
        kinds = [_last_or_default(entry[PIECE_KIND], NORMAL) for entry in entries]
        model_kind = _last_or_default(trainer[MODEL_KIND], UNIGRAM)
        if model_kind not in (UNIGRAM, BPE) or _last_or_default(
            trainer[SPACE_AS_SUFFIX], False
        ):
            raise ValueError(
                "Only unigram and BPE models with leading spaces are supported."
            )
        if UNUSED in kinds:
            raise ValueError("Models with unused pieces are not supported.")
        return cls(
            [entry[PIECE_TEXT][-1].decode() for entry in entries],
            [
                struct.unpack("<f", _last_or_default(entry[PIECE_SCORE], bytes(4)))[0]
                for entry in entries
            ],
            kinds,
            model_kind == BPE,
            bool(_last_or_default(normalizer[DUMMY_PREFIX], True)),
            serialized,
        )

    def ids_of_kind(self, kind: int) -> dict[str, int]:
        """Return a mapping from piece text to id for all pieces of the given kind."""
        return {
            self.pieces[i]: i
            for i, piece_kind in enumerate(self.kinds)
            if piece_kind == kind
        }


def _last_or_default(values: list, default):
    return values[-1] if values else default


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: ints for varints, otherwise bytes."""
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        fields[field_number].append(value)
    return fields


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (message[pos] & 0x7F) << shift
        pos, shift = pos + 1, shift + 7
        if message[pos - 1] < 0x80:
            return value, pos
