"""Parse the vocabulary and settings from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Piece types, model types and field numbers from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5

SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model.

    `pieces`, `scores` and `types` are indexed by id. Pieces store `SPACE_MARK` as a plain space.
    """

    pieces: list[str]
    scores: np.ndarray
    types: np.ndarray
    merges_pairs: bool
    byte_fallback: bool
    dummy_prefix: bool
    squeeze_spaces: bool
    unknown_surface: str
    character_map: bytes

    @property
    def unknown_id(self) -> int:
        return int(np.flatnonzero(self.types == UNKNOWN)[0])


def parse_model(content: bytes) -> PieceModel:
    """Parse a unigram or BPE model. Raise `ValueError` if it uses unsupported features."""
    fields = list(_iter_protobuf_fields(content))
    entries = [
        dict(_iter_protobuf_fields(payload))
        for number, payload in fields
        if number == _PIECE
    ]
    trainer, normalizer, denormalizer = (
        dict(
            _iter_protobuf_fields(
                b"".join(payload for number, payload in fields if number == spec_number)
            )
        )
        for spec_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    model = PieceModel(
        pieces=[entry[_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries],
        scores=np.array([entry.get(_SCORE, 0.0) for entry in entries]),
        types=np.array([entry.get(_TYPE, NORMAL) for entry in entries]),
        merges_pairs=trainer.get(_MODEL_TYPE) == _BPE,
        byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
        dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
        squeeze_spaces=bool(normalizer.get(_SQUEEZE_SPACES, True)),
        unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        character_map=normalizer.get(_CHARACTER_MAP, b""),
    )
    unsupported = {
        "whole words or characters": trainer.get(_MODEL_TYPE, _UNIGRAM)
        not in (_UNIGRAM, _BPE),
        "a table that rewrites decoded text": denormalizer.get(_CHARACTER_MAP),
        "trailing space marks": trainer.get(_SPACE_AS_SUFFIX),
        "unescaped spaces": not normalizer.get(_ESCAPE_SPACES, True),
        "user-defined or unused pieces": set(model.types)
        - {NORMAL, UNKNOWN, CONTROL, BYTE},
        "pieces that span words": any(
            " " in piece.lstrip(" ") for piece in model.pieces
        ),
    }
    if violations := [feature for feature, used in unsupported.items() if used]:
        raise ValueError(f"models with {' or '.join(violations)} are not supported")
    return model


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield `(field_number, value)` for each varint, float or bytes field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        elif wire_type == 2:
            size, offset = _read_varint(message, offset)
            value = message[offset : offset + size]
            offset = offset + size
        elif wire_type == 5:
            value = struct.unpack_from("<f", message, offset)[0]
            offset = offset + 4
        else:
            raise ValueError("this is not a SentencePiece model")
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] >= 128:
        value = value | (message[offset] - 128) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
