"""Parse the SentencePiece model settings needed for encoding with offsets."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

# Field numbers and enum values from sentencepiece_model.proto.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4
_SPACE_AS_SUFFIX = 24
_CHARACTER_MAP = 2
_ADD_DUMMY_SPACE = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5

# Later protobuf fields override earlier ones, so appending these bytes to a model disables all normalisation.
_DISABLED_NORMALIZER_SPEC = bytes(
    [
        _CHARACTER_MAP << 3 | 2,
        0,
        _ADD_DUMMY_SPACE << 3,
        0,
        _SQUEEZE_SPACES << 3,
        0,
        _ESCAPE_SPACES << 3,
        0,
    ]
)
WITHOUT_NORMALISATION = (
    bytes([_NORMALIZER_SPEC << 3 | 2, len(_DISABLED_NORMALIZER_SPEC)])
    + _DISABLED_NORMALIZER_SPEC
)


@dataclass(frozen=True)
class ModelSettings:
    """``verbatim`` are the user-defined pieces, which normalisation leaves alone."""

    pieces: list[bytes]
    verbatim: list[bytes]
    character_map: bytes
    add_dummy_space: bool
    space_as_suffix: bool
    squeeze_spaces: bool
    escape_spaces: bool

    @classmethod
    def of(cls, model: bytes) -> Self:
        pieces = []
        specs = {_TRAINER_SPEC: {}, _NORMALIZER_SPEC: {}}
        for field_number, value in _iter_protobuf_fields(model):
            if field_number == _PIECES:
                pieces.append(dict(_iter_protobuf_fields(value)))
            elif field_number in specs:
                specs[field_number].update(_iter_protobuf_fields(value))
        trainer_spec = specs[_TRAINER_SPEC]
        normalizer_spec = specs[_NORMALIZER_SPEC]
        return cls(
            pieces=[piece[_PIECE_TEXT] for piece in pieces],
            verbatim=[
                piece[_PIECE_TEXT]
                for piece in pieces
                if piece.get(_PIECE_TYPE) == _USER_DEFINED
            ],
            character_map=normalizer_spec.get(_CHARACTER_MAP, b""),
            add_dummy_space=bool(normalizer_spec.get(_ADD_DUMMY_SPACE, True)),
            space_as_suffix=bool(trainer_spec.get(_SPACE_AS_SUFFIX, False)),
            squeeze_spaces=bool(normalizer_spec.get(_SQUEEZE_SPACES, True)),
            escape_spaces=bool(normalizer_spec.get(_ESCAPE_SPACES, True)),
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a serialised protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            length, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, offset)
            )
            value = message[offset : offset + length]
            offset = offset + length
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
