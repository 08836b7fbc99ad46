"""Read and override the normalisation settings in a SentencePiece model file (a protobuf message)."""

from collections.abc import Iterator
from dataclasses import dataclass

# Field numbers and enum values from the published model schema.
_PIECE, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4
_WHITESPACE_AS_SUFFIX = 24
_CHARACTER_MAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5

# Protobuf wire types, and the byte sizes of the fixed-width types.
_VARINT, _SIZED = 0, 2
_FIXED_SIZES = {1: 8, 5: 4}


@dataclass(frozen=True)
class NormalizationRules:
    """A model's normalisation settings. ``protected`` lists user-defined symbols exempt from the character map."""

    character_map: bytes
    protected: tuple[bytes, ...]
    add_space: bool
    space_goes_last: bool
    squeeze_spaces: bool
    escape_spaces: bool


def normalization_rules(model: bytes) -> NormalizationRules:
    """Parse the normalisation rules from a serialized model."""
    fields = list(_iter_fields(model))
    trainer_spec, normalizer_spec = (
        dict(
            _iter_fields(
                b"".join(
                    value
                    for field_number, value in fields
                    if field_number == spec_field
                )
            )
        )
        for spec_field in (_TRAINER_SPEC, _NORMALIZER_SPEC)
    )
    pieces = (
        dict(_iter_fields(value))
        for field_number, value in fields
        if field_number == _PIECE
    )
    return NormalizationRules(
        character_map=normalizer_spec.get(_CHARACTER_MAP, b""),
        protected=tuple(
            piece[_PIECE_TEXT]
            for piece in pieces
            if piece.get(_PIECE_TYPE) == _USER_DEFINED
        ),
        add_space=bool(normalizer_spec.get(_ADD_DUMMY_PREFIX, True)),
        space_goes_last=bool(trainer_spec.get(_WHITESPACE_AS_SUFFIX, False)),
        squeeze_spaces=bool(normalizer_spec.get(_REMOVE_EXTRA_WHITESPACES, True)),
        escape_spaces=bool(normalizer_spec.get(_ESCAPE_WHITESPACES, True)),
    )


def without_normalization(model: bytes) -> bytes:
    """Return the model with normalisation disabled, for text that is already normalised.

    The overrides are appended, since later protobuf fields take precedence over earlier ones.
    """
    flag_fields = (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACES, _ESCAPE_WHITESPACES)
    tags = [
        _CHARACTER_MAP << 3 | _SIZED,
        *(field_number << 3 | _VARINT for field_number in flag_fields),
    ]
    overrides = b"".join(bytes([tag, 0]) for tag in tags)
    return model + bytes([_NORMALIZER_SPEC << 3 | _SIZED, len(overrides)]) + overrides


def _iter_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, position = _read_varint(message, position)
        else:
            size, position = (
                _read_varint(message, position)
                if wire_type == _SIZED
                else (_FIXED_SIZES[wire_type], position)
            )
            value = message[position : position + size]
            position = position + size
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value |= (message[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | message[position] << shift, position + 1
