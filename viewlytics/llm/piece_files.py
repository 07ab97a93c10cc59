"""Parser for SentencePiece model files, which are Protocol Buffers messages."""

import os
import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np

from viewlytics.llm.pieces import SPACE_MARK, PieceModel

# Field numbers and enum values from the public SentencePiece protobuf schema.
_PIECES, _TRAINING, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_MODEL_TYPE = 3
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_BPE = 2
_CHARACTER_MAP = 2
_ADDS_PREFIX = 3
_SQUEEZES_SPACES = 4


def load_piece_model(
    model_file: str | Path, model_dir: str | None = None
) -> PieceModel:
    """Load a model, resolving relative paths against ``model_dir`` (default ``$TOKENIZER_DIR``).

    Raises ``ValueError`` if encoding with the model would differ from the sentencepiece library.
    """
    path = Path(model_dir or os.environ.get("TOKENIZER_DIR", ""), model_file)
    model_fields = list(_fields(path.read_bytes()))
    entries = [
        dict(_fields(value)) for number, value in model_fields if number == _PIECES
    ]
    trainer_spec, normalizer_spec = (
        dict(
            _fields(
                b"".join(
                    value for number, value in model_fields if number == spec_field
                )
            )
        )
        for spec_field in (_TRAINING, _NORMALIZER)
    )
    special_surfaces = {
        _UNKNOWN: trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
        _CONTROL: b"",
    }
    pieces = {}
    byte_ids = np.zeros(256, np.int32)
    surfaces = []
    for piece_id, entry in enumerate(entries):
        piece, kind = entry[_TEXT].decode().replace(SPACE_MARK, " "), entry.get(
            _KIND, _NORMAL
        )
        if kind == _NORMAL:
            pieces[piece] = piece_id
            surfaces.append(piece.encode())
        elif kind == _BYTE:
            value = int(piece.strip("<>"), 16)
            byte_ids[value] = piece_id
            surfaces.append(bytes([value]))
        else:
            surfaces.append(special_surfaces.get(kind))

    unsupported = {
        "is not a BPE model": trainer_spec.get(_MODEL_TYPE) != _BPE,
        "has no byte fallback": not trainer_spec.get(_BYTE_FALLBACK),
        "normalizes its input": normalizer_spec.get(_CHARACTER_MAP)
        or normalizer_spec.get(_SQUEEZES_SPACES, True),
        "has user-defined or unused pieces": None in surfaces,
        "has pieces that span words": any(" " in piece.lstrip(" ") for piece in pieces),
        "has pieces of unknown letters": not set("".join(pieces)) <= pieces.keys(),
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(f"{path} is not supported: it {' and '.join(reasons)}")
    scores = np.array(
        [struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries]
    )
    return PieceModel(
        pieces,
        scores,
        byte_ids,
        surfaces,
        bool(normalizer_spec.get(_ADDS_PREFIX, True)),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each field in a protobuf message."""
    pos = 0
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
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] >= 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
