"""Byte-aligned variable-length encoding of unsigned 32-bit integers, with separate control bytes.

Each value takes one to four little-endian data bytes. A control byte packs the lengths of four
values into two bits each, starting at the least significant bits (Lemire, Kurz and Rupp, "Stream
VByte: faster byte-oriented integer compression", 2018), so decoding is a branchless table lookup.
"""

from __future__ import annotations

import numpy as np

# Maps each control byte to a mask of the bytes that are stored, out of its four values' 16 bytes.
_STORED_BYTE_MASKS = np.array(
    [
        [byte <= control >> 2 * slot & 3 for slot in range(4) for byte in range(4)]
        for control in range(256)
    ]
)
# Control bytes processed per chunk, to bound working memory.
_CHUNK_SIZE = 1 << 15


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode ``values`` as control and data bytes, zero-padding to a multiple of four values."""
    controls, data = [], []
    for start in range(0, len(values), 4 * _CHUNK_SIZE):
        chunk = values[start : start + 4 * _CHUNK_SIZE].astype("<u4")
        groups = np.pad(chunk, (0, -len(chunk) % 4)).reshape(-1, 4)
        len_codes = sum((groups >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
        control = (
            len_codes[:, 0]
            | len_codes[:, 1] << 2
            | len_codes[:, 2] << 4
            | len_codes[:, 3] << 6
        )
        controls.append(control)
        data.append(
            np.compress(
                _STORED_BYTE_MASKS.take(control, axis=0).ravel(), groups.view(np.uint8)
            )
        )
    return b"".join(controls), b"".join(data)


def decode(
    controls: np.ndarray, data: np.ndarray, n_values: int, table: np.ndarray
) -> np.ndarray:
    """Decode the first ``n_values`` values and return ``table[value]`` for each."""
    result = np.empty(4 * len(controls), table.dtype)
    offset = 0
    for start in range(0, len(controls), _CHUNK_SIZE):
        byte_mask = _STORED_BYTE_MASKS.take(
            controls[start : start + _CHUNK_SIZE], axis=0
        )
        positions = np.flatnonzero(byte_mask)
        value_bytes = np.zeros(byte_mask.size, np.uint8)
        value_bytes[positions] = data[offset : offset + len(positions)]
        result[4 * start : 4 * (start + _CHUNK_SIZE)] = table.take(
            value_bytes.view("<u4")
        )
        offset += len(positions)
    return result[:n_values]
