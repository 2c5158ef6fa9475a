"""Rice coding for integer arrays, using only slightly more bits per value than a typical value needs."""

from __future__ import annotations

import struct

import numpy as np

# Value count, minimum value, and remainder width (the number of low bits stored verbatim per value).
_HEADER = struct.Struct("<IqB")


def encode(values: np.ndarray) -> bytes:
    """Rice-encode one or more non-negative longs. Quotients are stored in unary, averaging at most three bits each."""
    min_value = int(values.min())
    values = (values - min_value).astype("<i8")
    width = max(int(values.mean()).bit_length() - 1, 0)
    remainder_bits = np.unpackbits(
        values.view(np.uint8).reshape(-1, 8), axis=1, count=width, bitorder="little"
    )
    stop_positions = np.cumsum((values >> width) + 1) - 1
    quotient_bits = np.zeros(stop_positions[-1] + 1, np.uint8)
    quotient_bits[stop_positions] = 1
    return (
        _HEADER.pack(len(values), min_value, width)
        + np.packbits(np.concatenate([remainder_bits.ravel(), quotient_bits])).tobytes()
    )


def decode(code: bytes) -> np.ndarray:
    """Decode the output of ``encode`` into the original longs."""
    count, min_value, width = _HEADER.unpack_from(code)
    bits = np.unpackbits(np.frombuffer(code, np.uint8, offset=_HEADER.size)).view(bool)
    remainder_bytes = np.zeros((count, 8), np.uint8)
    remainder_bytes[:, : -(-width // 8)] = np.packbits(
        bits[: count * width].reshape(count, width), axis=1, bitorder="little"
    )
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return (quotients << width) + remainder_bytes.view("<i8").ravel() + min_value
