"""Golomb coding for sorted sets of integers.

The divisor is a power of two, making this a Rice code. All remainders are stored first, followed
by the unary quotients, so that both can be decoded with vectorized operations.
"""

from __future__ import annotations

import math
import struct

import numpy as np

# Header fields: value count and remainder bit width.
_HEADER_FORMAT = "<IB"


def encode(values: np.ndarray) -> bytes:
    """Rice-encode the deltas of a non-empty, ascending array of non-negative integers."""
    deltas = np.diff(values, prepend=0)
    bit_width = round(math.log2(max(deltas.mean() * math.log(2), 1)))
    remainders = (deltas[:, None] >> np.arange(bit_width) & 1).astype(np.uint8)
    stop_positions = np.cumsum((deltas >> bit_width) + 1) - 1
    quotients = np.zeros(stop_positions[-1] + 1, np.uint8)
    quotients[stop_positions] = 1
    bits = np.concatenate([remainders.ravel(), quotients])
    return (
        struct.pack(_HEADER_FORMAT, len(values), bit_width)
        + np.packbits(bits).tobytes()
    )


def decode(encoded: bytes) -> np.ndarray:
    count, bit_width = struct.unpack_from(_HEADER_FORMAT, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    remainders = bits[: count * bit_width].reshape(count, bit_width) @ (
        1 << np.arange(bit_width)
    )
    quotients = np.diff(np.flatnonzero(bits[count * bit_width :]), prepend=-1) - 1
    return np.cumsum(quotients << bit_width | remainders)
