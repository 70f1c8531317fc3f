"""Compact binary encoding for arrays of mostly small integers, to reduce shuffle size."""

from __future__ import annotations

import numpy as np
import zstandard


def pack_integers(integers: np.ndarray) -> bytes:
    """Compress 64-bit integers with Zstandard, zigzag-encoded and byte-shuffled so leading zeros compress well."""
    zigzag = ((integers << 1) ^ (integers >> 63)).ravel()
    return zstandard.compress(zigzag.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack_integers(compressed: bytes) -> np.ndarray:
    """Decode the output of :func:`pack_integers` into a flat array of 64-bit integers."""
    zigzag = (
        np.frombuffer(zstandard.decompress(compressed), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view(np.uint64)
        .ravel()
    )
    return ((zigzag >> 1) ^ -(zigzag & 1)).view(np.int64)
