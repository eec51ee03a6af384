"""Helpers for numpy arrays that travel through Spark as bytes."""

from __future__ import annotations

import numpy as np


def pack(codes: np.ndarray) -> bytes:
    """Numbers below 2**32 as compressed byte planes, for arrays whose high bytes are mostly zero."""
    import zstandard

    planes = np.ascontiguousarray(codes.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(packed: bytes) -> np.ndarray:
    import zstandard

    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def places(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The whole numbers from start to start + length, one run after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(int(ends[-1]) if len(ends) else 0)


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices values[start:start + length], one after the other."""
    return values[places(starts, lengths)]
