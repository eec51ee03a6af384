"""Words of many texts at once, as numpy arrays.

A word is a maximal run of bytes other than ASCII white space, with A-Z read as a-z.
Working on the bytes of a whole Arrow column avoids a Python object per word: word
borders come from comparing neighbouring bytes, and every word's 64-bit hash from one
running sum over the bytes (a polynomial hash with an invertible base).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256))
LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])
BYTE_VALUE = np.random.default_rng(20).integers(0, 2**64, 256, np.uint64)[LOWER]
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
SLICE_BYTES = 250_000  # a slice takes about a hundred times as much memory


@dataclass
class Words:
    """Words of some consecutive texts; word i belongs to text t if first[t] <= i < first[t + 1]."""

    data: np.ndarray  # bytes of the texts, one after the other
    text_starts: np.ndarray  # byte offsets, with the end of the last text
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    sums: np.ndarray  # running polynomial sums over the bytes

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of any byte spans; equal bytes (apart from A-Z and a-z) give equal hashes."""
        return span_hashes(self.sums, starts, ends)


_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if n <= 2 * SLICE_BYTES:  # what a single very long text needs is not kept
            _powers[base] = known
    return known


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads all bits of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes = (sums[ends] - sums[starts]) * _powers_of(INVERSE, len(sums))[starts]
    return mix(hashes + (ends - starts).astype(np.uint64))


def core_spans(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words without signs and digits around their letters; words
    without letters stay as they are."""
    letters = np.concatenate([np.flatnonzero(LETTER[words.data]), [len(words.data)]])
    from_letter = np.searchsorted(letters, words.starts)
    to_letter = np.searchsorted(letters, words.ends) - 1
    has_letter = to_letter >= from_letter
    return (np.where(has_letter, letters[from_letter], words.starts), np.where(has_letter, letters[to_letter] + 1, words.ends))


def find_words(data: np.ndarray, text_starts: np.ndarray) -> Words:
    n = len(data)
    inside = ~SPACE[data]
    border = np.zeros(n + 1, bool)
    border[text_starts] = True
    starts = np.flatnonzero(inside & (border[:-1] | ~np.concatenate([[False], inside[:-1]])))
    ends = np.flatnonzero(inside & (border[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTE_VALUE[data] * _powers_of(BASE, n)[:n], out=sums[1:])
    return Words(data, text_starts, starts, ends, np.searchsorted(starts, text_starts), span_hashes(sums, starts, ends), sums)


def word_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, Words]]:
    """(from, to, words) for runs of texts of about ``slice_bytes``; a longer text comes
    alone. Null texts are empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    if not len(texts):
        return
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + slice_bytes, "right")) - 1)
        part = offsets[start:stop + 1]
        yield start, stop, find_words(data[part[0]:part[-1]], part - part[0])
        start = stop
