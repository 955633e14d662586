"""Texts as one byte stream of words, for vectorised work inside Arrow batches.

A stream holds the words of every text separated by one space, each text closed by a newline.
Words are maximal runs of bytes other than ASCII white space, so neither separator occurs in
them. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACE, END = 0x20, 0x0A
#: Text bytes handled in one vectorised step; one longer text is a step of its own.
STEP_BYTES = 2_000_000
_BASE = 0x9E3779B97F4A7C15


def byte_values(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null becomes empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def steps(texts: list[bytes], step_bytes: int = STEP_BYTES) -> Iterator[list[bytes]]:
    """Consecutive runs of whole texts with about ``step_bytes`` in each."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > step_bytes:
            yield texts[start:i]
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield texts[start:]


def stream(texts: list[bytes], lower: bool = True) -> np.ndarray:
    """The word stream of ``texts`` as uint8; ``lower`` lower-cases A to Z."""
    joined = b"\n".join([b" ".join((t.lower() if lower else t).split()) for t in texts]) + b"\n"
    return np.frombuffer(joined, dtype=np.uint8)


def words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word of a stream."""
    closed = np.flatnonzero((data == SPACE) | (data == END))
    start = np.empty_like(closed)
    start[0] = 0
    start[1:] = closed[:-1] + 1
    ended = data[closed] == END
    text = np.cumsum(ended) - ended
    real = closed > start
    return start[real], closed[real], text[real]


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to ``size`` of the hash base and of its inverse, modulo 2**64."""
    def upto(base: int) -> np.ndarray:
        factors = np.full(size + 1, base, dtype=np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    return upto(_BASE), upto(pow(_BASE, -1, 2**64))


class SpanHashes:
    """64-bit hashes of any spans of a stream: equal bytes have equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray):
        weights, self._shift = _powers(max(1 << 20, 1 << max(len(data), 1).bit_length()))
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * weights[: len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (self._sums[end] - self._sums[start]) * self._shift[start]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(29))
