"""Vectorised words of whole texts, shared by the text operators.

Texts arrive as Arrow string columns. Their UTF-8 bytes are hashed with NumPy in blocks of bounded
size, so no Python object is made per word. A word is a run of bytes other than space and 0x09-0x0D.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; a longer document forms a block of its own.
BLOCK_BYTES = 1 << 19

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D - 2  # odd, and 3 modulo 4, so that swapped bytes change the hash
_INVERSE = pow(_BASE, -1, 1 << 64)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _codes(fold: bool) -> np.ndarray:
    byte = np.arange(256, dtype=np.uint64)
    if fold:
        byte[65:91] += np.uint64(32)
    return mix((byte + np.uint64(1)) * _ODD)


EXACT, FOLDED = _codes(False), _codes(True)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls up to the usual block size."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, BLOCK_BYTES + 2), base, np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if n <= 4 * BLOCK_BYTES:
            _powers[base] = known
    return known[:n]


class RollingHash:
    """Hashes of any byte range of ``data`` from prefix sums; equal ranges have equal hashes."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = EXACT):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * powers(_BASE, len(data)), out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        value = (self.sums[ends] - self.sums[starts]) * powers(_INVERSE, len(self.sums))[starts]
        return mix(value + (ends - starts).astype(np.uint64) * _ODD)

    def every(self, length: int) -> np.ndarray:
        """Hashes of all ranges of ``length`` bytes, by their first byte."""
        if len(self.sums) <= length:
            return np.zeros(0, np.uint64)
        value = (self.sums[length:] - self.sums[:-length]) * powers(_INVERSE, len(self.sums))[:-length]
        return mix(value + np.uint64(length * int(_ODD) % (1 << 64)))


@dataclass
class Block:
    """Some consecutive documents: their rows, UTF-8 bytes and byte offsets (one more than rows)."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n(self) -> int:
        return len(self.offsets) - 1


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string column; a missing text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut record batches into blocks of whole documents with at most ``limit`` bytes each."""
    for batch in batches:
        data, offsets = text_buffers(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield Block(batch.slice(at, to - at), data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
            at = to


@dataclass
class Words:
    """The words of a block in order: hash, byte range and document row; ``first`` counts words before each document."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray
    first: np.ndarray


def words(block: Block, fold: bool = True, between: np.ndarray = IS_SPACE) -> Words:
    """All words of a block. ``fold`` hashes A-Z like a-z; ``between`` tells which bytes part words."""
    solid = ~between[block.data]
    edge = np.zeros(len(solid) + 1, bool)  # a document starts or ends here
    edge[block.offsets] = True
    begins, stops = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1] | edge[1:-1]
    stops[:-1] &= ~solid[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    first = np.searchsorted(starts, block.offsets)
    return Words(
        RollingHash(block.data, FOLDED if fold else EXACT)(starts, ends),
        starts,
        ends,
        np.repeat(np.arange(block.n), np.diff(first)),
        first,
    )


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words inside one document, and each document's first run.

    A document with fewer words, but at least one, has one run: all its words.
    """
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    starts = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(starts[-1]) + np.repeat(first[:-1] - starts[:-1], runs)
    left = np.repeat(first[1:], runs)
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    for k in range(size):
        out = (out + np.where(at + k < left, padded[at + k], np.uint64(0))) * np.uint64(0xD1342543DE82EF95)
        out ^= out >> np.uint64(29)
    return mix(out), starts
