"""Words of Arrow text columns as hashed numpy arrays, without a Python loop over words.

A batch's texts are handled as one byte buffer in chunks of bounded size, so a
task's memory does not depend on the batch. Hashes are 64-bit and the same in
every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: The same and all ASCII punctuation.
SPACES_AND_MARKS = SPACES.copy()
SPACES_AND_MARKS[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Chunk:
    """Rows ``first`` to ``first + rows`` of a batch: their bytes and each row's bounds in them."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Hash, first and end byte of each word; ``bounds`` are the words' bounds by row."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Whole rows of a text column, up to ``chunk_bytes`` at once (a longer row comes alone). Null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, values = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1
        end = min(max(end, first + 1), len(column))
        bounds = offsets[first:end + 1]
        yield Chunk(first, data[bounds[0]:bounds[-1]], bounds - bounds[0])
        first = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return of(_BASE), of(pow(_BASE, -1, 2**64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes in each span: a polynomial over random byte codes, from prefix sums."""
    size = 1 << max(int(len(data)).bit_length(), 21)
    power, inverse = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * power[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def words(chunk: Chunk, separators: np.ndarray = SPACES, lower: bool = True) -> Words:
    """The words of a chunk; ``lower`` hashes A-Z as a-z."""
    n = len(chunk.data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~separators[chunk.data]
    cut = np.zeros(n + 1, bool)
    cut[chunk.bounds] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    data = _LOWER[chunk.data] if lower else chunk.data
    return Words(span_hashes(data, starts, ends), starts, ends, np.searchsorted(starts, chunk.bounds))


def shingles(found: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words and their bounds by row; a shorter row is one run of all its words."""
    h, bounds = found.hashes, found.bounds
    counts = np.diff(bounds)
    runs = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], runs)
    ends = np.repeat(bounds[1:], runs)
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate([h, np.zeros(length, np.uint64)])
    for k in range(length):
        out = mix(out * np.uint64(31) + np.where(at + k < ends, padded[at + k], np.uint64(0)))
    return out, out_bounds
