"""Words of many documents at once, as arrays of 64-bit hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return.  Every function works on one slice of an
Arrow text column; NumPy does the work, so cost is a few nanoseconds a byte
and memory is bounded by the slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_WORD_BASE = 0xD6E8FEB86659FD93
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Bytes between terms: ASCII that is neither letter nor digit.
NOT_IN_TERMS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _powers(base: int, n: int, cache: dict[int, np.ndarray] = {}) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; grown on demand and kept."""
    known = cache.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, SLICE_BYTES + 4096), base, dtype=np.uint64)
        factors[0] = 1
        known = cache[base] = np.multiply.accumulate(factors)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _range_hashes(values: np.ndarray, base: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for every range, equal for equal contents."""
    sums = np.empty(len(values) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum(values * _powers(base, len(values)), out=sums[1:])
    inverse = pow(base, -1, 1 << 64)
    found = (sums[ends] - sums[starts]) * _powers(inverse, len(values) + 1)[starts]
    return mix(found + (ends - starts).astype(np.uint64))


@dataclass
class WordSlice:
    """The words of consecutive documents.

    ``bounds[d]:bounds[d + 1]`` are the words of document ``d``; ``starts``
    and ``ends`` are byte positions in ``data``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def docs(self) -> np.ndarray:
        """The document of every word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def windows(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``k`` words inside one document."""
        n = len(self.hashes)
        if n < k:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
        docs = self.docs()
        first = np.flatnonzero(docs[: n - k + 1] == docs[k - 1 :])
        return first, _range_hashes(self.hashes, _WORD_BASE, first, first + k)

    def whole(self, docs: np.ndarray) -> np.ndarray:
        """Hash of each given document's whole word sequence."""
        return _range_hashes(self.hashes, _WORD_BASE, self.bounds[docs], self.bounds[docs + 1])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and each text's offsets in them; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.empty(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut documents into consecutive groups of about ``limit`` bytes; a longer
    document forms a group of its own."""
    at = 0
    while at < len(offsets) - 1:
        end = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
        end = max(at + 1, end)
        yield at, end
        at = end


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False, separator: np.ndarray = _SEPARATOR) -> WordSlice:
    """Find and hash the words of the documents that ``offsets`` delimit in ``data``.
    ``separator`` tells for each byte value whether it stands between words."""
    data = data[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(separator[data], out=inside[:-1])
    edge = np.empty(len(data) + 1, dtype=bool)  # a new run may begin here
    edge[0] = True
    np.logical_not(inside[:-1], out=edge[1:])
    edge[offsets] = True
    starts = np.flatnonzero(inside & edge)
    after = ~inside
    after[offsets] = True
    ends = np.flatnonzero(after[1:] & inside[:-1]) + 1
    hashes = _range_hashes(data.astype(np.uint64) + np.uint64(1), _BASE, starts, ends)
    return WordSlice(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def word_slices(column: pa.Array, lower: bool = False, separator: np.ndarray = _SEPARATOR) -> Iterator[tuple[int, int, WordSlice]]:
    """The words of a text column, a bounded slice of documents at a time:
    (first document, end document, words)."""
    data, offsets = text_bytes(column)
    for at, end in slices(offsets):
        yield at, end, split_words(data, offsets[at : end + 1], lower, separator)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    span, out = 1, values
    while span * 2 <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    rest = width - span
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out
