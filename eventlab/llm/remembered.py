"""Token ids of text pieces, remembered between texts in bounded memory."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Sequence
from itertools import filterfalse

import numpy as np

#: Bytes remembered at most, in two generations; about what a piece costs beside its own bytes.
REMEMBERED_BYTES = 128 << 20
PIECE_BYTES = 220


class _Generation(dict):
    """Number of each piece, with the ids of all pieces in a row."""

    def __init__(self, find: Callable[[str], Sequence[int]]):
        self.find, self.bytes = find, 0
        self.starts, self.counts, self.ids = array("q"), array("q"), array("i")

    def __missing__(self, piece: str) -> int:
        ids = self.find(piece)
        at = self[piece] = len(self.starts)
        self.starts.append(len(self.ids))
        self.counts.append(len(ids))
        self.ids.extend(ids)
        self.bytes += PIECE_BYTES + len(piece) + 4 * len(ids)
        return at

    def add(self, pieces: list[str], ids: np.ndarray, counts: np.ndarray) -> None:
        """Take in new pieces, given the ids of all in a row and how many each has."""
        self.update(zip(pieces, range(len(self.starts), len(self.starts) + len(pieces))))
        self.starts.frombytes((len(self.ids) + np.cumsum(counts) - counts).astype(np.int64).tobytes())
        self.counts.frombytes(counts.astype(np.int64).tobytes())
        self.ids.frombytes(ids.astype(np.int32).tobytes())
        self.bytes += PIECE_BYTES * len(pieces) + sum(map(len, pieces)) + 4 * len(ids)


class RememberedPieces:
    """Encodes pieces with a given function, each only once while it is in use.

    When half of the memory is full, the pieces not asked for since the last
    such time are forgotten.  Speed depends on what is remembered, results do not.

    ``encode_many`` may encode some of the new pieces faster together: it takes a
    list of pieces and returns those it encoded, their ids in a row and their counts.
    """

    def __init__(self, encode: Callable[[str], Sequence[int]], most_bytes: int = REMEMBERED_BYTES,
                 encode_many: Callable[[list[str]], tuple[list[str], np.ndarray, np.ndarray]] | None = None):
        self.encode, self.most_bytes, self.encode_many = encode, most_bytes, encode_many
        self.earlier, self.current = _Generation(encode), _Generation(self._find)

    def _find(self, piece: str) -> Sequence[int]:
        at = self.earlier.get(piece)
        if at is None:
            return self.encode(piece)
        start = self.earlier.starts[at]
        return self.earlier.ids[start : start + self.earlier.counts[at]]

    def ids(self, texts: Iterable[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each given as its pieces, in a row; and each text's offsets in them."""
        if self.current.bytes > self.most_bytes // 2:
            self.earlier, self.current = self.current, _Generation(self._find)
        known, used, bounds = self.current, array("q"), [0]
        if self.encode_many:
            texts = list(texts)
            new = filterfalse(self.earlier.__contains__, filterfalse(known.__contains__, set().union(*texts)))
            known.add(*self.encode_many(list(new)))
        for pieces in texts:
            used.extend(map(known.__getitem__, pieces))
            bounds.append(len(used))
        if not used:
            return np.empty(0, dtype=np.int32), np.array(bounds, dtype=np.int64)
        at = np.frombuffer(used, dtype=np.int64)
        counts = np.frombuffer(known.counts, dtype=np.int64)[at]
        ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        spots = np.arange(ends[-1]) + np.repeat(np.frombuffer(known.starts, dtype=np.int64)[at] - ends[:-1], counts)
        return np.frombuffer(known.ids, dtype=np.int32)[spots] if known.ids else np.empty(0, dtype=np.int32), ends[bounds]
