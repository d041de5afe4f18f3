"""CRC-32C (Castagnoli) over many byte ranges at once, vectorized with NumPy.

Framed record files protect each length header and each record with a
masked CRC-32C.  Python's ``zlib.crc32`` uses a different polynomial, so
the checksum is computed here with a lookup table, one byte position at a
time across a whole batch of records.
"""

from __future__ import annotations

import numpy as np

_POLY = 0x82F63B78  # reflected Castagnoli polynomial
_MASK_DELTA = 0xA282EAD8


def _make_table() -> np.ndarray:
    table = np.zeros(256, dtype=np.uint32)
    for i in range(256):
        crc = i
        for _ in range(8):
            crc = (crc >> 1) ^ _POLY if crc & 1 else crc >> 1
        table[i] = crc
    return table


_TABLE = _make_table()


def crc32c_ranges(buf: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32C of ``buf[starts[i] : starts[i] + lengths[i]]`` for every i.

    Ranges of equal length are gathered into one 2-D block and processed a
    column at a time, so the Python loop runs once per byte position, not
    once per byte.
    """
    n = len(starts)
    out = np.empty(n, dtype=np.uint32)
    if n == 0:
        return out
    starts = np.asarray(starts, dtype=np.int64)
    lengths = np.asarray(lengths, dtype=np.int64)
    for length in np.unique(lengths):
        idx = np.nonzero(lengths == length)[0]
        crc = np.full(len(idx), 0xFFFFFFFF, dtype=np.uint32)
        if length > 0:
            block = buf[starts[idx][:, None] + np.arange(length, dtype=np.int64)[None, :]]
            for j in range(int(length)):
                crc = _TABLE[(crc ^ block[:, j]) & 0xFF] ^ (crc >> np.uint32(8))
        out[idx] = crc ^ np.uint32(0xFFFFFFFF)
    return out


def mask(crc: np.ndarray) -> np.ndarray:
    """The record-file mask: rotate right by 15 bits, add a constant mod 2**32."""
    crc = crc.astype(np.uint64)
    rotated = ((crc >> np.uint64(15)) | (crc << np.uint64(17))) & np.uint64(0xFFFFFFFF)
    return ((rotated + np.uint64(_MASK_DELTA)) & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def masked_crc32c(data: bytes) -> int:
    """Masked CRC-32C of one byte string (used when writing files)."""
    buf = np.frombuffer(data, dtype=np.uint8)
    crc = crc32c_ranges(buf, np.array([0]), np.array([len(data)]))
    return int(mask(crc)[0])
