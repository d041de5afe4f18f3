"""Per-batch frame checking and record decoding for ``mapInArrow``.

A frame is an 8-byte little-endian data length, the masked CRC-32C of
those 8 bytes, the data, and the masked CRC-32C of the data.  Checks run
on whole Arrow batches: the length and both checksums are computed with
NumPy across every frame of the batch; only the protocol-buffer decode of
each intact record is a per-record loop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from .crc32c import crc32c_ranges, mask
from .example import decode_with_offsets

FRAME_OK = "ok"
FRAME_CUT = "cut"
FRAME_CHECKSUM = "checksum"
ERR_FRAME = "frame"

HEADER_BYTES = 12
OVERHEAD_BYTES = 16

# Columns the checker adds, as a Spark DDL fragment.
CHECK_FIELDS = "status string, n_bytes bigint"
# Columns the decoder adds after the check columns.
DECODE_FIELDS = (
    "error string, label float, payload_bytes int, marker_offset int, floats array<float>"
)


def _binary_parts(arr: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(data buffer, start offsets, lengths) of a binary Arrow array."""
    if isinstance(arr, pa.ChunkedArray):
        arr = pa.concat_arrays(arr.chunks)
    if arr.type != pa.large_binary():
        arr = arr.cast(pa.large_binary())
    offsets = np.frombuffer(arr.buffers()[1], dtype=np.int64)[arr.offset : arr.offset + len(arr) + 1]
    data = arr.buffers()[2]
    buf = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return buf, offsets[:-1], np.diff(offsets)


def check_frames(frames: pa.Array, intact: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Classify every frame of a batch; ``intact`` frames are known to pass
    their checksums, which are then not computed again.

    Returns ``(status, n_bytes, data_start, buf)``: status per frame ('ok',
    'cut' or 'checksum'), the stated data length (-1 when the header itself
    is cut), where each frame's data starts in ``buf``, and the buffer.
    """
    buf, starts, lengths = _binary_parts(frames)
    n = len(starts)
    status = np.full(n, FRAME_OK, dtype=object)
    stated = np.full(n, -1, dtype=np.int64)
    has_header = lengths >= HEADER_BYTES
    if has_header.any():
        idx = np.nonzero(has_header)[0]
        hdr = buf[starts[idx][:, None] + np.arange(HEADER_BYTES)[None, :]]
        length64 = hdr[:, :8].copy().view("<u8").ravel()
        header_crc = hdr[:, 8:12].copy().view("<u4").ravel()
        room = (lengths[idx] - OVERHEAD_BYTES).astype(np.int64)
        fits = (room >= 0) & (length64 <= np.maximum(room, 0).astype(np.uint64))
        stated[idx] = np.where(length64 <= np.uint64(2**62), length64, 2**62).astype(np.int64)
        status[idx[~fits]] = FRAME_CUT
        whole = idx[fits]
        if len(whole) and not intact:
            head_ok = mask(crc32c_ranges(buf, starts[whole], np.full(len(whole), 8))) == header_crc[fits]
            dlen = stated[whole]
            dstart = starts[whole] + HEADER_BYTES
            data_ok = mask(crc32c_ranges(buf, dstart, dlen)) == _u32_at(buf, dstart + dlen)
            status[whole[~(head_ok & data_ok)]] = FRAME_CHECKSUM
    status[~has_header] = FRAME_CUT
    return status, stated, starts + HEADER_BYTES, buf


def _u32_at(buf: np.ndarray, pos: np.ndarray) -> np.ndarray:
    b = buf[pos[:, None] + np.arange(4)[None, :]].astype(np.uint32)
    return b[:, 0] | (b[:, 1] << 8) | (b[:, 2] << 16) | (b[:, 3] << 24)


def _float_list_array(blocks: list) -> pa.Array:
    """Arrow list<float> from little-endian float32 byte blocks (None -> null)."""
    sizes = np.array([0 if b is None else len(b) // 4 for b in blocks], dtype=np.int32)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    parts = [np.asarray(b, dtype=np.uint8) for b in blocks if b is not None and len(b)]
    flat = np.concatenate(parts).view("<f4") if parts else np.zeros(0, dtype=np.float32)
    valid = np.array([b is not None for b in blocks], dtype=bool)
    return pa.ListArray.from_arrays(
        pa.array(offsets, type=pa.int32()), pa.array(flat, type=pa.float32()), mask=pa.array(~valid)
    )


def check_batches(
    batches: Iterator[pa.RecordBatch], keep: list[str], frame_col: str = "frame",
    decode: bool = False, digest: bool = False, intact: bool = False,
) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: pass ``keep`` columns through and add check
    (and optionally decode, or content digest) columns for each frame."""
    for batch in batches:
        frames = batch.column(frame_col)
        status, stated, data_start, buf = check_frames(frames, intact)
        cols = [batch.column(c) for c in keep]
        names = list(keep)
        n_bytes = pa.array(stated, type=pa.int64(), mask=stated < 0)
        cols += [pa.array(status.tolist(), type=pa.string()), n_bytes]
        names += ["status", "n_bytes"]
        if decode:
            cols += _decode_columns(buf, data_start, stated, status)
            names += ["error", "label", "payload_bytes", "marker_offset", "floats"]
        if digest:
            cols.append(_digests(buf, data_start, stated, status))
            names.append("digest")
        yield pa.RecordBatch.from_arrays(cols, names=names)


def _digests(buf, data_start, stated, status) -> pa.Array:
    """SHA-256 of the data of every intact frame (null otherwise)."""
    import hashlib

    raw = buf.tobytes() if len(buf) else b""
    out = []
    for i in range(len(status)):
        if status[i] == FRAME_OK:
            a = int(data_start[i])
            out.append(hashlib.sha256(raw[a : a + int(stated[i])]).digest())
        else:
            out.append(None)
    return pa.array(out, type=pa.binary())


def _decode_columns(buf, data_start, stated, status) -> list[pa.Array]:
    """Decode every intact frame of a batch.

    Records of one length usually share one layout.  The first record of
    each length that decodes cleanly serves as a template: every record
    whose bytes equal it everywhere except the label value and the float
    block decodes to those two slices (neither can change how the message
    parses or where the first marker lies), read with NumPy.  Any other
    record goes through the full decoder.
    """
    n = len(status)
    errors: list = [ERR_FRAME] * n
    labels = np.zeros(n, dtype=np.float32)
    label_ok = np.zeros(n, dtype=bool)
    payload: list = [None] * n
    marker: list = [None] * n
    blocks: list = [None] * n
    raw = buf.tobytes() if len(buf) else b""
    intact = np.nonzero(status == FRAME_OK)[0]
    lengths = stated[intact]
    for length in np.unique(lengths):
        rows = intact[lengths == length]
        rest = rows
        first = int(rows[0])
        a0 = int(data_start[first])
        t = decode_with_offsets(raw[a0 : a0 + int(length)])
        if t[0] is None and len(rows) > 1:
            label_off, block_off = t[5], t[6]
            mat = buf[data_start[rows][:, None] + np.arange(int(length), dtype=np.int64)[None, :]]
            fixed = np.ones(int(length), dtype=bool)
            fixed[label_off : label_off + 4] = False
            fixed[block_off : block_off + 112] = False
            same = (mat[:, fixed] == mat[0, fixed][None, :]).all(axis=1)
            hit = rows[same]
            labels[hit] = np.ascontiguousarray(mat[same][:, label_off : label_off + 4]).view("<f4").ravel()
            label_ok[hit] = True
            block_mat = np.ascontiguousarray(mat[same][:, block_off : block_off + 112])
            for j, i in enumerate(hit.tolist()):
                errors[i] = None
                payload[i] = t[2]
                marker[i] = t[3]
                blocks[i] = block_mat[j]
            rest = rows[~same]
        for i in rest.tolist():
            a = int(data_start[i])
            err, label, pbytes, moff, block = decode_with_offsets(raw[a : a + int(stated[i])])[:5]
            errors[i] = err
            if label is not None:
                labels[i] = label
                label_ok[i] = True
            payload[i] = pbytes
            marker[i] = moff
            blocks[i] = None if block is None else np.frombuffer(block[: len(block) - len(block) % 4], dtype=np.uint8)
    return [
        pa.array(errors, type=pa.string()),
        pa.array(labels, type=pa.float32(), mask=~label_ok),
        pa.array(payload, type=pa.int32()),
        pa.array(marker, type=pa.int32()),
        _float_list_array(blocks),
    ]
