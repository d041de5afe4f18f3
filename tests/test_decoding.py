"""Frame checks, Example decoding and the file reader on small made-up
records, including damaged ones (all content here is invented for the test)."""

from __future__ import annotations

import random
import struct

import numpy as np
import pyarrow as pa
import pytest

from eventlab.functions.crc32c import crc32c_ranges, masked_crc32c
from eventlab.functions.frames import check_frames

HEADER = bytes.fromhex("080112041202081c")


def varint(n: int) -> bytes:
    out = b""
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out += bytes([b | 0x80])
        else:
            return out + bytes([b])


def ld(field: int, payload: bytes) -> bytes:
    return varint(field << 3 | 2) + varint(len(payload)) + payload


def example(entries: list[tuple[str, bytes]]) -> bytes:
    """Serialized Example from (key, Feature bytes) pairs, in the given order."""
    feats = b"".join(ld(1, ld(1, k.encode()) + ld(2, v)) for k, v in entries)
    return ld(1, feats)


def float_feature(values, packed=True) -> bytes:
    if packed:
        return ld(2, ld(1, struct.pack(f"<{len(values)}f", *values)))
    return ld(2, b"".join(varint(1 << 3 | 5) + struct.pack("<f", v) for v in values))


def bytes_feature(payload: bytes) -> bytes:
    return ld(1, ld(1, payload))


FLOATS = [float(i) / 4 for i in range(28)]


def payload(floats=FLOATS, header=HEADER, extra=b"") -> bytes:
    return header + b"\x22\x70" + struct.pack("<28f", *floats) + extra


def good(label=1.0, **kw) -> bytes:
    return example([("label", float_feature([label])), ("features", bytes_feature(payload(**kw)))])


def frame(data: bytes) -> bytes:
    n = struct.pack("<Q", len(data))
    return n + struct.pack("<I", masked_crc32c(n)) + data + struct.pack("<I", masked_crc32c(data))


def test_crc32c_check_value():
    buf = np.frombuffer(b"123456789", dtype=np.uint8)
    assert crc32c_ranges(buf, np.array([0]), np.array([9]))[0] == 0xE3069283


def test_check_frames_statuses():
    ok = frame(good())
    bad_crc = ok[:-1] + bytes([ok[-1] ^ 1])
    cut = ok[:-3]
    status, n, _, _ = check_frames(pa.array([ok, bad_crc, cut, b"\x01\x02"], type=pa.binary()))
    assert list(status) == ["ok", "checksum", "cut", "cut"]
    assert n[0] == len(good())


def _corrupt_data(fr: bytes) -> bytes:
    return fr[:-1] + bytes([fr[-1] ^ 0xFF])


def _corrupt_header(fr: bytes) -> bytes:
    return fr[:9] + bytes([fr[9] ^ 0xFF]) + fr[10:]


def _files(tmp_path):
    """Made-up shard files: clean, a bad data checksum, a bad header, a cut tail, empty."""
    frames = [frame(good(label=float(i % 2), extra=b"\x00" * (i % 3))) for i in range(9)]
    files = {
        "clean": b"".join(frames),
        "data": b"".join(frames[:3] + [_corrupt_data(frames[3])] + frames[4:]),
        "header": b"".join(frames[:5] + [_corrupt_header(frames[5])] + frames[6:]),
        "cut": b"".join(frames)[:-10],
        "empty": b"",
    }
    root = tmp_path / "files"
    root.mkdir()
    for name, content in files.items():
        (root / f"{name}.tfrecord").write_bytes(content)
    expected = {
        "clean": ["ok"] * 9,
        "data": ["ok"] * 3 + ["checksum"] + ["after"] * 5,
        "header": ["ok"] * 5 + ["checksum"],
        "cut": ["ok"] * 8 + ["cut"],
        "empty": [],
    }
    return str(root), expected


@pytest.mark.parametrize("split", [37, 180, 700, 1 << 30])
def test_split_reads_match_sequential(spark, tmp_path, split):
    from eventlab.sources import tfrecord

    root, expected = _files(tmp_path)
    tfrecord.register(spark)
    rows = tfrecord.frames_from_files(
        spark.read.format("tfrecord").option("path", root).option("splitBytes", str(split)).load()
    ).collect()
    got: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: (r["path"], r["record_index"])):
        got.setdefault(r["path"].rsplit("/", 1)[1].split(".")[0], []).append((r["record_index"], r["status"]))
    for name, statuses in expected.items():
        seq = got.get(name, [])
        if name == "header":
            seq = [x for x in seq if x[1] != "after"]
        assert seq == list(enumerate(statuses)), name
    ok_bytes = [r["frame"] for r in rows if r["path"].endswith("clean.tfrecord")]
    assert all(b is not None and len(b) > 16 for b in ok_bytes)


def test_many_small_files_share_tasks(spark, tmp_path):
    """Made-up files of one record each: far fewer tasks than files, and every record once."""
    from eventlab.sources import tfrecord

    for i in range(200):
        (tmp_path / f"{i:03d}.tfrecord").write_bytes(frame(good(label=float(i % 2))))
    tfrecord.register(spark)
    rows = spark.read.format("tfrecord").option("path", str(tmp_path)).load()
    assert rows.rdd.getNumPartitions() <= 40
    assert sorted(r["path"].rsplit("/", 1)[1] for r in rows.select("path").collect()) == [f"{i:03d}.tfrecord" for i in range(200)]
    # A file larger than a task's share is still read by several tasks.
    large = tfrecord.StoredFile("large", 1 << 30, 0)
    assert len(tfrecord.grouped(tfrecord.file_ranges([large], 1 << 27), 1 << 27)) == 8
