"""Brute-force expected answers computed in plain Python, row by row.

Independent of the library: a bit-by-bit CRC-32C, and the protocol-buffer
library (when installed) to parse Example records.
"""

from __future__ import annotations

import functools
import math
import os
import struct

import pyarrow.parquet as pq


def crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for b in data:
        crc ^= b
        for _ in range(8):
            crc = (crc >> 1) ^ 0x82F63B78 if crc & 1 else crc >> 1
    return crc ^ 0xFFFFFFFF


def masked(data: bytes) -> int:
    c = crc32c(data)
    return ((((c >> 15) | (c << 17)) & 0xFFFFFFFF) + 0xA282EAD8) & 0xFFFFFFFF


def frame_status(frame: bytes) -> tuple[str, int | None]:
    if len(frame) < 12:
        return "cut", None
    n = int.from_bytes(frame[:8], "little")
    if len(frame) < n + 16:
        return "cut", n
    if masked(frame[:8]) != int.from_bytes(frame[8:12], "little"):
        return "checksum", n
    if masked(frame[12:12 + n]) != int.from_bytes(frame[12 + n:16 + n], "little"):
        return "checksum", n
    return "ok", n


@functools.lru_cache(maxsize=1)
def example_class():
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    fd = descriptor_pb2.FieldDescriptorProto
    fdp = descriptor_pb2.FileDescriptorProto(name="example_for_tests.proto", package="t", syntax="proto3")

    def msg(name, fields):
        m = fdp.message_type.add(name=name)
        for n, num, typ, lab, tn in fields:
            f = m.field.add(name=n, number=num, type=typ, label=lab)
            if tn:
                f.type_name = tn
        return m

    msg("BytesList", [("value", 1, fd.TYPE_BYTES, fd.LABEL_REPEATED, None)])
    msg("FloatList", [("value", 1, fd.TYPE_FLOAT, fd.LABEL_REPEATED, None)])
    msg("Int64List", [("value", 1, fd.TYPE_INT64, fd.LABEL_REPEATED, None)])
    feat = msg("Feature", [
        ("bytes_list", 1, fd.TYPE_MESSAGE, fd.LABEL_OPTIONAL, ".t.BytesList"),
        ("float_list", 2, fd.TYPE_MESSAGE, fd.LABEL_OPTIONAL, ".t.FloatList"),
        ("int64_list", 3, fd.TYPE_MESSAGE, fd.LABEL_OPTIONAL, ".t.Int64List"),
    ])
    feat.oneof_decl.add(name="kind")
    for f in feat.field:
        f.oneof_index = 0
    fs = msg("Features", [("feature", 1, fd.TYPE_MESSAGE, fd.LABEL_REPEATED, ".t.Features.FeatureEntry")])
    entry = fs.nested_type.add(name="FeatureEntry")
    entry.options.map_entry = True
    entry.field.add(name="key", number=1, type=fd.TYPE_STRING, label=fd.LABEL_OPTIONAL)
    entry.field.add(name="value", number=2, type=fd.TYPE_MESSAGE, label=fd.LABEL_OPTIONAL, type_name=".t.Feature")
    msg("Example", [("features", 1, fd.TYPE_MESSAGE, fd.LABEL_OPTIONAL, ".t.Features")])
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fdp)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("t.Example"))


def decode(data: bytes):
    """(error, label, floats, payload_bytes, marker_offset) of one record."""
    ex = example_class()()
    try:
        ex.ParseFromString(data)
    except Exception:
        return "example", None, None, None, None
    fm = ex.features.feature
    err = None
    label = None
    if "label" not in fm or not fm["label"].float_list.value:
        err = "label"
    else:
        label = fm["label"].float_list.value[0]
    if "features" not in fm or not fm["features"].bytes_list.value:
        return err or "features", None, None, None, None
    p = fm["features"].bytes_list.value[0]
    i = p.find(b"\x22\x70")
    if i < 0:
        return err or "marker", None, None, len(p), None
    block = p[i + 2:i + 114]
    nf = len(block) // 4
    floats = list(struct.unpack(f"<{nf}f", block[:4 * nf]))
    if err is None and len(block) < 112:
        err = "short"
    return err, (label if err is None else None), floats, len(p), i


@functools.lru_cache(maxsize=8)
def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@functools.lru_cache(maxsize=8)
def analysed(folder: str) -> list[dict]:
    """raw_records rows with status, n_bytes and decode results."""
    out = []
    for r in table(folder, "raw_records"):
        status, n = frame_status(r["frame"])
        d = dict(r, status=status, n_bytes=n)
        if status == "ok":
            err, label, floats, pb, mo = decode(r["frame"][12:12 + n])
        else:
            err, label, floats, pb, mo = "frame", None, None, None, None
        d.update(error=err, label=label, floats=floats, payload_bytes=pb, marker_offset=mo)
        out.append(d)
    return out


def by_delivery(rows: list[dict]) -> dict[int, list[dict]]:
    out: dict[int, list[dict]] = {}
    for r in rows:
        out.setdefault(r["delivery_id"], []).append(r)
    for v in out.values():
        v.sort(key=lambda r: r["record_index"])
    return out


def first_bad(rows: list[dict]):
    for r in rows:
        if r["status"] != "ok":
            return r
    return None


def latest(rows: list[dict]) -> list[dict]:
    best: dict[str, int] = {}
    for r in rows:
        best[r["shard"]] = max(best.get(r["shard"], r["delivery_id"]), r["delivery_id"])
    return [r for r in rows if best[r["shard"]] == r["delivery_id"]]


def readable(rows: list[dict]) -> list[dict]:
    out = []
    for d, rs in by_delivery(rows).items():
        for r in rs:
            if r["status"] != "ok":
                break
            out.append(r)
    return out


def truncated(label) -> int | None:
    if label is None or math.isnan(label) or math.isinf(label):
        return None
    t = int(label)
    return t if t in (0, 1) else None


def split_of(shard: str) -> str:
    first = shard.split("/", 1)[0]
    return {"training": "train"}.get(first, first)
