"""Events as framed record files, in the layout that the readers decode."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.crc32c import crc32c_ranges, mask
from ..schema import FEATURES, LABEL, PAYLOAD_MARKER, SPLIT_NAMES
from ..session import ship_code
from . import records, tfrecord

#: A tensor's type and shape, which come before the marker in a payload.
PAYLOAD_HEADER = bytes.fromhex("08 01 12 04 12 02 08 1c")


def _field(number: int, data: bytes) -> bytes:
    """A length-delimited field of a protocol buffer message."""
    size, head = len(data), bytes([number << 3 | 2])
    while size > 127:
        head, size = head + bytes([size & 127 | 128]), size >> 7
    return head + bytes([size]) + data


def _example(label: bytes, floats: bytes) -> bytes:
    """A serialized ``Example`` with a label and a payload of floats."""
    payload = PAYLOAD_HEADER + PAYLOAD_MARKER + floats
    entries = {b"label": _field(2, _field(1, label)), b"features": _field(1, _field(1, payload))}
    return _field(1, b"".join(_field(1, _field(1, key) + _field(2, value)) for key, value in entries.items()))


def encode_frames(label: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Framed records of many events, a row of bytes each.

    All records have one length, so they are a copy of one example in which the
    values and the checksums are filled in.
    """
    n, marks = len(label), (b"\xff" * 4, b"\xfe" * 4 * len(FEATURES))
    data = _example(*marks)
    size = len(data)
    frames = np.tile(np.frombuffer(size.to_bytes(8, "little") + bytes(4) + data + bytes(4), dtype=np.uint8), (n, 1))
    for mark, values in zip(marks, (label.reshape(n, 1), features)):
        at = 12 + data.index(mark)
        frames[:, at : at + len(mark)] = np.ascontiguousarray(values, dtype="<f4").view(np.uint8)
    starts = np.arange(n, dtype=np.int64) * frames.shape[1]
    flat = frames.reshape(-1)
    for at, length, to in ((0, 8, 8), (12, size, 12 + size)):
        sums = mask(crc32c_ranges(flat, starts + at, np.full(n, length))).astype("<u4")
        frames[:, to : to + 4] = sums.view(np.uint8).reshape(n, 4)
    return frames


def encode_events(events: DataFrame) -> DataFrame:
    """Events (split, label and the features) as rows of the record writer: folder, frame.
    A null value becomes NaN."""
    ship_code()
    folders = {split: folder for folder, split in SPLIT_NAMES.items()}
    names = F.create_map(*[F.lit(x) for pair in folders.items() for x in pair])
    folder = F.coalesce(names[F.col("split")], F.col("split")).alias("folder")
    values = [F.coalesce(F.col(c).cast("float"), F.lit(float("nan")).cast("float")).alias(c) for c in (LABEL, *FEATURES)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, *features = (c.to_numpy(zero_copy_only=False) for c in batch.columns[1:])
            frames = encode_frames(label, np.stack(features, axis=1))
            width = frames.shape[1]
            cuts = pa.array(np.arange(len(frames) + 1) * width, pa.int32())
            found = pa.Array.from_buffers(pa.binary(), len(frames), [None, cuts.buffers()[1], pa.py_buffer(frames.tobytes())])
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["folder", "frame"])

    return events.select(folder, *values).mapInArrow(run, "folder string, frame binary")


def export_events(events: DataFrame, path: str) -> DataFrame:
    """Write events as record files, one directory per split, and return the events
    read back from them: split, label and the features, with NaN for null.

    A repeated export to ``path`` takes the place of the earlier one once it is
    complete; a failed one changes nothing.  Earlier files stay on disk, for
    readers that still use them, in folders that ``path/_current`` does not name.
    """
    tfrecord.register(events.sparkSession)
    encode_events(events).write.format("tfrecord").mode("overwrite").save(path)
    return read_exported(events.sparkSession, path)


def read_exported(spark: SparkSession, path: str) -> DataFrame:
    """The events of the current export at ``path``.  Raises if a record cannot be read."""
    root = tfrecord.current_export(path)
    tfrecord.register(spark)
    frames = spark.read.format("tfrecord").option("path", root).load()
    shard = F.element_at(F.split("path", "/"), -2)
    decoded = records.decode(frames.select(shard.alias("shard"), "frame"), ["shard"])
    wrong = F.raise_error(F.lit("an exported record cannot be read"))
    decoded = decoded.withColumn("label", F.when(F.col("error").isNull(), F.col("label")).otherwise(wrong))
    return records.name_features(decoded.withColumn("split", records.split_of(F.col("shard"))), ["split"])
