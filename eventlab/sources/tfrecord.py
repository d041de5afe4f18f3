"""Framed record files as a Spark data source: ``spark.read.format("tfrecord")``.

A framed record file is a sequence of frames: an 8-byte little-endian
data length, the masked CRC-32C of those 8 bytes, the data, and the masked
CRC-32C of the data.

Files are split into byte ranges so one large file is read by many tasks;
small files are read several to a task.
A range reads the frames that start inside it; a range that does not
start at 0 first finds the first frame boundary at or after its start,
the first position where a length header and its checksum match and the
data checksum of the frame it announces matches too (a false match has
odds of about 2**-64).  Rows carry the range and their order in it;
:func:`frames_from_files` turns those into record positions and applies
the rule that a file ends at its first cut or failing frame, using a
per-range table of one row per range.

Options:
  path        a file or a folder (searched recursively)
  suffix      file-name suffix to pick in a folder (default ".tfrecord")
  files       comma-separated file list, used instead of ``path``
  splitBytes  bytes per range, and per task (default 134217728)
  batchRows   rows per Arrow batch (default 8192)

  log         folder where the streaming reader logs the files it has taken

Paths may be URIs of a shared store (see :mod:`.storage`); only the bytes of a
task's own range are fetched.  Writing, in mode "overwrite", takes rows of
(folder, frame) and puts the files of each folder under a new version of
``path``, which :func:`current_export` finds.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
    WriterCommitMessage,
)

from ..functions.crc32c import crc32c_ranges, mask
from ..functions.frames import FRAME_CHECKSUM, FRAME_CUT, FRAME_OK
from .storage import StoredFile, connect, list_files, open_file

SCHEMA = (
    "path string, modified_ns bigint, range_start bigint, ordinal bigint, offset bigint, "
    "n_bytes bigint, status string, frame binary"
)
FRAME_AFTER = "after"
DEFAULT_SPLIT = 128 * 1024 * 1024
PROBE_BYTES = 1 << 20
# Opening a file takes about as long as reading so many bytes.
OPEN_BYTES = 4 * 1024 * 1024
# Ranges are put together only where there are more of them than this.
LEAST_TASKS = 32


class FileRange(InputPartition):
    def __init__(self, path: str, modified_ns: int, start: int, end: int, size: int):
        super().__init__((path, start))
        self.path, self.modified_ns, self.start, self.end, self.size = path, modified_ns, start, end, size


def file_ranges(files: list[StoredFile], split_bytes: int) -> list[FileRange]:
    """Cut files into ranges of at most ``split_bytes``; an empty file is one range."""
    return [
        FileRange(f.path, f.modified_ns, start, min(start + split_bytes, f.size), f.size)
        for f in files
        for start in range(0, max(f.size, 1), split_bytes)
    ]


class RangeGroup(InputPartition):
    """The ranges that one task reads, one after the other."""

    def __init__(self, ranges: list[FileRange]):
        super().__init__(tuple(r.value for r in ranges))
        self.ranges = ranges


def grouped(ranges: list[FileRange], split_bytes: int) -> list[RangeGroup]:
    """Put small ranges together, so that many small files don't take a task each."""
    costs = [r.end - r.start + OPEN_BYTES for r in ranges]
    room = min(max(split_bytes, OPEN_BYTES), sum(costs) / LEAST_TASKS)
    groups, filled = [], 0
    for part, cost in zip(ranges, costs):
        if not groups or filled + cost > room:
            groups.append([])
            filled = 0
        groups[-1].append(part)
        filled += cost
    return [RangeGroup(g) for g in groups]


def _u32(b: bytes) -> int:
    return int.from_bytes(b, "little")


def _frame_ok(f, pos: int, size: int) -> bool:
    """Both checksums of the frame starting at ``pos`` match."""
    f.seek(pos)
    head = f.read(12)
    if len(head) < 12:
        return False
    n = int.from_bytes(head[:8], "little")
    if n > size - pos - 16:
        return False
    data = f.read(n + 4)
    buf = np.frombuffer(head[:8] + data[:n], dtype=np.uint8)
    crcs = mask(crc32c_ranges(buf, np.array([0, 8]), np.array([8, n])))
    return int(crcs[0]) == _u32(head[8:12]) and int(crcs[1]) == _u32(data[n:n + 4])


def _header_ok(f, pos: int) -> bool:
    f.seek(pos)
    head = f.read(12)
    if len(head) < 12:
        return False
    buf = np.frombuffer(head[:8], dtype=np.uint8)
    return int(mask(crc32c_ranges(buf, np.array([0]), np.array([8])))[0]) == _u32(head[8:12])


def find_boundary(f, start: int, end: int, size: int) -> int | None:
    """First frame boundary in [start, end), or None.

    A position is a boundary when its length header matches its checksum
    and the frame is confirmed by a second checksum: its own data
    checksum, the header of the frame right after it (or the end of the
    file exactly there), or a valid frame ending exactly at it.  The last
    two cover frames whose data is damaged or cut short.
    """
    pos = start
    while pos < end:
        ws = max(0, pos - PROBE_BYTES)
        f.seek(ws)
        window = f.read(min(size, pos + PROBE_BYTES + 12) - ws)
        m = len(window) - 11
        if m <= pos - ws:
            return None
        buf = np.frombuffer(window, dtype=np.uint8)
        idx = np.arange(m, dtype=np.int64)
        head = mask(crc32c_ranges(buf, idx, np.full(m, 8)))
        stored = buf[idx[:, None] + np.arange(8, 12)[None, :]].astype(np.uint32)
        stored = stored[:, 0] | (stored[:, 1] << 8) | (stored[:, 2] << 16) | (stored[:, 3] << 24)
        hits = np.nonzero(head == stored)[0]
        lengths = {}
        for i in hits.tolist():
            lengths[ws + i] = int.from_bytes(window[i:i + 8], "little")
        ends = {q + 16 + n for q, n in lengths.items()}
        for p in sorted(lengths):
            if p < pos:
                continue
            if p >= end:
                return None
            nxt = p + 16 + lengths[p]
            if _frame_ok(f, p, size) or nxt == size or p in ends or (nxt < size and _header_ok(f, nxt)):
                return p
        pos = ws + m
    return None


def _batch(part: FileRange, rows: list[tuple]) -> pa.RecordBatch:
    ordinal, offset, n_bytes, status, frames = (
        [list(c) for c in zip(*[r[:5] for r in rows])] if rows else ([], [], [], [], [])
    )
    m = len(rows)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([part.path] * m, type=pa.string()),
            pa.array([part.modified_ns] * m, type=pa.int64()),
            pa.array([part.start] * m, type=pa.int64()),
            pa.array(ordinal, type=pa.int64()),
            pa.array(offset, type=pa.int64()),
            pa.array(n_bytes, type=pa.int64()),
            pa.array(status, type=pa.string()),
            pa.array(frames, type=pa.binary()),
        ],
        names=["path", "modified_ns", "range_start", "ordinal", "offset", "n_bytes", "status", "frame"],
    )


def _verify(pending: list[tuple]) -> list[tuple]:
    """Check both checksums of pending (ordinal, offset, n, 'ok', frame) rows."""
    if not pending:
        return pending
    frames = [r[4] for r in pending]
    lens = np.array([r[2] for r in pending], dtype=np.int64)
    sizes = np.array([len(x) for x in frames], dtype=np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
    buf = np.frombuffer(b"".join(frames), dtype=np.uint8)
    head = mask(crc32c_ranges(buf, starts, np.full(len(frames), 8)))
    data = mask(crc32c_ranges(buf, starts + 12, lens))
    stored_head = np.frombuffer(b"".join(x[8:12] for x in frames), dtype="<u4")
    stored_data = np.frombuffer(b"".join(x[12 + n:16 + n] for x, n in zip(frames, lens.tolist())), dtype="<u4")
    head_ok = (head == stored_head).tolist()
    data_ok = (data == stored_data).tolist()
    return [
        (r[0], r[1], r[2], FRAME_OK if h and d else FRAME_CHECKSUM, r[4] if h and d else None, h)
        for r, h, d in zip(pending, head_ok, data_ok)
    ]


def read_range(part: FileRange, batch_rows: int = 8192) -> Iterator[pa.RecordBatch]:
    """Frames starting inside one byte range, in bounded batches.

    The range stops at a cut frame or at a frame whose length header fails
    its checksum (the next boundary is then unknown).  After a frame whose
    data checksum fails, reading goes on, so the frames a file loses can
    be counted; :func:`frames_from_files` marks them.
    """
    size = part.size
    with open_file(part.path) as f:
        pos = part.start if part.start == 0 else find_boundary(f, part.start, part.end, size)
        if pos is None or pos >= part.end and part.start != 0:
            return
        f.seek(pos)
        ordinal = 0
        pending: list[tuple] = []
        while pos < part.end or (part.start == 0 and part.end == 0 and pos < size):
            if size - pos < 12:
                pending.append((ordinal, pos, None, FRAME_CUT, None))
                break
            head = f.read(12)
            n = int.from_bytes(head[:8], "little")
            if n > size - pos - 16:
                pending.append((ordinal, pos, n, FRAME_CUT, None))
                break
            frame = head + f.read(n + 4)
            pending.append((ordinal, pos, n, FRAME_OK, frame))
            pos += n + 16
            ordinal += 1
            if len(pending) >= batch_rows:
                pending = _verify(pending)
                stop = _header_failure(pending)
                yield _batch(part, pending[: stop + 1] if stop is not None else pending)
                pending = []
                if stop is not None:
                    return
        rows = _verify([r for r in pending if r[3] == FRAME_OK]) if pending else []
        tail = [r + (True,) for r in pending if r[3] != FRAME_OK]
        if pos >= part.end and pos < size and not tail:
            tail = _peek(f, pos, size, ordinal)
        rows = rows + tail
        stop = _header_failure(rows)
        if rows:
            yield _batch(part, rows[: stop + 1] if stop is not None else rows)


def _peek(f, pos: int, size: int, ordinal: int) -> list[tuple]:
    """The frame right after a range's last one starts in the next range,
    which finds it by resynchronising.  A cut or corrupt header there can
    never be found that way, so this range reports it."""
    if size - pos < 12:
        return [(ordinal, pos, None, FRAME_CUT, None, True)]
    if not _header_ok(f, pos):
        f.seek(pos)
        n = int.from_bytes(f.read(8), "little")
        return [(ordinal, pos, n, FRAME_CHECKSUM, None, False)]
    return []


def _header_failure(rows: list[tuple]) -> int | None:
    """Index of the first frame whose length header fails its checksum: the
    frame after it cannot be located, so the range ends there."""
    for i, r in enumerate(rows):
        if r[3] == FRAME_CHECKSUM and not r[5]:
            return i
    return None


def _tasks(files: list[StoredFile], options: dict) -> list[RangeGroup]:
    split_bytes = int(options.get("splitBytes", DEFAULT_SPLIT))
    return grouped(file_ranges(files, split_bytes), split_bytes)


def _read(group: RangeGroup, options: dict) -> Iterator[pa.RecordBatch]:
    for part in group.ranges:
        yield from read_range(part, int(options.get("batchRows", 8192)))


class _BatchReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        named = [p for p in self.options.get("files", "").split(",") if p] or [self.options["path"]]
        files = [f for p in named for f in list_files(p, self.options.get("suffix", ".tfrecord"))]
        return _tasks(files, self.options)

    def read(self, partition: RangeGroup):
        yield from _read(partition, self.options)


class _StreamReader(DataSourceStreamReader):
    """Files of a landing folder, each once.

    A log beside the query's checkpoint lists the files taken: entry n holds the
    files first seen by the n-th look that found any.  The offset is the last
    entry, so a restart goes on where the query stopped, and a file is found
    however old the time it carries is.  A file written again counts as new.
    """

    def __init__(self, options: dict):
        self.options = options
        self.log: list[list[list]] = []

    def _entry(self, number: int) -> tuple[fs.FileSystem, str]:
        return connect(f"{self.options['log'].rstrip('/')}/{number:012d}.json")

    def _logged(self) -> list[list[list]]:
        """All entries; those read before are remembered."""
        while True:
            store, path = self._entry(len(self.log) + 1)
            if store.get_file_info(path).type == fs.FileType.NotFound:
                return self.log
            with store.open_input_stream(path) as file:
                self.log.append(json.loads(file.read()))

    def initialOffset(self) -> dict:
        return {"entry": 0}

    def latestOffset(self) -> dict:
        known = {(path, size, changed) for entry in self._logged() for path, size, changed in entry}
        landed = list_files(self.options["path"], self.options.get("suffix", ".tfrecord"))
        new = [(f.path, f.size, f.modified_ns) for f in landed if (f.path, f.size, f.modified_ns) not in known]
        if new:
            store, path = self._entry(len(self.log) + 1)
            store.create_dir(path.rpartition("/")[0], recursive=True)
            with store.open_output_stream(f"{path}.new") as file:
                file.write(json.dumps(new).encode())
            store.move(f"{path}.new", path)
        return {"entry": len(self._logged())}

    def partitions(self, start: dict, end: dict):
        files = [StoredFile(*f) for entry in self._logged()[start["entry"] : end["entry"]] for f in entry]
        return _tasks(files, self.options)

    def read(self, partition: RangeGroup):
        yield from _read(partition, self.options)

    def commit(self, end: dict) -> None:
        return None


@dataclass
class WrittenFiles(WriterCommitMessage):
    """Where a task put its files, and where they belong."""

    files: list[tuple[str, str]]


class _Writer(DataSourceArrowWriter):
    """Writes rows (folder, frame) as one file per task and folder.

    Every export gets a version of its own.  Tasks write under names of their
    own attempt; when all are done, the driver puts their files in place and
    then names the version in the file ``_current``.  Until then, and for good if
    the export fails, the earlier version stays the current one.
    """

    def __init__(self, options: dict):
        self.root = options["path"].rstrip("/")
        self.version = f"export-{uuid.uuid4().hex[:12]}"

    def write(self, batches: Iterator[pa.RecordBatch]) -> WrittenFiles:
        part = uuid.uuid4().hex[:12]
        store, version = connect(f"{self.root}/{self.version}")
        store.create_dir(f"{version}/_written", recursive=True)
        open_files: dict = {}
        try:
            for batch in batches:
                folders, frames = batch.column(0).dictionary_encode(), batch.column(1)
                for k, folder in enumerate(folders.dictionary.to_pylist()):
                    if folder not in open_files:
                        open_files[folder] = store.open_output_stream(f"{version}/_written/{part}-{len(open_files)}")
                    own = frames.filter(pc.equal(folders.indices, k))
                    open_files[folder].write(b"".join(own.to_pylist()))
        finally:
            for file in open_files.values():
                file.close()
        return WrittenFiles([(f"_written/{part}-{k}", f"{folder}/part-{part}.tfrecord") for k, folder in enumerate(open_files)])

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        store, version = connect(f"{self.root}/{self.version}")
        store.create_dir(version, recursive=True)
        files = [f for m in messages if m for f in m.files]
        for folder in {target.rpartition("/")[0] for _, target in files}:
            store.create_dir(f"{version}/{folder}", recursive=True)
        for source, target in files:
            store.move(f"{version}/{source}", f"{version}/{target}")
        root = version.rpartition("/")[0]
        with store.open_output_stream(f"{root}/_current.{self.version}") as file:
            file.write(self.version.encode())
        store.move(f"{root}/_current.{self.version}", f"{root}/_current")

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        """Nothing names the files of a failed export."""


def current_export(root: str) -> str:
    """The folder of the files that the latest complete export wrote."""
    store, path = connect(f"{root.rstrip('/')}/_current")
    with store.open_input_stream(path) as file:
        return f"{root.rstrip('/')}/{file.read().decode()}"


class TFRecordDataSource(DataSource):
    """Framed record files; see the module documentation for options."""

    @classmethod
    def name(cls) -> str:
        return "tfrecord"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _BatchReader(self.options)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _StreamReader(self.options)

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        if not overwrite:
            raise ValueError("record files are only written in mode 'overwrite'")
        return _Writer(self.options)


def register(spark) -> None:
    """Make ``format("tfrecord")`` available in this session."""
    from ..session import ship_code

    ship_code()
    spark.dataSource.register(TFRecordDataSource)


def frames_from_files(rows: DataFrame, max_ranges: int | None = None) -> DataFrame:
    """Reader rows -> one row per frame with its ``record_index`` (position
    in its file) and ``status``; frames after a file's first cut or failing
    frame get status 'after'.

    Positions come from a table of one row per byte range (its frame count
    and first bad frame), which is checkpointed, counted and broadcast
    when small.
    """
    from ..session import DEFAULT_BROADCAST_ROWS, small_lookup

    per_range = rows.groupBy("path", "range_start").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("status") != FRAME_OK, F.col("offset"))).alias("bad_offset"),
    )
    w = Window.partitionBy("path").orderBy("range_start").rowsBetween(Window.unboundedPreceding, -1)
    per_file = Window.partitionBy("path")
    ranges = per_range.select(
        "path", "range_start",
        F.coalesce(F.sum("n").over(w), F.lit(0)).alias("base"),
        F.min("bad_offset").over(per_file).alias("first_bad_offset"),
    )
    ranges = small_lookup(ranges, max_ranges or DEFAULT_BROADCAST_ROWS)
    out = rows.join(ranges, ["path", "range_start"])
    after = F.col("first_bad_offset").isNotNull() & (F.col("offset") > F.col("first_bad_offset"))
    return out.select(
        "path", "modified_ns", (F.col("base") + F.col("ordinal")).alias("record_index"), "n_bytes",
        F.when(after, F.lit(FRAME_AFTER)).otherwise(F.col("status")).alias("status"),
        F.when(after, F.lit(None).cast("binary")).otherwise(F.col("frame")).alias("frame"),
    )
