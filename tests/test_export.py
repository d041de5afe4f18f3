"""Record files written and read through the file-system layer."""

import math
import os

import numpy as np
import pytest
from pyarrow import fs
from pyspark.sql import functions as F
from eventlab.plans import archive_reports
from eventlab.schema import FEATURES
from eventlab.session import work_dir
from eventlab.sources import export, storage, tfrecord

from . import brute
from .helpers import assert_same_rows


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_exported_events_are_the_clean_ones(spark, data_root, name):
    folder, output = os.path.join(data_root, name), work_dir(spark, "export")
    expected = []
    for r in brute.table(folder, "archive_events"):
        if r["label"] in (0.0, 1.0):
            values = [math.nan if r[c] is None or not math.isfinite(r[c]) else r[c] for c in FEATURES]
            for i in (5, 9, 13, 17):
                values[i] = 0.0 if values[i] < 0 else values[i]
            expected.append((r["split"], r["label"], *values))
    assert_same_rows(archive_reports.record_export_job(spark, folder, output), expected)
    first = tfrecord.current_export(output)
    assert_same_rows(archive_reports.record_export_job(spark, folder, output), expected)
    assert tfrecord.current_export(output) != first
    assert {f.path.split("/")[-2] for f in storage.list_files(first, ".tfrecord")} == {"training", "validation"}


def test_failed_export_leaves_the_earlier_one(spark, sf_tiny):
    output = work_dir(spark, "export")
    events = archive_reports.clean_archive(spark, sf_tiny)
    before = export.export_events(events, output).collect()
    with pytest.raises(Exception, match="stopped for the test"):
        export.export_events(events.withColumn("m_jj", F.raise_error(F.lit("stopped for the test")).cast("float")), output)
    assert_same_rows(export.read_exported(spark, output), before)


def test_files_of_a_store_that_is_not_local(monkeypatch, tmp_path):
    """An in-memory store stands for a shared one; both give the same frames."""
    frames = export.encode_frames(np.ones(50, dtype=np.float32), np.ones((50, 28), dtype=np.float32)).tobytes()
    store = fs._MockFileSystem()
    store.create_dir("bucket/training")
    for name, content in (("a.tfrecord", frames), ("b.tfrecord", frames[:-3]), ("_hidden.tfrecord", b"x"), ("other.txt", b"x")):
        with store.open_output_stream(f"bucket/training/{name}") as file:
            file.write(content)
        (tmp_path / name).write_bytes(content)
    local = storage.list_files(str(tmp_path), ".tfrecord")
    connect = storage.connect
    monkeypatch.setattr(storage, "connect", lambda path: (store, path[7:]) if path.startswith("mock://") else connect(path))
    shared = storage.list_files("mock://bucket", ".tfrecord")
    assert [f.path for f in shared] == ["mock://bucket/training/a.tfrecord", "mock://bucket/training/b.tfrecord"]
    read = lambda files: [b.drop_columns(["path", "modified_ns"]) for part in tfrecord.file_ranges(files, 700) for b in tfrecord.read_range(part)]
    assert read(shared) == read(local) and len(read(shared)) > 10
