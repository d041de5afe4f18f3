"""Weekly versions of the clean events, and the withdrawal of a producer's files."""

import datetime

import pytest
from pyspark.sql import functions as F

from eventlab.plans import versions
from eventlab.session import work_dir

from . import brute
from .helpers import assert_same_rows


def clean_files(folder):
    """Brute force: each file's shard and its kept (record_index, label)."""
    files = {r["delivery_id"]: (r["shard"], []) for r in brute.table(folder, "raw_records")}
    for r in brute.readable(brute.analysed(folder)):
        if r["error"] is None and brute.truncated(r["label"]) is not None:
            files[r["delivery_id"]][1].append((r["record_index"], brute.truncated(r["label"])))
    return files


def landing_times(folder):
    return {r["delivery_id"]: r["landed_at"] for r in brute.table(folder, "shard_deliveries")}


def weekly(files, log):
    """Brute force: the current file of every shard at the end of each week (None last)."""
    late = datetime.datetime.max
    found, now = {}, {}
    for landed, delivery, shard in sorted((log.get(d, late), d, shard) for d, (shard, _) in files.items()):
        week = None if landed == late else landed.date() - datetime.timedelta(landed.weekday())
        now[shard] = delivery
        found[week] = dict(now)
    return found


def expected_report(files, weeks):
    expected, before = [], {}
    for week, now in weeks.items():
        for split in {brute.split_of(s) for s in now}:
            shards = [s for s in now if brute.split_of(s) == split]
            labels = [label for s in shards for _, label in files[now[s]][1]]
            changed = sum(now[s] != before.get(s) for s in shards)
            expected.append((week, split, len(shards), changed, len(labels), sum(labels), len(labels) - sum(labels)))
        before = now
    return expected


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_versions_match_a_plain_replay(spark, data_root, size):
    folder = f"{data_root}/{size}"
    files = clean_files(folder)
    assert_same_rows(versions.table_version_job(spark, folder), expected_report(files, weekly(files, landing_times(folder))))


def test_versions_are_read_again_extended_and_forgotten(spark, sf_small):
    files, times = clean_files(sf_small), landing_times(sf_small)
    newest = {shard: max(d for d, (s, _) in files.items() if s == shard) for shard, _ in files.values()}
    # Made up for the test: files that were replaced landed in the first week, the others later.
    first = min(times.values())
    times = {d: t if d not in files else first if newest[files[d][0]] != d else max(t, first + datetime.timedelta(8)) for d, t in times.items()}
    weeks = weekly(files, times)
    log = spark.createDataFrame(list(times.items()), "delivery_id long, landed_at timestamp_ntz")
    frames = spark.read.parquet(f"{sf_small}/raw_records.parquet")
    table = versions.VersionedTable(work_dir(spark, "versions"))

    def check(week):
        got = versions.read_version(spark, table, week).select("delivery_id", "shard", "record_index", "label")
        assert_same_rows(got, [(d, s, i, label) for s, d in weeks[week].items() for i, label in files[d][1]])

    names = list(weeks)
    third = names[2]
    early = log.where(F.col("landed_at") < F.lit(third + datetime.timedelta(7)))
    versions.refresh(frames.join(early.select("delivery_id").distinct(), "delivery_id", "left_semi"), log, table)
    check(third)
    stored = set(versions._events(spark, table).inputFiles())
    versions.refresh(frames, log, table)
    for week in (names[0], third, names[-2], names[-1]):
        check(week)
    everything = versions._events(spark, table).inputFiles()
    assert stored < set(everything)
    state = versions.markers.newest(spark, table.published)
    versions.refresh(frames, log, table)
    assert versions.markers.newest(spark, table.published) == state
    assert versions.unused_folders(spark, table).isEmpty()

    report = expected_report(files, weeks)
    assert_same_rows(versions.version_report(spark, table), report)
    versions.forget_before(spark, table, names[-2])
    versions.refresh(frames, log, table)
    assert_same_rows(versions.version_report(spark, table), [r for r in report if r[0] in names[-2:]])
    check(names[-2])
    check(names[-1])
    with pytest.raises(ValueError, match="no version"):
        versions.read_version(spark, table, third)
    needed = {*weeks[names[-2]].values(), *weeks[names[-1]].values()}
    unused = {int(r["path"].rsplit("=", 1)[1]) for r in versions.unused_folders(spark, table).collect()}
    assert unused and unused == {d for now in weeks.values() for d in now.values() if files[d][1]} - needed
