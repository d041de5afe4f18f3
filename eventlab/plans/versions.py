"""The clean event table as weekly versions that can each be read again.

A version closes each week (Monday to Sunday, UTC) in which files landed and
holds the events of every shard's last-landed file so far.  Files without an
entry in the landing log count as landed after all others and form a last
version.

* A file's clean events are stored once, in one folder per file, however many
  versions hold them.
* A small table says from which version on, and until which, each file is its
  shard's current one.  It is written anew for each change and published with
  one marker, so readers see it before or after the change.

One job at a time may write.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.audits import distinct_log
from ..schema import FEATURES
from ..session import small_lookup, work_dir
from ..sources import markers
from ..sources import records as rec
from ..sources.tables import raw_records, shard_deliveries

KEYS = ["delivery_id", "shard", "record_index"]
#: Stands for the week of files without a landing time.
UNLOGGED = datetime.date(9999, 12, 27)
#: Consecutive records of a file that are stored together, so that a large file has several parts.
PART_RECORDS = 2_000_000
EVENT_SCHEMA = (
    "shard string, record_index long, label int, " + ", ".join(f"`{name}` float" for name in FEATURES) + ", added string, delivery_id long"
)
#: A file is current from the version ``since`` on and no longer in the version ``until``.
FILE_SCHEMA = (
    "delivery_id long, shard string, split string, since date, until date, added string, total long, signal long, background long, oldest date"
)


@dataclass
class VersionedTable:
    """Where the versions are stored."""

    root: str

    @property
    def events(self) -> str:
        return f"{self.root}/events"

    @property
    def published(self) -> str:
        return f"{self.root}/published"

    def files(self, state: str) -> str:
        return f"{self.root}/files/{state}"


def _files(spark: SparkSession, table: VersionedTable, state: str | None) -> DataFrame:
    if state is None:
        return spark.createDataFrame([], FILE_SCHEMA)
    return spark.read.schema(FILE_SCHEMA).parquet(table.files(state))


def _events(spark: SparkSession, table: VersionedTable) -> DataFrame:
    return spark.read.schema(EVENT_SCHEMA).parquet(table.events)


def file_spans(frames: DataFrame, log: DataFrame) -> DataFrame:
    """From and until which version each file is its shard's current one.  Files
    followed by another of their shard within the same week are in no version."""
    files = frames.groupBy("delivery_id").agg(F.first("shard").alias("shard"))
    landed = files.join(distinct_log(log).select("delivery_id", "landed_at"), "delivery_id", "left")
    week = F.coalesce(F.to_date(F.date_trunc("week", "landed_at")), F.lit(UNLOGGED))
    last = landed.groupBy("shard", week.alias("since")).agg(
        F.max(F.struct("landed_at", "delivery_id"))["delivery_id"].alias("delivery_id")
    )
    until = F.lead("since").over(Window.partitionBy("shard").orderBy("since"))
    return last.select("delivery_id", "shard", rec.split_of(F.col("shard")).alias("split"), "since", until.alias("until"))


def _holds(week: Column) -> Column:
    return (F.col("since") <= week) & (F.col("until").isNull() | (F.col("until") > week))


def refresh(frames: DataFrame, log: DataFrame, table: VersionedTable) -> None:
    """Bring the versions up to date with the files received and the landing log.

    Only events of files not stored yet are written; with no news nothing is.
    Versions that were forgotten stay so.
    """
    spark = frames.sparkSession
    last = markers.newest(spark, table.published)
    held = _files(spark, table, last)
    oldest = held.agg(F.max("oldest")).first()[0]
    spans = file_spans(frames, log).withColumn("oldest", F.lit(oldest).cast("date"))
    spans = small_lookup(spans.where(F.col("oldest").isNull() | F.col("until").isNull() | (F.col("until") > F.col("oldest"))))
    known = held.select(*spans.columns)
    if last and spans.exceptAll(known).isEmpty() and known.exceptAll(spans).isEmpty():
        return
    state = markers.following(last)
    new = spans.join(held, "delivery_id", "left_anti").select("delivery_id")
    # Each file's events go to a few tasks by their position, so that a huge file is spread as well.
    decoded = rec.decode(rec.readable(frames.join(new, "delivery_id", "left_semi")), KEYS, intact=True)
    events = rec.tolerant_rows(decoded, KEYS).withColumn("added", F.lit(state))
    events = events.repartition("delivery_id", F.floor(F.col("record_index") / PART_RECORDS))
    events.write.mode("append").partitionBy("added", "delivery_id").parquet(table.events)
    counts = _events(spark, table).where(F.col("added") == state).groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("label") == 1).alias("signal"), F.count_if(F.col("label") == 0).alias("background")
    )
    counts = new.join(counts, "delivery_id", "left").na.fill(0).withColumn("added", F.lit(state))
    counts = counts.unionByName(held.select(*counts.columns))
    spans.join(counts, "delivery_id").select(*held.columns).write.parquet(table.files(state))
    markers.publish(spark, table.published, state)


def read_version(spark: SparkSession, table: VersionedTable, week: datetime.date | None) -> DataFrame:
    """The clean events of the version that closed a week, given by its Monday;
    None stands for the version with the files that no log entry tells of."""
    files = _files(spark, table, markers.newest(spark, table.published))
    week = week or UNLOGGED
    if files.where((F.col("since") == week) | (F.col("oldest") == week)).isEmpty() or not files.where(F.col("oldest") > week).isEmpty():
        raise ValueError(f"no version of {week} is stored")
    current = small_lookup(files.where(_holds(F.lit(week))).select("added", "delivery_id"))
    return _events(spark, table).join(current, ["added", "delivery_id"], "left_semi").select(*KEYS, "label", *FEATURES)


def version_report(spark: SparkSession, table: VersionedTable) -> DataFrame:
    """What every stored version holds of each split, and how many of its shards
    changed since the version before: week, split, shards, changed_shards, total,
    signal, background."""
    files = _files(spark, table, markers.newest(spark, table.published))
    # One value for each week in which files landed.
    weeks = [r[0] for r in files.select(F.greatest("since", "oldest")).distinct().collect()]
    held = F.filter(F.array(*map(F.lit, weeks)).cast("array<date>"), _holds)
    counted = files.withColumn("version", F.explode(held)).groupBy("version", "split").agg(
        F.count(F.lit(1)).alias("shards"),
        F.count_if(F.col("since") == F.col("version")).alias("changed_shards"),
        *[F.sum(c).alias(c) for c in ("total", "signal", "background")],
    )
    return counted.select(F.when(F.col("version") != UNLOGGED, F.col("version")).alias("week"), *counted.columns[1:])


def forget_before(spark: SparkSession, table: VersionedTable, week: datetime.date) -> None:
    """Give up all versions older than that of a week.  The events that only they
    held are then listed by :func:`unused_folders`."""
    last = markers.newest(spark, table.published)
    read_version(spark, table, week)  # raises if there is none
    state = markers.following(last)
    kept = _files(spark, table, last).where(F.col("until").isNull() | (F.col("until") > week))
    kept.withColumn("oldest", F.lit(week)).write.parquet(table.files(state))
    markers.publish(spark, table.published, state)


def unused_folders(spark: SparkSession, table: VersionedTable) -> DataFrame:
    """Folders of events that no version holds (``path``): those of forgotten versions
    and of jobs that stopped halfway.  They may be removed once no reader that started
    earlier is left and no job is writing."""
    files = _files(spark, table, markers.newest(spark, table.published))
    stored = _events(spark, table).select("added", "delivery_id").distinct()
    unused = stored.join(files, ["added", "delivery_id"], "left_anti")
    return unused.select(F.format_string(f"{table.events}/added=%s/delivery_id=%d", "added", "delivery_id").alias("path"))


def table_version_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Store the weekly versions of the clean event table under ``output``, adding
    what is new since the last run, and report what each holds."""
    table = VersionedTable(output or work_dir(spark, "versions"))
    refresh(raw_records(spark, folder), shard_deliveries(spark, folder), table)
    return version_report(spark, table)
