"""Reports and jobs over delivered record files (``raw_records``) and the
landing log (``shard_deliveries``), read from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audits, changes, profile, quality, shift
from ..session import small_lookup, work_dir
from ..sources import records as rec
from ..sources.tables import archive_events, raw_records, shard_deliveries
from ..streaming import ingest
from . import etl


def example_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every frame decoded into label and 28 floats, or the reason it cannot be."""
    decoded = rec.decode(raw_records(spark, folder), ["delivery_id", "record_index"])
    ok = F.col("error").isNull()
    return decoded.select(
        "delivery_id", "record_index", "error",
        F.when(ok, F.col("label")).alias("label"), F.when(ok, F.col("floats")).alias("features"),
    )


def name_features(spark: SparkSession, folder: str) -> DataFrame:
    """Decodable frames with the label and 28 named float columns."""
    decoded = rec.decode(raw_records(spark, folder), ["delivery_id", "record_index"])
    return rec.name_features(decoded.where(F.col("error").isNull()), ["delivery_id", "record_index"])


def tolerant_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery decoded the lenient way: bad records skipped, a file
    abandoned at its first bad frame, labels truncated, sentinels zeroed."""
    frames = raw_records(spark, folder)
    decoded = rec.decode(rec.readable(frames), ["delivery_id", "shard", "record_index"], intact=True)
    return rec.tolerant_rows(decoded, ["delivery_id", "shard", "record_index"])


def tolerant_ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Records the lenient decode does not keep, counted by reason."""
    table = audits.reject_table(raw_records(spark, folder))
    return table.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def record_inspect(spark: SparkSession, folder: str) -> DataFrame:
    return audits.record_inspect(raw_records(spark, folder))


def payload_layout_summary(spark: SparkSession, folder: str) -> DataFrame:
    return audits.payload_layout_summary(raw_records(spark, folder))


def frame_checksum_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.frame_checksum_audit(raw_records(spark, folder))


def duplicate_record_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_record_audit(raw_records(spark, folder))


def manifest_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    return audits.manifest_reconcile(raw_records(spark, folder), shard_deliveries(spark, folder))


def late_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_delivery_report(shard_deliveries(spark, folder))


def latest_delivery_per_shard(spark: SparkSession, folder: str) -> DataFrame:
    return audits.latest_delivery_per_shard(shard_deliveries(spark, folder))


def reject_quarantine(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Rejected records of the current shard files, written with their raw
    frame bytes as a quarantine table (replacing any earlier one)."""
    output = output or work_dir(spark, "quarantine")
    table = audits.reject_table(rec.latest_files(raw_records(spark, folder)))
    table.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output).select("delivery_id", "shard", "record_index", "reason")


def first_records(spark: SparkSession, folder: str, n: int | None = 50_000) -> DataFrame:
    return etl.first_records(raw_records(spark, folder), n)


def first_shards(spark: SparkSession, folder: str) -> DataFrame:
    return etl.first_shards(raw_records(spark, folder))


def strict_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Strict decode of the training shards; raises on the first bad record."""
    return etl.strict_rows(raw_records(spark, folder))


def etl_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The ETL over every shard's latest delivery; returns class balance per split."""
    report = etl.etl_job(raw_records(spark, folder), output or work_dir(spark, "etl"))
    return report.class_balance


def etl_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The ETL over every shard's latest delivery; returns what became of the
    frames of each split and how its stored events are distributed."""
    return etl.etl_job(raw_records(spark, folder), output or work_dir(spark, "etl")).splits


def redelivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Clean events that each repeated delivery of a shard adds, removes or alters."""
    return changes.delivery_changes(raw_records(spark, folder))


def etl_job_sample(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The ETL over the first shard file of each split only."""
    frames = raw_records(spark, folder)
    shards = etl.first_shard_per_split(frames)
    report = etl.etl_job(frames, output or work_dir(spark, "etl-sample"), shards)
    return report.class_balance


def readable_frame_count(spark: SparkSession, folder: str) -> DataFrame:
    """Frames per delivery that are intact and before any bad frame."""
    frames = raw_records(spark, folder)
    return rec.readable(frames).groupBy("delivery_id").count()


def shard_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per shard's current file: frames, losses by cause, kept
    records, duplicates and signal share."""
    return audits.shard_quality_report(raw_records(spark, folder))


def feature_drift_by_landing_week(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing week of the shard file and feature: how the events the
    ETL keeps (each shard's current file, lenient rule) are distributed,
    and how far each week's mean lies from the mean over all weeks.

    A producer that changes its export shows up as a week whose means or
    non-finite counts stand out.  Weeks start on Monday (UTC); files with
    no entry in the landing log form a week of their own (null).
    """
    keys = ["delivery_id", "shard", "record_index"]
    current = rec.latest_files(raw_records(spark, folder))
    kept = rec.tolerant_rows(rec.decode(rec.readable(current), keys, intact=True), keys)
    # One row per logged delivery: broadcast only when proven small.
    weeks = small_lookup(
        audits.distinct_log(shard_deliveries(spark, folder)).select(
            "delivery_id", F.to_date(F.date_trunc("week", "landed_at")).alias("landing_week")
        )
    )
    return profile.feature_drift(kept.join(weeks, "delivery_id", "left"), "landing_week")


def producer_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per producer: deliveries, missing and short files, unstated claims
    and production times, late deliveries and mean lag, to tell which
    exporting job needs attention."""
    return audits.producer_delivery_report(raw_records(spark, folder), shard_deliveries(spark, folder))


def current_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events of each shard's current file, cleaned by the strict rules as the archive is."""
    keys = ["shard", "record_index"]
    decoded = rec.decode(rec.readable(rec.latest_files(raw_records(spark, folder))), keys, intact=True)
    return quality.validate_clean(rec.name_features(decoded.where(F.col("error").isNull()), keys))


def producer_withdrawal_job(spark: SparkSession, folder: str, producer: str = "exporter-01", output: str | None = None) -> DataFrame:
    """Take a faulty producer's files out of the clean event table under ``output``.

    Each shard goes back to its latest file from elsewhere, or leaves the table.
    Returns the shards that changed, with the events removed and restored.  The
    table is built first if there is none yet; spelling and white space around
    the producer's name don't matter.
    """
    tables = ingest.StreamTables(output or work_dir(spark, "clean-events"))
    frames = raw_records(spark, folder).withColumn("landed", F.col("delivery_id"))
    if ingest.published_version(spark, tables) is None:
        ingest.merge_deliveries(frames, tables)
    name = F.lower(F.regexp_replace("producer", r"^\s+|\s+$", ""))
    withdrawn = shard_deliveries(spark, folder).where(name == producer.strip().lower()).select("delivery_id")
    return ingest.withdraw_deliveries(frames, withdrawn, tables)


def archive_shift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each feature of the current shard files has moved from the archive,
    per class: a forest trained on the archive may no longer suit what moved far.
    Both sides are cleaned by the strict rules."""
    return shift.feature_shift(quality.validate_clean(archive_events(spark, folder)), current_events(spark, folder))
