"""Audits of delivered record files and of the delivery log.

Inputs are the frame table (one row per frame of a delivered file) and
the landing log of deliveries.  Per-file facts are small aggregates joined
back through size-checked lookups; nothing gathers the frames of one file
into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.frames import FRAME_OK
from ..schema import FLOAT_BLOCK_BYTES
from ..session import small_lookup
from ..sources import records as rec


def frame_checksum_audit(frames: DataFrame) -> DataFrame:
    """One row per delivery with a cut or failing frame: where, what, and
    how many frames (that one and all later ones) are lost."""
    bad = small_lookup(rec.first_bad_frames(frames))
    lost = (
        frames.select("delivery_id", "record_index")
        .join(bad, "delivery_id")
        .where(F.col("record_index") >= F.col("first_bad_index"))
        .groupBy("delivery_id", "shard", "first_bad_index", "problem")
        .agg(F.count(F.lit(1)).alias("records_lost"))
    )
    return lost.select("delivery_id", "shard", "first_bad_index", "problem", "records_lost")


def duplicate_record_audit(frames: DataFrame) -> DataFrame:
    """Records of the current files whose data repeats an earlier record.

    Current files are each shard's latest delivery; only intact frames
    count.  Records are ordered by shard path (byte order), then
    record_index.  Content is compared through its SHA-256 digest and
    length; the earliest copy of each content is reported beside every
    later copy.  A group of copies is found by one aggregation (partial
    results combine on the map side even when one content repeats a
    third of all rows), then joined back.
    """
    current = rec.latest_files(frames)
    # The digest is computed next to the checksums, so frame bytes are not
    # shipped back from the Python worker.
    checked = rec.check(current, ["shard", "record_index"], digest=True)
    intact = checked.where(F.col("status") == FRAME_OK).select("shard", "record_index", "digest", "n_bytes")
    firsts = (
        intact.groupBy("digest", "n_bytes")
        .agg(
            F.min(F.struct("shard", "record_index")).alias("first"),
            F.count(F.lit(1)).alias("copies"),
        )
        .where(F.col("copies") > 1)
    )
    dup = intact.join(firsts, ["digest", "n_bytes"]).where(
        (F.col("shard") != F.col("first.shard")) | (F.col("record_index") != F.col("first.record_index"))
    )
    return dup.select(
        "shard", "record_index",
        F.col("first.shard").alias("first_shard"), F.col("first.record_index").alias("first_record_index"),
    )


def payload_layout_summary(frames: DataFrame) -> DataFrame:
    """Readable records per (marker_offset, payload_bytes), every delivery counted."""
    decoded = rec.decode(frames, ["delivery_id"])
    found = decoded.where((F.col("status") == FRAME_OK) & F.col("marker_offset").isNotNull())
    return found.groupBy("marker_offset", "payload_bytes").agg(F.count(F.lit(1)).alias("n"))


def record_inspect(frames: DataFrame) -> DataFrame:
    """Payload layout of every readable record and each float by position."""
    decoded = rec.decode(frames, ["delivery_id", "record_index"])
    found = decoded.where((F.col("status") == FRAME_OK) & F.col("marker_offset").isNotNull())
    after = F.col("payload_bytes") - F.col("marker_offset") - 2
    float_bytes = F.least(F.lit(FLOAT_BLOCK_BYTES), after)
    laid = found.select(
        "delivery_id", "record_index", "payload_bytes",
        float_bytes.cast("int").alias("float_bytes"),
        (float_bytes / 4).cast("int").alias("n_floats"),
        F.posexplode("floats").alias("idx", "value"),
    )
    return laid.select(
        "delivery_id", "record_index", "payload_bytes", "float_bytes", "n_floats",
        F.col("idx").cast("int").alias("idx"),
        F.format_string("feature_%02d", F.col("idx")).alias("name"),
        F.col("value").cast("float").alias("value"),
    )


def distinct_log(deliveries: DataFrame) -> DataFrame:
    """The landing log with exact repeated entries counted once.

    Entries with one delivery_id are exact copies, so one row per id is
    kept (an aggregation with map-side combining, not a global sort).
    """
    cols = [c for c in deliveries.columns if c != "delivery_id"]
    return deliveries.groupBy("delivery_id").agg(*[F.first(c).alias(c) for c in cols])


def late_delivery_report(deliveries: DataFrame, limit_seconds: float = 86_400.0) -> DataFrame:
    """Lag from production to landing per delivery, flagged when over the limit."""
    log = distinct_log(deliveries)
    # Difference in microseconds, valid for timestamps with or without a zone.
    lag = F.expr("timestampdiff(MICROSECOND, produced_at, landed_at)")
    return log.select(
        "delivery_id", "shard", "landed_at",
        (lag.cast("double") / 1e6).alias("lag_seconds"),
    ).withColumn("is_late", F.col("lag_seconds") > F.lit(float(limit_seconds)))


def latest_delivery_per_shard(deliveries: DataFrame) -> DataFrame:
    """Each shard's latest delivery (greatest landed_at, then delivery_id)
    and how many distinct deliveries it had."""
    log = distinct_log(deliveries)
    return log.groupBy("shard").agg(
        F.max(F.struct("landed_at", "delivery_id")).alias("latest"),
        F.count(F.lit(1)).alias("n_deliveries"),
    ).select("shard", F.col("latest.delivery_id").alias("delivery_id"),
             F.col("latest.landed_at").alias("landed_at"), "n_deliveries")


def manifest_reconcile(frames: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every delivery in the log or the frame table: logged?, file arrived?,
    and does its readable frame count match the claim?"""
    log = distinct_log(deliveries).select(
        "delivery_id", F.col("shard").alias("log_shard"), "claimed_records", F.lit(True).alias("listed")
    )
    checked = rec.check(frames, ["delivery_id", "shard", "record_index"])
    files = checked.groupBy("delivery_id").agg(
        F.first("shard").alias("file_shard"),
        F.count(F.lit(1)).alias("frames"),
        F.min(F.when(F.col("status") != FRAME_OK, F.col("record_index"))).alias("first_bad"),
    )
    both = log.join(files, "delivery_id", "full")
    frames_n = F.coalesce(F.col("frames"), F.lit(0)).cast("long")
    intact = F.when(F.col("frames").isNull(), F.lit(0)).otherwise(
        F.coalesce(F.col("first_bad"), F.col("frames"))
    ).cast("long")
    out = both.select(
        "delivery_id",
        F.coalesce("log_shard", "file_shard").alias("shard"),
        F.coalesce("listed", F.lit(False)).alias("listed"),
        F.col("frames").isNotNull().alias("has_file"),
        "claimed_records",
        frames_n.alias("frames"),
        intact.alias("intact_frames"),
    )
    complete = (
        F.when(F.col("claimed_records").isNull(), F.lit(None).cast("boolean"))
        .when(~F.col("has_file"), F.lit(False))
        .otherwise((F.col("claimed_records") == F.col("frames")) & (F.col("frames") == F.col("intact_frames")))
    )
    return out.withColumn("complete", complete)


def producer_delivery_report(frames: DataFrame, deliveries: DataFrame, limit_seconds: float = 86_400.0) -> DataFrame:
    """Per producer (trimmed and lower-cased, so spellings of one name count
    together): logged deliveries, deliveries whose file never arrived, files
    with fewer intact frames than claimed, deliveries without a claim or a
    production time, late deliveries and the mean lag in hours.

    Files that arrived without a log entry form the null producer.  Built
    from the manifest check (one row per delivery) and the log, both keyed
    by delivery_id, so only per-delivery rows are joined.
    """
    log = distinct_log(deliveries).select(
        "delivery_id", F.lower(F.regexp_replace("producer", r"^\s+|\s+$", "")).alias("producer"),
        (F.expr("timestampdiff(MICROSECOND, produced_at, landed_at)").cast("double") / 1e6).alias("lag_seconds"),
    )
    per_delivery = manifest_reconcile(frames, deliveries).join(log, "delivery_id", "left")
    listed = F.col("listed")
    return per_delivery.groupBy("producer").agg(
        F.count_if(listed).alias("deliveries"),
        F.count_if(~listed).alias("unlisted_files"),
        F.count_if(listed & ~F.col("has_file")).alias("missing_files"),
        F.count_if(F.col("has_file") & (F.col("intact_frames") < F.col("claimed_records"))).alias("short_files"),
        F.count_if(listed & F.col("claimed_records").isNull()).alias("unclaimed"),
        F.count_if(listed & F.col("lag_seconds").isNull()).alias("unknown_produced"),
        F.count_if(F.col("lag_seconds") > F.lit(float(limit_seconds))).alias("late"),
        F.bround(F.avg("lag_seconds") / 3600.0, 4).alias("mean_lag_hours"),
    )


def reject_table(current: DataFrame) -> DataFrame:
    """Every frame of the given files that the tolerant rule does not keep,
    with its reason and raw frame bytes."""
    bad = small_lookup(rec.first_bad_frames(current).select("delivery_id", "first_bad_index"))
    decoded = rec.decode(current, ["delivery_id", "shard", "record_index", "frame"])
    with_bad = decoded.join(bad, "delivery_id", "left")
    reason = rec.reject_reason(with_bad, F.col("first_bad_index"))
    return with_bad.select("delivery_id", "shard", "record_index", reason.alias("reason"), "frame").where(
        F.col("reason").isNotNull()
    )


def shard_quality_report(frames: DataFrame) -> DataFrame:
    """Per shard, for its latest delivery: frames, readable frames, records
    lost to decoding and to the label rule, records kept, records whose
    content repeats an earlier record, and the signal share of kept records.

    Built from the same per-frame outcomes as the reject table, in one
    grouped aggregation per shard, plus the duplicate audit's per-record
    result.
    """
    from ..functions.columns import truncated_label

    current = rec.latest_files(frames)
    dups = duplicate_record_audit(frames).groupBy("shard").agg(F.count(F.lit(1)).alias("duplicates"))
    # Each frame's outcome from one decode and the per-delivery first bad
    # frame (a size-checked lookup): no join of frame rows against frame rows.
    bad = small_lookup(rec.first_bad_frames(current).select("delivery_id", "first_bad_index"))
    decoded = rec.decode(current, ["delivery_id", "shard", "record_index"]).join(bad, "delivery_id", "left")
    outcome = decoded.withColumn("reason", rec.reject_reason(decoded, F.col("first_bad_index")))
    label = truncated_label(F.col("label").cast("double"))
    kept = F.col("reason").isNull()
    per_shard = outcome.groupBy("shard").agg(
        F.first("delivery_id").alias("delivery_id"),
        F.count(F.lit(1)).alias("frames"),
        F.count_if(~F.col("reason").isin("frame", "after_frame") | kept).alias("readable"),
        F.count_if(F.col("reason") == "decode").alias("decode_failures"),
        F.count_if(F.col("reason") == "label").alias("label_rejects"),
        F.count_if(kept).alias("kept"),
        F.count_if(kept & (label == 1)).alias("signal"),
    )
    return per_shard.join(dups, "shard", "left").select(
        "shard", "delivery_id", "frames", "readable", "decode_failures", "label_rejects", "kept",
        F.coalesce(F.col("duplicates"), F.lit(0)).cast("long").alias("duplicates"),
        F.try_divide(F.lit(100.0) * F.col("signal"), F.col("kept").cast("double")).alias("signal_pct"),
    )
