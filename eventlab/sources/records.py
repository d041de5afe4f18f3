"""Framed records held as a table: one row per frame of a delivered file.

Each ``delivery_id`` is one file whose frames, in ``record_index`` order,
make up the file.  The helpers here check frames, find where each file
becomes unreadable, pick each shard's latest delivery and decode records.
Frame checks and decoding run in ``mapInArrow`` over Arrow batches; every
other step is a DataFrame operation.

Scale notes: a single shard may hold a third of all rows, so nothing here
groups the rows of one file into one task.  Per-file facts (the first bad
frame, the latest delivery of a shard) are small aggregates with map-side
combining; they are joined back through :func:`small_lookup`, which
broadcasts them only after counting them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import frames as fr
from ..functions.columns import truncated_label, truncated_label_ok, zero_negative
from ..schema import FEATURES, SENTINEL_COLUMNS, SPLIT_NAMES
from ..session import ship_code, small_lookup

FRAME_KEYS = ["delivery_id", "shard", "record_index"]


def _ddl(df: DataFrame, cols: list[str]) -> str:
    return ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in cols)


def check(frames: DataFrame, keep: list[str] | None = None, decode: bool = False,
          digest: bool = False, intact: bool = False) -> DataFrame:
    """Add ``status`` and ``n_bytes`` (and decode columns, or a SHA-256
    ``digest`` of the record data, if asked) per frame.

    ``keep`` names the input columns to carry through (default: all but the
    frame bytes).  ``intact`` says that the frames are :func:`readable` ones,
    whose checksums need no second look.  Narrow: no shuffle.
    """
    keep = keep if keep is not None else [c for c in frames.columns if c != "frame"]
    schema = _ddl(frames, keep) + ", " + fr.CHECK_FIELDS
    if decode:
        schema += ", " + fr.DECODE_FIELDS
    if digest:
        schema += ", digest binary"
    cols = list(dict.fromkeys(keep + ["frame"]))
    ship_code()
    source = frames.select(*cols)

    def run(batches):
        return fr.check_batches(batches, keep, decode=decode, digest=digest, intact=intact)

    return source.mapInArrow(run, schema)


def decode(frames: DataFrame, keep: list[str] | None = None, intact: bool = False) -> DataFrame:
    """Check and decode every frame; ``error`` names the first failed check."""
    return check(frames, keep, decode=True, intact=intact)


def first_bad_frames(frames: DataFrame) -> DataFrame:
    """One row per delivery with a cut or failing frame.

    Columns: delivery_id, shard, first_bad_index, problem ('cut' or 'checksum').
    """
    return first_bad_checked(check(frames, FRAME_KEYS))


def first_bad_checked(checked: DataFrame) -> DataFrame:
    """:func:`first_bad_frames` of frames that :func:`check` has seen."""
    return (
        checked.where(F.col("status") != fr.FRAME_OK)
        .groupBy("delivery_id")
        .agg(
            F.first("shard").alias("shard"),
            F.min("record_index").alias("first_bad_index"),
            F.min_by("status", "record_index").alias("problem"),
        )
    )


def readable(frames: DataFrame, bad: DataFrame | None = None) -> DataFrame:
    """Frames before the first cut or failing frame of their delivery.

    ``bad`` is the per-delivery table of :func:`first_bad_frames`; it is
    computed (and size-checked for broadcast) when not given.
    """
    if bad is None:
        bad = small_lookup(first_bad_frames(frames).select("delivery_id", "first_bad_index"))
    return (
        frames.join(bad.select("delivery_id", "first_bad_index"), "delivery_id", "left")
        .where(F.col("first_bad_index").isNull() | (F.col("record_index") < F.col("first_bad_index")))
        .drop("first_bad_index")
    )


def latest_deliveries(frames: DataFrame) -> DataFrame:
    """Each shard's greatest delivery_id: (shard, delivery_id)."""
    return frames.groupBy("shard").agg(F.max("delivery_id").alias("delivery_id"))


def latest_files(frames: DataFrame) -> DataFrame:
    """Only the frames of each shard's latest delivery."""
    latest = small_lookup(latest_deliveries(frames))
    return frames.join(latest, ["shard", "delivery_id"], "left_semi")


def split_of(shard: Column) -> Column:
    """The split named by the first directory of a shard path
    ('training' -> 'train'; other folder names are kept as they are)."""
    first = F.substring_index(shard, "/", 1)
    names = F.create_map(*[F.lit(x) for pair in SPLIT_NAMES.items() for x in pair])
    return F.coalesce(names[first], first)


def name_features(decoded: DataFrame, keys: list[str]) -> DataFrame:
    """Spread the 28 decoded floats over named float columns after the label."""
    return decoded.select(
        *keys,
        F.col("label"),
        *[F.col("floats")[i].cast("float").alias(name) for i, name in enumerate(FEATURES)],
    )


def tolerant_rows(decoded: DataFrame, keys: list[str]) -> DataFrame:
    """Records kept by the tolerant rule: decoded, label truncated to 0 or 1,
    negative jet momenta set to zero; other values as decoded."""
    named = name_features(decoded.where(F.col("error").isNull()), keys)
    kept = named.where(truncated_label_ok(F.col("label").cast("double")))
    repaired = {
        c: zero_negative(F.col(c), named.schema[c].dataType) for c in SENTINEL_COLUMNS
    }
    return kept.withColumn("label", truncated_label(F.col("label").cast("double"))).withColumns(repaired)


def reject_reason(decoded: DataFrame, first_bad: Column) -> Column:
    """Why the tolerant rule does not keep a frame, or null if it does.

    ``first_bad`` is the delivery's first bad record_index (null if none).
    """
    idx = F.col("record_index")
    return (
        F.when(first_bad.isNotNull() & (idx == first_bad), F.lit("frame"))
        .when(first_bad.isNotNull() & (idx > first_bad), F.lit("after_frame"))
        .when(F.col("error").isNotNull(), F.lit("decode"))
        .when(~truncated_label_ok(F.col("label").cast("double")), F.lit("label"))
    )
