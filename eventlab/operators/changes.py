"""What a repeated delivery of a shard file changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import FEATURES, LABEL
from ..session import small_lookup
from ..sources import records as rec


def delivery_changes(frames: DataFrame) -> DataFrame:
    """A change feed of clean events between consecutive deliveries of each shard.

    One row per event that differs: shard, delivery_id (of the later file),
    record_index, change ('insert', 'delete' or 'update') and the event as it is
    in the later file (null when deleted).  Applied in order to the events of a
    shard's first delivery, the changes give those of its last.

    Every event goes to the comparison with the file before its own and the one
    after it.  Events meet by record, so a huge shard is spread over all tasks.
    """
    by_shard = Window.partitionBy("shard").orderBy("delivery_id")
    files = frames.select("shard", "delivery_id").distinct().select(
        "shard", "delivery_id", F.lag("delivery_id").over(by_shard).alias("previous"), F.lead("delivery_id").over(by_shard).alias("next")
    )
    files = small_lookup(files.where("previous is not null or next is not null"))
    repeated = frames.join(files.select("shard", "delivery_id"), ["shard", "delivery_id"], "left_semi")
    clean = rec.tolerant_rows(rec.decode(rec.readable(repeated), rec.FRAME_KEYS, intact=True), rec.FRAME_KEYS)
    event = F.struct(LABEL, *FEATURES)
    sides = F.array(
        F.struct(F.when(F.col("previous").isNotNull(), F.col("delivery_id")).alias("delivery_id"), F.lit(True).alias("later")),
        F.struct(F.col("next").alias("delivery_id"), F.lit(False).alias("later")),
    )
    met = clean.join(files, ["shard", "delivery_id"]).select("shard", "record_index", event.alias("event"), F.explode(sides).alias("side"))
    met = met.where("side.delivery_id is not null").groupBy("shard", "side.delivery_id", "record_index").agg(
        F.max(F.when(F.col("side.later"), F.col("event"))).alias("new"), F.max(F.when(~F.col("side.later"), F.col("event"))).alias("old")
    )
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").when(F.col("old") != F.col("new"), "update")
    return met.select("shard", "delivery_id", "record_index", change.alias("change"), "new.*").where("change is not null")
