"""Consistent-hash sharding with virtual nodes and bounded loads.

Every shard owns many points on a ring, and a document belongs to the first
point clockwise from the hash of its id.  A shard that is full passes what
overflows on clockwise, so no shard exceeds its bound, and adding a shard or
documents moves few others.  The ring is cut into a fixed number of cells;
loads are summed, and placed, by cell, so what the driver sees does not grow
with the data.
"""

from __future__ import annotations

from bisect import bisect_left
from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlab.llm.staging import Staging

CELLS = 1 << 16
POINTS_PER_SHARD = 128
ROW_BYTES = 8


def ring_points(shards: int, points: int = POINTS_PER_SHARD, cells: int = CELLS) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, in ring order."""
    spot = lambda shard, k: int.from_bytes(blake2b(f"{shard}/{k}".encode(), digest_size=8).digest(), "big") % cells
    return sorted((spot(shard, k), shard) for shard in range(shards) for k in range(points))


def place_cells(loads: dict[int, int], shards: int, slack: float, cells: int = CELLS) -> dict[int, int]:
    """The shard of every cell: the first one clockwise that has room for it.

    A shard has room up to ``1 + slack`` times the mean load.  Heavy cells are
    placed first; one that fits nowhere goes to the least loaded shard.
    """
    ring = ring_points(shards, cells=cells)
    room = (1 + slack) * sum(loads.values()) / shards
    filled, placed = [0] * shards, {}
    for cell, load in sorted(loads.items(), key=lambda x: (-x[1], x[0])):
        at, tried = bisect_left(ring, (cell, -1)), set()
        for step in range(len(ring)):
            shard = ring[(at + step) % len(ring)][1]
            if shard not in tried and filled[shard] + load <= room:
                break
            tried.add(shard)
            if len(tried) == shards:
                shard = min(range(shards), key=lambda s: (filled[s], s))
                break
        filled[shard] += load
        placed[cell] = shard
    return placed


def shard_documents(docs: DataFrame, shards: int = 24, slack: float = 0.0005) -> DataFrame:
    """Put every document into a shard so that the shards' bytes are near equal.

    A document weighs the UTF-8 bytes of its text (null: none) plus 8.  Returns
    one row per input row: doc_id, size, text_crc32 (of the text; null as
    empty), shard, slot (position in the shard, without gaps from 0).  Rows
    without an id are placed by their text.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    rows = rows.withColumn("spot", F.xxhash64(F.coalesce(F.col("doc_id"), F.col("text_crc32"))))
    rows = rows.withColumn("cell", F.pmod(F.shiftrightunsigned("spot", 40), F.lit(CELLS)).cast("int"))
    rows = Staging(spark, "sharding").save(rows, "rows")
    cells = rows.groupBy("cell").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    placed = place_cells({r["cell"]: r["bytes"] for r in cells}, shards, slack)
    starts, following = [], [0] * shards
    for r in sorted(cells):
        shard = placed[r["cell"]]
        starts.append((r["cell"], shard, following[shard]))
        following[shard] += r["rows"]
    starts = spark.createDataFrame(starts, "cell int, shard int, start long")
    order = Window.partitionBy("cell").orderBy("spot", "doc_id", "text_crc32", "size")
    # At most CELLS rows of three numbers.
    numbered = rows.withColumn("at", F.row_number().over(order)).join(F.broadcast(starts), "cell")
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("at") - 1).alias("slot"))


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Shards 0 to 23 of the ``documents`` table in a folder."""
    placed = shard_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})
