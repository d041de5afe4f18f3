"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors with a cosine of at least ``t`` lie within ``sqrt(2 - 2t)`` of
each other.  Vectors are sorted by the cells of a grid of that width over
their leading principal dimensions and cut into blocks of the sequence.
Pairs of blocks are joined recursively: an interval is split until its
bounding box proves that it is too far away, or until it is small enough to
compare outright.  On data without leading dimensions the boxes overlap and
every block meets every other one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlab.llm.components import connected_components
from eventlab.llm.staging import Staging
from eventlab.session import ship_code

LEADING = 6
BLOCK_ROWS = 4096
LEAF_ROWS = 512
#: Vectors from which the principal dimensions are found; they only steer what is skipped.
FIT_VECTORS = 5000


def unit_rows(lists: pa.ListArray, size: int) -> np.ndarray:
    """Vectors of an Arrow column scaled to length 1; shorter ones are filled with zeros."""
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = lists.value_lengths().to_numpy()
    rows = np.zeros((len(lengths), size))
    rows[np.arange(size) < lengths[:, None]] = values
    # Scaling by the largest component first keeps squares in range.
    rows /= np.abs(rows).max(axis=1, keepdims=True, initial=0)
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def join_intervals(a: np.ndarray, b: np.ndarray, leading: tuple[np.ndarray, np.ndarray], least: float) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs of two sequences of unit vectors with a cosine of at least ``least``."""
    reach, rough = 2 - 2 * least + 1e-9, (a.astype(np.float32), b.astype(np.float32))
    found_a, found_b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    open_ = [(0, len(a), 0, len(b))]
    while open_:
        a0, a1, b0, b1 = open_.pop()
        if a0 == a1 or b0 == b1:
            continue
        x, y = leading[0][a0:a1], leading[1][b0:b1]
        gap = np.maximum(0, np.maximum(y.min(axis=0) - x.max(axis=0), x.min(axis=0) - y.max(axis=0)))
        if (gap**2).sum() > reach:
            continue
        if max(a1 - a0, b1 - b0) > LEAF_ROWS:
            if a1 - a0 >= b1 - b0:
                middle = (a0 + a1) // 2
                open_ += [(a0, middle, b0, b1), (middle, a1, b0, b1)]
            else:
                middle = (b0 + b1) // 2
                open_ += [(a0, a1, b0, middle), (a0, a1, middle, b1)]
            continue
        i, j = np.nonzero(rough[0][a0:a1] @ rough[1][b0:b1].T >= least - 1e-5)
        i, j = i + a0, j + b0
        for at in range(0, len(i), 1 << 15):  # single precision proposes, double precision decides
            p, q = i[at : at + (1 << 15)], j[at : at + (1 << 15)]
            close = np.einsum("ij,ij->i", a[p], b[q]) >= least
            found_a.append(p[close])
            found_b.append(q[close])
    return np.concatenate(found_a), np.concatenate(found_b)


def spanning_links(i: np.ndarray, j: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For links among n nodes, each linked node and the smallest node of its group."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[i], label[j])
        following = label.copy()
        np.minimum.at(following, i, least)
        np.minimum.at(following, j, least)
        following = following[following]
        if (following == label).all():
            break
        label = following
    moved = np.flatnonzero(label != np.arange(n))
    return moved, label[moved]


def _principal(vectors: DataFrame, size: int) -> np.ndarray:
    """The leading principal dimensions of a bounded sample, one per column."""
    share = FIT_VECTORS / max(1, vectors.count())
    spot = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) / (1 << 20)
    rows = vectors.filter(spot < share).select("embedding").toArrow()["embedding"].combine_chunks()
    sample = unit_rows(rows, size) if len(rows) else np.eye(size)
    return np.linalg.eigh(np.cov(sample.T).reshape(size, size) if len(sample) > 1 else np.eye(size))[1][:, ::-1][:, :LEADING]


def _cells(vectors: DataFrame, size: int, axes: np.ndarray, width: float) -> DataFrame:
    """Adds the number of each vector's grid cell, in grid order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spot = np.floor(unit_rows(batch.column(1), size) @ axes / width).astype(np.int64) + 128
            cell = np.zeros(len(spot), dtype=np.int64)
            for k in range(spot.shape[1]):
                cell = cell << 8 | spot[:, k]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(cell)], ["vec_id", "embedding", "cell"])

    return vectors.mapInArrow(run, "vec_id long, embedding array<double>, cell long")


def _blocks(vectors: DataFrame, size: int, axes: np.ndarray) -> DataFrame:
    """One row per block of the grid order: its ids, unit vectors and bounding box."""

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cell", "ascending"), ("vec_id", "ascending")]).combine_chunks()
        rows = unit_rows(table["embedding"].combine_chunks(), size)
        leading = rows @ axes
        return pa.table(
            {
                "block": table["block"][:1],
                "ids": pa.array([table["vec_id"].to_numpy().tobytes()], pa.binary()),
                "rows": pa.array([rows.tobytes()], pa.binary()),
                "low": pa.array([leading.min(axis=0)]),
                "high": pa.array([leading.max(axis=0)]),
            }
        )

    schema = "block long, ids binary, rows binary, low array<double>, high array<double>"
    return vectors.groupBy("block").applyInArrow(pack, schema)


def _links(pairs: DataFrame, size: int, axes: np.ndarray, least: float) -> DataFrame:
    """Per pair of blocks, each linked vector: vec_id, n_links, centre (the smallest
    id of its group within the two blocks)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = [np.frombuffer(row[k], dtype=np.int64) for k in ("ids", "other_ids")]
                a, b = (np.frombuffer(row[k]).reshape(-1, size) for k in ("rows", "other_rows"))
                i, j = join_intervals(a, b, (a @ axes, b @ axes), least)
                if row["block"] == row["other"]:
                    i, j, nodes = i[i != j], j[i != j], ids[0]
                    counts = np.bincount(i, minlength=len(nodes))
                else:
                    nodes, j = np.concatenate(ids), j + len(a)
                    counts = np.bincount(i, minlength=len(nodes)) + np.bincount(j, minlength=len(nodes))
                order = np.argsort(nodes)
                place = np.empty_like(order)
                place[order] = np.arange(len(order))
                centre = np.arange(len(nodes))
                moved, to = spanning_links(place[i], place[j], len(nodes))
                centre[moved] = to
                linked = np.flatnonzero(counts[order])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (nodes[order][linked], counts[order][linked], nodes[order][centre[linked]])],
                    ["vec_id", "n_links", "centre"],
                )

    return pairs.mapInArrow(run, "vec_id long, n_links long, centre long")


def similar_embeddings(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Link every two vectors whose cosine, in double precision, is at least ``least``.

    Returns one row per input row: vec_id, n_links (other vectors linked
    directly), component_id (smallest vec_id reachable over links), kept
    (whether that is the row's own).  Vectors that are null, zero or hold
    null or non-finite components link with nothing, nor do rows without an
    id.  Of rows that repeat an id, the smallest vector is compared.
    Shorter vectors count as filled up with zeros.
    """
    ship_code()
    spark, staging = vectors.sparkSession, Staging(vectors.sparkSession, "embedding-join")
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    good = F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    usable = staging.save(vectors.filter(good).groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "vectors")
    size = usable.agg(F.max(F.size("embedding"))).first()[0] or 1
    axes, width = _principal(usable, size), float(np.sqrt(2 - 2 * least))
    placed = staging.save(_cells(usable, size, axes, width), "cells")
    # The grid has at most a few cells per leading dimension, whatever the number of vectors.
    cells = sorted((r["cell"], r["count"]) for r in placed.groupBy("cell").count().collect())
    plan, block, filled = [], 0, 0
    for cell, count in cells:
        if filled and filled + count > BLOCK_ROWS:
            block, filled = block + 1, 0
        parts = -(-count // BLOCK_ROWS)
        plan.append((cell, block, parts))
        block, filled = block + parts - 1, filled + count if parts == 1 else BLOCK_ROWS
    plan = spark.createDataFrame(plan, "cell long, first long, parts long")
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    placed = placed.join(F.broadcast(plan), "cell").withColumn("block", F.col("first") + part)
    blocks = staging.save(_blocks(placed.select("vec_id", "embedding", "cell", "block"), size, axes), "blocks")
    # Boxes within reach of each other share a slab of the first dimension, or lie in neighbouring ones.
    slab = lambda edge: F.floor(F.col(edge)[0] / width)
    boxes = blocks.select("block", "low", "high", F.explode(F.sequence(slab("low"), slab("high"))).alias("slab"))
    near = blocks.select(
        F.col("block").alias("other"),
        F.col("low").alias("other_low"),
        F.col("high").alias("other_high"),
        F.explode(F.sequence(slab("low") - 1, slab("high") + 1)).alias("slab"),
    )
    gaps = lambda a, b: F.zip_with(a, b, lambda low, high: F.greatest(low - high, F.lit(0.0)))
    squares = F.zip_with(gaps("other_low", "high"), gaps("low", "other_high"), lambda x, y: x * x + y * y)
    distance = F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)
    pairs = boxes.join(near, "slab").filter((F.col("block") <= F.col("other")) & (distance <= width**2 + 1e-9))
    pairs = staging.save(pairs.select("block", "other").distinct(), "pairs")
    others = blocks.select(F.col("block").alias("other"), F.col("ids").alias("other_ids"), F.col("rows").alias("other_rows"))
    full = pairs.join(blocks.select("block", "ids", "rows"), "block").join(others, "other")
    links = staging.save(_links(full, size, axes, least), "links")
    counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(links.select("vec_id", "centre"), staging).withColumnRenamed("node", "vec_id")
    component = F.coalesce("component", "vec_id")
    return vectors.select("vec_id").join(counts, "vec_id", "left").join(groups, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def similar_embedding_report(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of a folder's ``embeddings`` linked at a cosine of 0.9."""
    return similar_embeddings(spark.read.parquet(f"{folder}/embeddings.parquet"))
