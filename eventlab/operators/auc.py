"""ROC AUC of scores against a binary label, exact and approximate.

AUC is the Mann-Whitney statistic with ties worth one half.  With class
counts per distinct score (p positives, n negatives) and b negatives
strictly below the score, AUC = sum(p * (2b + n)) / (2 P N).

Exact: the per-value class counts are range partitioned (Spark samples
the bounds, so partitions are balanced even when one group holds most
rows) and sorted within partitions.  A first pass totals the negatives of
each (partition, group) segment - a table of about one row per
partition - which gives every segment its offset; a second pass computes
running sums inside each partition.  Both passes go through a partition
batch by batch, so no task ever holds a whole group or partition.

Approximate: each score is binned at approximate quantiles of both
classes, found in one aggregation with bounded memory, and values in one
bin count as ties.  With B bins per class the error is at most about
1 / (2B); edge values get bins of their own, so heavy ties stay exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from ..session import ship_code


def _segment_starts(batch: pa.RecordBatch, key_names: list[str]) -> np.ndarray:
    """First row of every run of equal keys in a sorted batch."""
    new_group = np.zeros(batch.num_rows, dtype=bool)
    new_group[0] = True
    for k in key_names:
        col = batch.column(k)
        a, b = col.slice(1), col.slice(0, len(col) - 1)
        differ = pc.or_(
            pc.fill_null(pc.not_equal(a, b), False), pc.not_equal(pc.is_null(a), pc.is_null(b))
        )
        new_group[1:] |= differ.to_numpy(zero_copy_only=False)
    return np.flatnonzero(new_group)


def _runs(batches: Iterator[pa.RecordBatch], key_names: list[str]):
    """Each non-empty batch of a sorted partition, with the first row and the
    key of every run in it.  One batch is in memory at a time."""
    for batch in batches:
        if batch.num_rows:
            starts = _segment_starts(batch, key_names)
            keys = [batch.column(k).take(pa.array(starts)).to_pylist() for k in key_names]
            yield batch, starts, list(zip(*keys)) if keys else [()] * len(starts)


def _segments(batches: Iterator[pa.RecordBatch], key_names: list[str], schema: pa.Schema):
    """Per partition: one row per key group with its lowest score and its
    negatives total.  A group that goes on in the next batch stays open."""
    from pyspark import TaskContext

    pid = TaskContext.get().partitionId()
    key = low = None
    total = 0
    for batch, starts, keys in _runs(batches, key_names):
        closed = []
        negatives = np.add.reduceat(batch.column("n").to_numpy().astype(np.int64), starts)
        lows = batch.column("s").take(pa.array(starts)).to_pylist()
        for following, score, n in zip(keys, lows, negatives.tolist()):
            if following != key:
                if key is not None:
                    closed.append((*key, low, pid, total))
                key, low, total = following, score, 0
            total += n
        yield _rows(closed, schema)
    if key is not None:
        yield _rows([(*key, low, pid, total)], schema)


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _contributions(batches: Iterator[pa.RecordBatch], key_names: list[str], offsets: dict):
    """Per batch and key group: sum of p * (2b + n), and class totals.

    ``offsets`` holds each group's negatives in earlier partitions; those of
    earlier batches are carried along.
    """
    from pyspark import TaskContext

    pid = TaskContext.get().partitionId()
    key, seen = None, 0
    for batch, starts, keys in _runs(batches, key_names):
        n = batch.column("n").to_numpy().astype(np.float64)
        p = batch.column("p").to_numpy().astype(np.float64)
        before = np.array([seen if k == key else offsets[(pid, *k)] for k in keys], dtype=np.float64)
        negatives, lengths = np.add.reduceat(n, starts), np.diff(np.append(starts, len(n)))
        cum = np.cumsum(n) - n
        below = cum + np.repeat(before - cum[starts], lengths)
        key, seen = keys[-1], before[-1] + negatives[-1]
        columns = [batch.column(k).take(pa.array(starts)) for k in key_names]
        columns += [
            pa.array(np.add.reduceat(p * (2.0 * below + n), starts)),
            pa.array(np.add.reduceat(p, starts).astype(np.int64)),
            pa.array(negatives.astype(np.int64)),
        ]
        yield pa.RecordBatch.from_arrays(columns, [*key_names, "u2", "p", "n"])


def exact_auc(
    long: DataFrame, keys: Sequence[str], score: str = "value", label: str = "label",
    partitions: int | None = None,
) -> DataFrame:
    """Exact AUC per group of ``keys``: columns keys, auc, n_signal, n_background.

    Rows with a null score are ignored; ``auc`` is null when a class is absent.
    The result has one row per group and is returned as a local DataFrame.
    """
    keys = list(keys)
    spark = long.sparkSession
    ship_code()
    s = F.col(score).cast("double")
    counts = (
        long.where(s.isNotNull())
        .groupBy(*keys, s.alias("s"))
        .agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n"))
    )
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [*keys, "s"]
    # Caching pins one set of range bounds: both passes below read exactly
    # the same partitions (a lost block is recomputed with the same bounds).
    ranged = counts.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    ranged = ranged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        key_fields = [ranged.schema[k] for k in keys]
        key_ddl = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in key_fields)
        key_names = list(keys)

        segment = StructType([
            *key_fields, StructField("s", DoubleType()), StructField("pid", IntegerType()), StructField("seg_n", LongType())
        ])
        segment_arrow = to_arrow_schema(segment)

        def seg(batches):
            return _segments(batches, key_names, segment_arrow)

        segs = ranged.mapInArrow(seg, segment).collect()
        # Offsets: negatives in earlier segments of the same group.  One
        # entry per (partition, group) segment, so the table stays small.
        by_group: dict[tuple, list] = {}
        for r in segs:
            by_group.setdefault(tuple(r[k] for k in keys), []).append((r["s"], r["pid"], r["seg_n"]))
        offsets: dict[tuple, int] = {}
        for gkey, items in by_group.items():
            running = 0
            for _, pid, seg_n in sorted(items):
                offsets[(pid, *gkey)] = running
                running += seg_n

        def contrib(batches):
            return _contributions(batches, key_names, offsets)

        parts = ranged.mapInArrow(contrib, key_ddl + "u2 double, p bigint, n bigint")
        rows = (
            parts.groupBy(*keys)
            .agg(F.sum("u2").alias("u2"), F.sum("p").alias("n_signal"), F.sum("n").alias("n_background"))
            .collect()
        )
    finally:
        ranged.unpersist()
    agg = spark.createDataFrame(rows, f"{key_ddl}u2 double, n_signal bigint, n_background bigint")
    denom = 2.0 * F.col("n_signal").cast("double") * F.col("n_background").cast("double")
    return agg.select(*keys, F.try_divide(F.col("u2"), denom).alias("auc"), "n_signal", "n_background")


def _binned_counts(batches, splits: dict[str, np.ndarray], label: str):
    """Class counts per (feature, bin) of a task's rows, bins found by binary search."""
    counts = {c: np.zeros((2, len(edges) + 1), dtype=np.int64) for c, edges in splits.items()}
    for batch in batches:
        signal = batch.column(label).to_numpy(zero_copy_only=False) == 1
        for c, edges in splits.items():
            column = batch.column(c)
            known = column.is_valid().to_numpy(zero_copy_only=False)
            bins = np.searchsorted(edges, column.to_numpy(zero_copy_only=False)[known], side="right")
            for k, rows in enumerate((~signal[known], signal[known])):
                counts[c][k] += np.bincount(bins[rows], minlength=len(edges) + 1)
    for c, (n, p) in counts.items():
        used = np.flatnonzero(p + n)
        yield pa.RecordBatch.from_pydict({
            "feature": pa.array([c] * len(used), type=pa.string()),
            "bin": pa.array(used.astype(np.int32)),
            "p": pa.array(p[used]),
            "n": pa.array(n[used]),
        })


def approx_auc(
    wide: DataFrame, features: Sequence[str], label: str = "label", bins: int = 500,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate AUC per feature of a wide table: feature, auc, n_signal, n_background.

    Error bound: at most 1/(2*bins) + 1/accuracy (0.0011 by default).
    """
    from pyspark.sql import Window

    features = list(features)
    spark = wide.sparkSession
    ship_code()
    probs = [i / bins for i in range(1, bins)]
    rows = wide.where(F.col(label).isin(0, 1)).select(label, *[F.col(c).cast("double").alias(c) for c in features])
    # Bounded: features x classes x bins values.
    quantiles = [rows.where(F.col(label) == k).approxQuantile(features, probs, 1 / accuracy) for k in (0, 1)]
    points = {c: {x for found in quantiles for x in found[i]} for i, c in enumerate(features)}
    splits = {}
    for c in features:
        pts = np.array(sorted(points[c]), dtype=np.float64)
        # Each edge value v gets the bin [v, nextafter(v)), holding v alone.
        splits[c] = np.union1d(pts, np.nextafter(pts, np.inf))

    def run(batches):
        return _binned_counts(batches, splits, label)

    counts = (
        rows.mapInArrow(run, "feature string, bin int, p bigint, n bigint")
        .groupBy("feature", "bin")
        .agg(F.sum("p").alias("p"), F.sum("n").alias("n"))
    )
    # At most 2 * features * bins rows per feature: a window per feature is small.
    w = Window.partitionBy("feature").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("below", F.coalesce(F.sum("n").over(w), F.lit(0)))
    contrib = F.col("p").cast("double") * (2.0 * F.col("below").cast("double") + F.col("n").cast("double"))
    agg = counts.groupBy("feature").agg(
        F.sum(contrib).alias("u2"), F.sum("p").alias("n_signal"), F.sum("n").alias("n_background")
    )
    denom = 2.0 * F.col("n_signal").cast("double") * F.col("n_background").cast("double")
    return agg.select("feature", F.try_divide(F.col("u2"), denom).alias("auc"), "n_signal", "n_background")
