"""Mix document sources to target weights by an exact word budget per source.

Every document gets a hash-random key.  Within a source, documents are
sorted by key, in ranges of the key that are summed apart from each other,
so a source of any size is spread over many tasks.  A running sum of words
then tells which documents fall inside the source's budget.  A budget above
the source's size takes every document again in a further epoch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlab.llm.staging import Staging

WORD = r"[^\x20\x09-\x0D]+"
SEPARATOR = r"[\x20\x09-\x0D]+"
#: Key ranges per source.  The table of range sums has at most this many rows per source.
RANGES = 4096


def fill_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight, no target above ``most`` times its size; what
    exceeds that is shared again by weight among the others."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), total
    while open_:
        share = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if most * sizes[i] <= share * weights[i]}
        if not full:
            for i in open_:
                targets[i] = share * weights[i]
            break
        for i in sorted(full):
            targets[i] = float(most * sizes[i])
            left -= targets[i]
        open_ -= full
    return targets


def plan_mix(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), total_share: float = 1.5, most: float = 2.0, seed: int = 0
) -> DataFrame:
    """Decide how many words of each document a mix takes.

    Sources, ordered by code point with null last, take ``weights`` in turn.
    The mix holds ``total_share`` times all words, and no source more than
    ``most`` times its own.  Returns doc_id, source, size, source_size,
    target (of the source), taken: the last counts repeated epochs, and the
    document in which a budget ends is taken in part.  A null or empty text
    has size 0 and is never taken; repeated rows count each on their own.
    The table of sources, one row each, passes through the driver.
    """
    spark = docs.sparkSession
    staging = Staging(spark, "mixing")
    key = F.xxhash64(F.lit(seed), "doc_id", "text")
    sizes = staging.save(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            key.alias("key"),
            F.pmod(F.shiftrightunsigned(key, 40), F.lit(RANGES)).alias("range"),
        ),
        "sizes",
    )
    ranges = sizes.groupBy("source", "range").agg(F.sum("size").alias("words"))
    ranges = staging.save(ranges, "ranges")
    found = ranges.groupBy("source").agg(F.sum("words").alias("words")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    source_sizes = [r["words"] for r in found]
    turn = [float(weights[i % len(weights)]) for i in range(len(found))]
    targets = fill_targets(source_sizes, turn, total_share * sum(source_sizes), most)
    budgets = spark.createDataFrame(
        [(r["source"], r["words"], t) for r, t in zip(found, targets)], "name string, source_size long, target double"
    )
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(
        F.col("source").alias("name"), F.col("range").alias("part"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start")
    )
    starts = starts.join(budgets.withColumnRenamed("name", "budget_name"), F.col("name").eqNullSafe(F.col("budget_name")))
    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = sizes.withColumn("through", F.sum("size").over(inside)).join(
        starts, F.col("source").eqNullSafe(F.col("name")) & (F.col("range") == F.col("part"))
    )
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    before = F.col("start") + F.col("through") - F.col("size")
    taken = epochs * F.col("size") + F.least(F.col("size"), F.greatest(F.lit(0), rest - before))
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus itself, with the columns of ``docs``: a row for every
    time that a document is taken; where a budget ends inside a document, its
    text stops after the last word taken.  Rows may share a doc_id or have none,
    but must not repeat both id and text."""
    columns = docs.columns
    docs = Staging(docs.sparkSession, "mixed-documents").with_row_ids(docs)
    plan = plan_mix(docs.withColumn("doc_id", F.col("_row_id")), **settings).filter("taken > 0")
    plan = plan.select(F.col("doc_id").alias("_id"), F.col("size").alias("_size"), F.col("taken").alias("_taken"))
    taken = docs.join(plan, docs["_row_id"] == plan["_id"])
    copies = F.ceil(F.col("_taken") / F.col("_size")).cast("int")
    taken = taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies)))
    words = F.col("_taken") - (F.col("_copy") - 1) * F.col("_size")
    leading = F.when(F.col("text").rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    rest = F.element_at(F.split("text", SEPARATOR, (words + 1 + leading).cast("int")), -1)
    text = F.when(words >= F.col("_size"), F.col("text")).otherwise(
        F.expr("substring(text, 1, length(text) - length(_rest))")
    )
    taken = taken.withColumn("_rest", F.when(words < F.col("_size"), rest))
    return taken.withColumn("text", text).select(*columns)


def source_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of the ``documents`` table in a folder, one row per document."""
    return plan_mix(spark.read.parquet(f"{folder}/documents.parquet"))
