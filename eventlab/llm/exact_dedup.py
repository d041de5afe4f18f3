"""Exact deduplication against a persistent index of text digests.

Texts are equal when they are identical after deleting all white space of
``[\\x20\\x09-\\x0D]``.  The index is a table with one row per distinct text,
bucketed and sorted by digest, so a new batch is compared with it by a
sort-merge anti-join that shuffles only the batch.  Everything runs on
built-in Spark expressions.

Null texts count as empty, and all empty texts are equal.  A null id is
treated as one more id.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlab.llm.staging import Staging

SEPARATORS = r"[\x20\x09-\x0D]+"
DEFAULT_BUCKETS = 64


def text_digest(text: Column) -> Column:
    """SHA-256, in lower-case hex, of a text without its white space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SEPARATORS, ""), 256)


class DigestIndex:
    """The distinct texts seen so far and the document kept for each.

    The table lives at ``location`` and outlasts the session; opening the
    same location again continues with what it holds.  The number of buckets
    is fixed when an index is first made: its folder is named for it, and an
    index that exists already keeps its own whatever ``buckets`` says.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int = DEFAULT_BUCKETS):
        path = spark._jvm.org.apache.hadoop.fs.Path(location)
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if files.exists(path):
            made = [f.getPath().getName().rpartition("-") for f in files.listStatus(path)]
            buckets = next((int(count) for name, _, count in made if name == "buckets"), buckets)
        self.spark, self.buckets = spark, buckets
        self.name = f"digest_index_{hashlib.md5(location.encode()).hexdigest()}"
        quoted = f"{location}/buckets-{buckets}".replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (digest STRING, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{quoted}'"
        )

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def append_new(self, texts: DataFrame) -> None:
        """Add the rows (digest, keep_id), one per digest, whose digest is not yet known."""
        known = self.table().select("digest").hint("merge")
        # All rows of a bucket go to one task, so each bucket gets one file however many tasks there are.
        bucket = F.pmod(F.hash("digest"), F.lit(self.buckets))
        new = texts.select("digest", "keep_id").join(known, "digest", "left_anti")
        new.repartition(self.buckets, bucket).write.insertInto(self.name)


def deduplicate(docs: DataFrame, index: DigestIndex | None = None) -> DataFrame:
    """Decide for every document whether it stays, and add new texts to the index.

    Of equal texts in ``docs`` the one with the most code points stays, then
    the one with the smallest doc_id; a text that the index already held
    keeps its earlier document.  Returns one row per input row: doc_id,
    keep_id, group_size (equal texts in ``docs``), kept, text_sha256.
    Without an index, one is made for this run alone.
    """
    spark = docs.sparkSession
    staging = Staging(spark, "exact-dedup")
    index = index or DigestIndex(spark, f"{staging.root}/index")
    digests = staging.save(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            text_digest(F.col("text")).alias("digest"),
            F.coalesce(F.length("text"), F.lit(0)).alias("points"),
        ),
        "digests",
    )
    best = F.min_by("doc_id", F.struct(-F.col("points"), F.col("doc_id").isNull(), "doc_id"))
    groups = staging.save(digests.groupBy("digest").agg(best.alias("keep_id"), F.count("*").alias("group_size")), "groups")
    index.append_new(groups)
    decided = staging.save(
        groups.select("digest", "group_size").join(index.table().hint("merge"), "digest"), "decided"
    )
    return digests.join(decided, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def distinct_documents(docs: DataFrame, index: DigestIndex | None = None) -> DataFrame:
    """The documents that stay, all columns kept.  Different texts stay even if they
    share a doc_id or have none; of rows with equal ids and equal texts, the longest does."""
    staging = Staging(docs.sparkSession, "distinct-documents")
    decided = staging.save(deduplicate(docs, index).select("doc_id", F.col("text_sha256").alias("_digest"), "kept"), "decided")
    decided = decided.groupBy("doc_id", "_digest").agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
    digested = docs.withColumn("_digest", text_digest(F.col("text")))
    stay = staging.without(digested, decided.filter("not kept").select("doc_id", "_digest"))
    repeated = decided.filter("kept and rows > 1").select(F.col("doc_id").alias("_again"), F.col("_digest").alias("_same"))
    repeated = staging.save(repeated, "repeated")
    if repeated.isEmpty():
        return stay.select(*docs.columns)
    same = stay["doc_id"].eqNullSafe(repeated["_again"]) & (stay["_digest"] == repeated["_same"])
    longest = Window.partitionBy("doc_id", "_digest").orderBy(F.length("text").desc_nulls_last(), "text")
    one = stay.join(repeated, same, "left_semi").withColumn("_nth", F.row_number().over(longest)).filter("_nth = 1")
    return stay.join(repeated, same, "left_anti").union(one.drop("_nth")).select(*docs.columns)


def exact_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact deduplication of the ``documents`` table in a folder."""
    return deduplicate(spark.read.parquet(f"{folder}/documents.parquet"))
