"""Intermediate tables of one run, as Parquet under the shared checkpoint folder.

A staged table is computed once, survives the loss of any executor and cuts
the lineage of what follows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlab.session import work_dir


class Staging:
    """A fresh folder for one run's intermediate tables."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_dir(spark, name)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table and return it as read back."""
        df.write.parquet(f"{self.root}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def drop(self, name: str) -> None:
        """Remove a table of this run that nothing reads any more."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def without(self, docs: DataFrame, dropped: DataFrame) -> DataFrame:
        """The rows of ``docs`` that agree with no row of ``dropped`` in all of its columns.

        The list is staged, so that Spark knows its size and broadcasts it if it
        is small, which leaves the texts where they are.
        """
        names = dropped.columns
        dropped = self.save(dropped.distinct().toDF(*(f"_dropped_{name}" for name in names)), "dropped")
        same = [docs[name].eqNullSafe(dropped[f"_dropped_{name}"]) for name in names]
        return docs.join(dropped, reduce(Column.__and__, same), "left_anti")

    def with_row_ids(self, docs: DataFrame) -> DataFrame:
        """Add ``_row_id``, which only rows with equal ids and texts share: the doc_id
        itself or, where it is null or repeated, a hash of id and text from 2^62 up."""
        doc_id = F.col("doc_id").cast("long")
        repeated = docs.groupBy("doc_id").count().filter("count > 1 and doc_id is not null")
        repeated = self.save(repeated.select(F.col("doc_id").alias("_repeated_id")), "repeated-ids")
        hashed = F.shiftrightunsigned(F.xxhash64(doc_id, "text"), 2).bitwiseOR(F.lit(1 << 62))
        unclear = F.col("doc_id").isNull() | F.col("_repeated_id").isNotNull()
        joined = docs.join(repeated, docs["doc_id"] == repeated["_repeated_id"], "left")
        return joined.withColumn("_row_id", F.when(unclear, hashed).otherwise(doc_id)).drop("_repeated_id")
