"""Parquet storage of event tables: write, read back, verify, normalise.

Event tables come in two stored schemas: label int with float features
(the Spark-side writer) and label bigint with double features (the
pandas-side writer).  Readers here accept either.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import FEATURES, LABEL


def write_events(df: DataFrame, path: str, partition_by: Sequence[str] = ("split",)) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet, one directory per value of
    ``partition_by``, and return exactly what was stored (read back with the
    input's own schema and column order)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_events(df.sparkSession, path, df)


def read_events(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """Read a Parquet file or directory.  With ``like``, partition columns
    keep that table's types instead of inferred ones."""
    if like is None:
        return spark.read.parquet(path)
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def write_verify(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a fresh ``path``, reload it and report n_rows,
    n_columns and size_mib (total bytes of the written data files).

    Raises if the reloaded row or column count differs from the input.
    """
    spark = df.sparkSession
    n_in = df.count()
    df.write.mode("overwrite").parquet(path)
    back = spark.read.parquet(path)
    n_back = back.count()
    if n_back != n_in or len(back.columns) != len(df.columns):
        raise RuntimeError(
            f"reloaded shape {n_back} x {len(back.columns)} differs from written {n_in} x {len(df.columns)}"
        )
    # One row per data file: bounded by the file count.
    files = back.select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s")).distinct()
    size = files.agg(F.sum("s")).collect()[0][0] or 0
    return spark.createDataFrame(
        [(n_back, len(back.columns), size / 1_048_576)], "n_rows bigint, n_columns int, size_mib double"
    )


def normalize_events(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Either stored schema -> label int and float features (doubles that
    came from floats narrow back exactly; nulls stay null)."""
    return df.select(
        *keys, F.col(LABEL).cast("int").alias(LABEL), *[F.col(c).cast("float").alias(c) for c in FEATURES]
    )


def read_stored_events(spark: SparkSession, paths: Mapping[str, str], keys: Sequence[str] = ()) -> DataFrame:
    """Read several stored event tables, each named by its key in ``paths``,
    into one schema with a ``stored_as`` column naming the copy."""
    parts = [
        normalize_events(spark.read.parquet(p), keys).select(F.lit(name).alias("stored_as"), "*")
        for name, p in paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
