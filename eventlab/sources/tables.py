"""Loading the stored input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def archive_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "archive_events")


def raw_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_records")


def shard_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shard_deliveries")
