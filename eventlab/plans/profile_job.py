"""The profile job: clean the archived training events, store them, audit
the cleaning and profile every feature, ending with the separation ranking.

Audits (missing values, sentinels, rows in and out) run on the input
rows; every profile runs on the stored clean table, read back, so the
profiles do not recompute the cleaning and the lineage is cut at the
write.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import profile, quality
from ..session import work_dir
from ..sources.parquet import write_verify
from ..sources.tables import archive_events

SAMPLE_ROWS = 50_000


@dataclass
class ProfileReport:
    output: str
    missing_counts: DataFrame
    sentinel_counts: DataFrame
    cleaning_audit: DataFrame
    stored_shape: DataFrame
    feature_summary: DataFrame
    feature_histograms: DataFrame
    mass_histograms: DataFrame
    correlation_matrix: DataFrame
    missing_jet_rate: DataFrame
    class_balance: DataFrame
    separation_ranking: DataFrame


def _local(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def profile_events(raw: DataFrame, output: str) -> ProfileReport:
    """Run the whole profile on raw (uncleaned) event rows."""
    spark = raw.sparkSession
    clean = quality.validate_clean(raw)
    shape = write_verify(clean, output)
    stored = spark.read.parquet(output)
    auc = profile.feature_auc(stored)
    return ProfileReport(
        output=output,
        missing_counts=_local(quality.missing_counts(raw)),
        sentinel_counts=_local(quality.sentinel_counts(raw)),
        cleaning_audit=_local(quality.cleaning_audit(raw)),
        stored_shape=shape,
        feature_summary=profile.feature_summary(stored),
        feature_histograms=_local(profile.feature_histograms(stored)),
        mass_histograms=_local(profile.mass_histograms(stored)),
        correlation_matrix=_local(profile.correlation_matrix(stored)),
        missing_jet_rate=_local(profile.missing_jet_rate(stored)),
        class_balance=_local(profile.class_balance(stored, [])),
        separation_ranking=_local(profile.separation_ranking(auc)),
    )


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    return archive_events(spark, folder).where(F.col("split") == "train")


def first_training_rows(spark: SparkSession, folder: str, n: int = SAMPLE_ROWS) -> DataFrame:
    """The first ``n`` training rows by shard path, then record index
    (a top-n: each task keeps at most ``n`` rows)."""
    return training_rows(spark, folder).orderBy("source_shard", "record_index").limit(n)


def profile_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    report = profile_events(training_rows(spark, folder), output or work_dir(spark, "profile"))
    return report.separation_ranking


def profile_job_sample(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    report = profile_events(first_training_rows(spark, folder), output or work_dir(spark, "profile-sample"))
    return report.separation_ranking
