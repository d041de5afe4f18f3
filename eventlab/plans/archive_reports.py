"""Reports over the archive of decoded events (``archive_events``).

The archive holds events exported before any cleaning.  These functions
read it from a folder, apply the cleaning rules where the report asks
for clean events, and return the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import strict_label_ok
from ..operators import profile, quality
from ..schema import BRIEF_COLUMNS, LABEL, MASS_FEATURES
from ..session import work_dir
from ..sources.export import export_events
from ..sources.parquet import read_events, write_events
from ..sources.parquet import write_verify as verify_written
from ..sources.tables import archive_events


def clean_archive(spark: SparkSession, folder: str, split: str | None = None) -> DataFrame:
    """The cleaned archive, optionally one split only (filter pushed to the scan)."""
    df = archive_events(spark, folder)
    if split is not None:
        df = df.where(F.col("split") == split)
    return quality.validate_clean(df)


def nonfinite_to_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.nonfinite_to_null(archive_events(spark, folder))


def label_filter_strict(spark: SparkSession, folder: str) -> DataFrame:
    return quality.label_filter_strict(archive_events(spark, folder))


def label_filter_truncate(spark: SparkSession, folder: str) -> DataFrame:
    return quality.label_filter_truncate(archive_events(spark, folder))


def sentinel_fix(spark: SparkSession, folder: str) -> DataFrame:
    return quality.sentinel_fix(archive_events(spark, folder))


def class_subset(spark: SparkSession, folder: str) -> DataFrame:
    """Signal rows and the four headline masses, as drawn per class."""
    return quality.class_subset(archive_events(spark, folder), 1, MASS_FEATURES)


def validate_clean(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_clean(archive_events(spark, folder))


def clean_mode_diff(spark: SparkSession, folder: str) -> DataFrame:
    return quality.clean_mode_diff(archive_events(spark, folder))


def label_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.label_counts(archive_events(spark, folder))


def missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.missing_counts(archive_events(spark, folder))


def sentinel_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.sentinel_counts(archive_events(spark, folder))


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.cleaning_audit(archive_events(spark, folder))


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    return profile.class_balance(archive_events(spark, folder), ["split"])


def class_balance_by_shard(spark: SparkSession, folder: str) -> DataFrame:
    return profile.class_balance(archive_events(spark, folder), ["source_shard"], with_background_pct=False)


def missing_jet_rate(spark: SparkSession, folder: str) -> DataFrame:
    return profile.missing_jet_rate(clean_archive(spark, folder))


def missing_jet_rate_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return profile.missing_jet_rate(clean_archive(spark, folder), [LABEL])


def jet_category_yields(spark: SparkSession, folder: str) -> DataFrame:
    """Clean events per category of a signal search: jets seen and b-tagged jets."""
    return profile.jet_category_yields(clean_archive(spark, folder))


def brief_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per split: n, mean, std, min, max of the label and three headline features."""
    raw = quality.nonfinite_to_null(archive_events(spark, folder))
    ok = strict_label_ok(F.col(LABEL))
    fixed = quality.sentinel_fix(raw)
    return profile.brief_summary(fixed, BRIEF_COLUMNS, ["split"], counted=ok)


def feature_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profile.feature_summary(clean_archive(spark, folder, "train"))


def feature_summary_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return profile.feature_summary(clean_archive(spark, folder, "train"), [LABEL])


def feature_summary_by_split(spark: SparkSession, folder: str) -> DataFrame:
    return profile.feature_summary(clean_archive(spark, folder), ["split"])


def feature_histograms(spark: SparkSession, folder: str) -> DataFrame:
    return profile.feature_histograms(clean_archive(spark, folder, "train"))


def mass_histograms(spark: SparkSession, folder: str) -> DataFrame:
    return profile.mass_histograms(clean_archive(spark, folder, "train"))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return profile.correlation_matrix(clean_archive(spark, folder, "train"))


def feature_auc(spark: SparkSession, folder: str) -> DataFrame:
    return profile.feature_auc(clean_archive(spark, folder, "train")).select("feature", "auc")


def feature_auc_by_split(spark: SparkSession, folder: str) -> DataFrame:
    auc = profile.feature_auc(clean_archive(spark, folder), ["split"])
    return auc.select("split", "feature", "auc", F.greatest("auc", 1.0 - F.col("auc")).alias("separation"))


def separation_ranking(spark: SparkSession, folder: str) -> DataFrame:
    auc = profile.feature_auc(clean_archive(spark, folder, "train"))
    return profile.separation_ranking(auc)


def feature_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return profile.feature_quantiles_approx(clean_archive(spark, folder, "train"))


def feature_auc_approx(spark: SparkSession, folder: str) -> DataFrame:
    return profile.feature_auc_approx(clean_archive(spark, folder, "train"))


def parquet_sink(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Store the archive as Parquet with one directory per split; return what was stored."""
    return write_events(archive_events(spark, folder), output or work_dir(spark, "events"))


def record_export_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the cleaned archive as framed record files; return the events read back from them."""
    return export_events(clean_archive(spark, folder), output or work_dir(spark, "records"))


def parquet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The archive exactly as stored."""
    return read_events(spark, f"{folder.rstrip('/')}/archive_events.parquet")


def write_verify(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Store the archive, reload it and report its shape and size."""
    return verify_written(archive_events(spark, folder), output or work_dir(spark, "verify"))


def profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, store, audit and profile the archived training events."""
    from .profile_job import profile_job as run

    return run(spark, folder)


def profile_job_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The profile job on the first 50,000 archived training rows."""
    from .profile_job import profile_job_sample as run

    return run(spark, folder)
