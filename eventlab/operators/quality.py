"""Cleaning rules and the audits that go with them.

The cleaning rules, in order: NaN and infinities become null in the
label and every feature; rows whose label is not exactly 0.0 or 1.0 are
dropped and the label becomes an integer; a negative jet transverse
momentum (the "no jet" sentinel) becomes zero.  Rows with missing features
are kept.  A second, more lenient rule truncates the label toward zero
instead of requiring an exact value.

Every operator is narrow (no shuffle) except the audits, which are single
aggregations with map-side partial results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import (
    finite_or_null,
    is_missing,
    is_nonfinite,
    strict_label_ok,
    truncated_label,
    truncated_label_ok,
    zero_negative,
)
from ..schema import AUDIT_EXEMPT, FEATURES, LABEL, SENTINEL_COLUMNS


def nonfinite_to_null(df: DataFrame, columns: Sequence[str] = (LABEL, *FEATURES)) -> DataFrame:
    """NaN, +inf and -inf become null in ``columns``; no row is dropped."""
    return df.withColumns({c: finite_or_null(F.col(c)) for c in columns})


def label_filter_strict(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Keep rows whose label is exactly 0.0 or 1.0; the label becomes int."""
    return df.where(strict_label_ok(F.col(label))).withColumn(label, F.col(label).cast("int"))


def label_filter_truncate(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Truncate the label toward zero and keep 0 and 1; never fails on a bad label."""
    c = F.col(label).cast("double")
    return df.where(truncated_label_ok(c)).withColumn(label, truncated_label(c))


def sentinel_fix(df: DataFrame, columns: Sequence[str] = SENTINEL_COLUMNS) -> DataFrame:
    """Negative values in the jet momentum columns become zero of the same type."""
    return df.withColumns({c: zero_negative(F.col(c), df.schema[c].dataType) for c in columns})


def class_subset(
    df: DataFrame, label_value: float, columns: Sequence[str], keys: Sequence[str] = ("source_shard", "record_index"),
    label: str = LABEL,
) -> DataFrame:
    """Rows of one class (label exactly equal to ``label_value``), chosen columns."""
    return df.where(F.col(label) == F.lit(float(label_value))).select(*keys, *columns)


def validate_clean(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """The full cleaning rules: non-finite to null, strict label, sentinel repair."""
    return (
        df.transform(nonfinite_to_null, (LABEL, *features))
        .transform(label_filter_strict)
        .transform(sentinel_fix, [c for c in SENTINEL_COLUMNS if c in features])
    )


def _unpivot_counts(row: DataFrame, names: Sequence[str], name_col: str) -> DataFrame:
    """One-row aggregate with a column per name -> (name_col, n) rows with n > 0."""
    long = row.unpivot([], list(names), name_col, "n")
    return long.where(F.col("n") > 0)


def missing_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Missing (null, NaN, +-inf) values per audited column, columns with some only."""
    columns = list(columns) if columns is not None else [LABEL] + [c for c in FEATURES if c not in AUDIT_EXEMPT]
    row = df.agg(*[F.count_if(is_missing(F.col(c))).alias(c) for c in columns])
    return _unpivot_counts(row, columns, "column_name")


def sentinel_counts(df: DataFrame, columns: Sequence[str] = SENTINEL_COLUMNS) -> DataFrame:
    """Negative values per sentinel column among rows with a valid label.

    Non-finite values are first made null, so -inf is not counted.
    """
    valid = df.where(strict_label_ok(finite_or_null(F.col(LABEL))))
    row = valid.agg(*[F.count_if(finite_or_null(F.col(c)) < 0).alias(c) for c in columns])
    return _unpivot_counts(row, columns, "column_name")


def cleaning_audit(df: DataFrame, n_columns: int = 1 + len(FEATURES)) -> DataFrame:
    """Rows in, rows out, rows dropped and the column count of the cleaned table."""
    counts = df.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(strict_label_ok(F.col(LABEL))).alias("rows_out"),
    )
    return counts.select(
        "rows_in",
        "rows_out",
        (F.col("rows_in") - F.col("rows_out")).alias("rows_dropped"),
        F.lit(n_columns).cast("int").alias("n_columns"),
    )


def label_counts(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Frequency of each raw label value, missing (null, NaN) excluded.

    -0.0 and 0.0 are one value.  ``rank`` orders by count descending, then
    label ascending.  The ranking window runs over the aggregated values,
    one row per distinct label, not over event rows.
    """
    c = F.col(label).cast("double")
    values = df.where(c.isNotNull() & ~F.isnan(c)).select(
        F.when(c == 0.0, F.lit(0.0)).otherwise(c).alias("label")
    )
    counts = values.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col("n").desc(), F.col("label").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def clean_mode_diff(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Rows on which the strict and the lenient cleaning disagree.

    A row is listed when the two label outcomes differ, or both keep it and
    some feature is non-finite (the strict mode makes it null, the lenient
    mode keeps it).
    """
    raw = F.col(LABEL)
    strict = F.when(strict_label_ok(raw), raw.cast("int"))
    lenient = F.when(~is_nonfinite(raw), truncated_label(raw))
    n_nonfinite = sum(
        (F.coalesce(is_nonfinite(F.col(c)), F.lit(False)).cast("int") for c in features), F.lit(0)
    )
    out = df.select(
        "source_shard",
        "record_index",
        raw.alias("raw_label"),
        strict.alias("strict_label"),
        lenient.alias("truncate_label"),
        n_nonfinite.cast("int").alias("n_nonfinite"),
    )
    differ = ~F.col("strict_label").eqNullSafe(F.col("truncate_label"))
    both_with_nonfinite = (
        F.col("strict_label").isNotNull() & F.col("truncate_label").isNotNull() & (F.col("n_nonfinite") > 0)
    )
    return out.where(differ | both_with_nonfinite)
