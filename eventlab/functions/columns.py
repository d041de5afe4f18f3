"""Column expressions of the cleaning rules.

All are built-in Spark expressions, so they stay inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

INF = float("inf")


def is_nonfinite(c: Column) -> Column:
    """True for NaN, +inf and -inf; null for null."""
    return F.isnan(c) | (F.abs(c) == F.lit(INF))


def finite_or_null(c: Column) -> Column:
    """NaN and infinities become null; every other value is unchanged."""
    return F.when(~is_nonfinite(c), c)


def is_missing(c: Column) -> Column:
    """Null, NaN or infinite: missing for the audits."""
    return c.isNull() | is_nonfinite(c)


def strict_label_ok(label: Column) -> Column:
    """The label is exactly 0.0 or 1.0 (null, NaN and infinities are not)."""
    return F.coalesce(label.isin(0.0, 1.0), F.lit(False))


def truncated_label_ok(label: Column) -> Column:
    """The label truncated toward zero is 0 or 1, i.e. -1 < label < 2.

    NaN and infinities fail; the comparison form never casts, so it cannot
    overflow or raise under ANSI mode.
    """
    return F.coalesce(
        ~F.isnan(label) & (label > F.lit(-1.0)) & (label < F.lit(2.0)), F.lit(False)
    )


def truncated_label(label: Column) -> Column:
    """The integer label of a value accepted by :func:`truncated_label_ok`."""
    return F.when(truncated_label_ok(label), F.when(label >= 1.0, 1).otherwise(0)).cast("int")


def zero_negative(c: Column, data_type: DataType) -> Column:
    """A negative value (-inf included) becomes zero of the column's own type.

    Null and NaN stay as they are (NaN is not below zero in Spark).  The
    literal is cast so a float column stays float.
    """
    return F.when(c < F.lit(0), F.lit(0).cast(data_type)).otherwise(c)
