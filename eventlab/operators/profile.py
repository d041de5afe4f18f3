"""Profiles of a labelled event table: class balance, summaries,
histograms, correlations, missing-jet rates and per-feature separation.

Where an analysis would draw a chart, these operators return the table
behind it.  Per-feature statistics are computed from one unpivoted
("long") view of the table, so one scan serves all 28 features, and every
aggregation combines partial results on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import finite_or_null, strict_label_ok
from ..schema import FEATURES, LABEL, MASS_FEATURES, SENTINEL_COLUMNS
from ..session import ship_code
from .auc import approx_auc, exact_auc
from .quantiles import approx_quartiles, exact_quantiles, group_stats


def to_long(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = (), name: str = "feature") -> DataFrame:
    """Unpivot ``columns`` to (ids..., name, value double), nulls dropped."""
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot(list(ids), list(columns), name, "value").where(F.col("value").isNotNull())


def with_every_feature(df: DataFrame, source: DataFrame, by: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Left-join a per-(group, feature) result onto every group of ``source``
    and every feature, so features without values keep their row."""
    names = F.explode(F.array(*[F.lit(c) for c in features])).alias("feature")
    if by:
        # One row per group (a small table), then one per group and feature.
        grid = source.select(*by).distinct().select(*by, names)
    else:
        grid = source.sparkSession.range(1).select(names)
    return grid.join(df, [*by, "feature"], "left")


def _pct(part, total) -> F.Column:
    return F.try_divide(F.lit(100.0) * part.cast("double"), total.cast("double"))


def class_balance(df: DataFrame, by: Sequence[str] = ("split",), label: str = LABEL, with_background_pct: bool = True) -> DataFrame:
    """Signal and background counts per group, over rows whose label is
    exactly 0.0 or 1.0.  Every group present in the input gets a row, even
    if none of its rows counts; percentages are null when the total is 0."""
    ok = strict_label_ok(finite_or_null(F.col(label).cast("double")))
    agg = df.groupBy(*by).agg(
        F.count_if(ok).alias("total"),
        F.count_if(ok & (F.col(label) == 1)).alias("signal"),
        F.count_if(ok & (F.col(label) == 0)).alias("background"),
    )
    cols = [*by, "total", "signal", "background", _pct(F.col("signal"), F.col("total")).alias("signal_pct")]
    if with_background_pct:
        cols.append(_pct(F.col("background"), F.col("total")).alias("background_pct"))
    return agg.select(*cols)


def class_balance_of_labels(df: DataFrame, by: Sequence[str], kept: F.Column, label: str = LABEL) -> DataFrame:
    """Class balance where ``kept`` marks counted rows whose ``label`` is 0/1."""
    agg = df.groupBy(*by).agg(
        F.count_if(kept).alias("total"),
        F.count_if(kept & (F.col(label) == 1)).alias("signal"),
        F.count_if(kept & (F.col(label) == 0)).alias("background"),
    )
    return agg.select(
        *by, "total", "signal", "background",
        _pct(F.col("signal"), F.col("total")).alias("signal_pct"),
        _pct(F.col("background"), F.col("total")).alias("background_pct"),
    )


def missing_jet_rate(clean: DataFrame, by: Sequence[str] = (), columns: Sequence[str] = SENTINEL_COLUMNS) -> DataFrame:
    """Percentage of rows (nulls included in the denominator) whose jet
    momentum equals 0, per jet column and group."""
    agg = clean.groupBy(*by).agg(
        F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c) == 0).alias(c) for c in columns]
    )
    long = agg.unpivot([*by, "__rows"], list(columns), "feature", "zeros")
    return long.select("feature", *by, _pct(F.col("zeros"), F.col("__rows")).alias("missing_pct"))


def jet_category_yields(clean: DataFrame) -> DataFrame:
    """Clean events by number of jets seen (momentum above 0) and of those b-tagged (tag above 0).

    A number that a missing value leaves open is null and forms its own category.
    """
    jets = [(F.col(c), F.col(c.replace("_pt", "_b_tag"))) for c in SENTINEL_COLUMNS]
    n_jets = sum(((pt > 0).cast("int") for pt, _ in jets), F.lit(0))
    n_btags = sum((F.when(pt > 0, (tag > 0).cast("int")).otherwise(0) for pt, tag in jets), F.lit(0))
    rows = clean.select(LABEL, n_jets.alias("n_jets"), F.when(n_jets.isNotNull(), n_btags).alias("n_btags"))
    return class_balance_of_labels(rows, ["n_jets", "n_btags"], F.lit(True)).drop("background_pct")


def brief_summary(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ("split",), counted: F.Column | None = None) -> DataFrame:
    """n, mean, sample std, min and max of ``columns`` per group, in double.

    ``counted`` restricts which rows contribute while every group present
    in ``df`` still gets rows (with n = 0 and nulls when nothing counts).
    """
    cols = []
    for c in columns:
        v = F.col(c).cast("double")
        cols.append((F.when(counted, v) if counted is not None else v).alias(c))
    narrow = df.select(*by, *cols)
    long = narrow.unpivot(list(by), list(columns), "column_name", "value")
    return group_stats(long, [*by, "column_name"], "value")


def feature_summary(
    clean: DataFrame, by: Sequence[str] = (), features: Sequence[str] = FEATURES, places: int = 4,
) -> DataFrame:
    """Per feature (and group): n, mean, std, min, exact p25/p50/p75, max,
    rounded half-to-even to ``places`` decimals."""
    long = to_long(clean, features, by)
    keys = [*by, "feature"]
    # One row per group and feature: small enough to keep on the driver.
    stats = group_stats(long, keys)
    stats = clean.sparkSession.createDataFrame(stats.collect(), stats.schema)
    qs = exact_quantiles(long, keys, [0.25, 0.5, 0.75], stats=stats)
    wide = qs.groupBy(*keys).agg(
        *[F.max(F.when(F.col("q") == q, F.col("quantile"))).alias(name)
          for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))]
    )
    out = with_every_feature(stats.join(wide, keys, "left"), clean, by, features)
    out = out.withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))

    def r(c: str) -> F.Column:
        return F.bround(F.col(c), places).alias(c)

    lead = ["feature", *by] if by and by[0] == LABEL else [*by, "feature"]
    return out.select(*lead, "n", r("mean"), r("std"), r("min"), r("p25"), r("p50"), r("p75"), r("max"))


def feature_drift(clean: DataFrame, by: str, features: Sequence[str] = FEATURES, places: int = 4) -> DataFrame:
    """Per group of ``by`` (null is a group of its own) and feature: events,
    finite values, non-finite values, mean, sample std, min and max of the
    finite values, and ``mean_shift``, the distance of the group mean from
    the mean over every group in units of the overall standard deviation.

    One aggregation over the unpivoted table.  The overall moments are
    pooled from the per-group ones (a groups x features table), so the
    events are read once however many groups there are.
    """
    cast = clean.select(by, *[F.col(c).cast("double").alias(c) for c in features])
    long = cast.unpivot([by], list(features), "feature", "raw")
    v = finite_or_null(F.col("raw"))
    stats = long.groupBy(by, "feature").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(v).alias("n"),
        F.count(F.when(F.col("raw").isNotNull() & v.isNull(), 1)).alias("nonfinite"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    # One row per group and feature: small enough to keep on the driver.
    stats = clean.sparkSession.createDataFrame(stats.collect(), stats.schema)
    w = Window.partitionBy("feature")
    total = F.sum("n").over(w)
    pooled = stats.withColumn(
        "all_mean", F.sum(F.col("n") * F.col("mean")).over(w) / total
    ).withColumn(
        "all_ss",
        F.sum(
            F.coalesce((F.col("n") - 1) * F.col("std") * F.col("std"), F.lit(0.0))
            + F.coalesce(F.col("n") * (F.col("mean") - F.col("all_mean")) ** 2, F.lit(0.0))
        ).over(w),
    ).withColumn("all_std", F.sqrt(F.try_divide(F.col("all_ss"), total - 1)))
    shift = F.when(F.col("all_std") > 0, (F.col("mean") - F.col("all_mean")) / F.col("all_std"))

    def r(c: F.Column, name: str) -> F.Column:
        return F.bround(c, places).alias(name)

    return pooled.select(
        by, "feature", "n_events", "n", "nonfinite",
        *[r(F.col(c), c) for c in ("mean", "std", "min", "max")], r(shift, "mean_shift"),
    )


def feature_quantiles_approx(clean: DataFrame, features: Sequence[str] = FEATURES, accuracy: int = 10_000) -> DataFrame:
    """n and approximate quartiles per feature, rank error at most n / accuracy."""
    long = to_long(clean, features)
    out = with_every_feature(approx_quartiles(long, ["feature"], accuracy=accuracy), clean, [], features)
    return out.select("feature", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "p25", "p50", "p75")


def histograms(
    clean: DataFrame, features: Sequence[str], bins: int, label: str = LABEL,
) -> DataFrame:
    """Density histogram of each feature per class, with each class's own edges.

    Edges are lo + i * (hi - lo) / bins over the class's non-null values
    (widened by 0.5 each way when lo = hi); bins are closed on the left and
    the last bin on both sides.  A value's bin is estimated from the
    formula, then moved by one if rounding put it outside its edges.
    Empty bins are listed with n = 0.
    """
    long = to_long(clean, features, [label])
    stats = long.groupBy("feature", label).agg(
        F.count(F.lit(1)).alias("n_class"), F.min("value").alias("mn"), F.max("value").alias("mx")
    )
    same = F.col("mn") == F.col("mx")
    stats = stats.select(
        "feature", label, "n_class",
        F.when(same, F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(same, F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    ).withColumn("step", (F.col("hi") - F.col("lo")) / bins)
    # One row per feature and class: a bounded table, broadcast by design.
    stats = F.broadcast(clean.sparkSession.createDataFrame(stats.collect(), stats.schema))

    def edge(i: F.Column) -> F.Column:
        return F.when(i >= bins, F.col("hi")).otherwise(i.cast("double") * F.col("step") + F.col("lo"))

    est = F.least(F.floor((F.col("value") - F.col("lo")) / (F.col("hi") - F.col("lo")) * bins), F.lit(bins - 1)).cast("int")
    binned = long.join(stats, ["feature", label]).withColumn("b0", est)
    b = (
        F.when(F.col("value") < edge(F.col("b0")), F.col("b0") - 1)
        .when((F.col("value") >= edge(F.col("b0") + 1)) & (F.col("b0") != bins - 1), F.col("b0") + 1)
        .otherwise(F.col("b0"))
    )
    counts = binned.groupBy("feature", label, b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = stats.select("feature", label, "n_class", "lo", "hi", "step", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    full = grid.join(counts, ["feature", label, "bin"], "left").fillna(0, ["n"])
    bin_lo = edge(F.col("bin"))
    bin_hi = edge(F.col("bin") + 1)
    return full.select(
        "feature",
        F.col(label).cast("int").alias(label),
        F.col("bin").cast("int").alias("bin"),
        bin_lo.alias("bin_lo"),
        bin_hi.alias("bin_hi"),
        F.col("n").cast("long").alias("n"),
        (F.col("n").cast("double") / (F.col("n_class").cast("double") * (bin_hi - bin_lo))).alias("density"),
    )


def feature_histograms(clean: DataFrame, features: Sequence[str] = FEATURES, bins: int = 50) -> DataFrame:
    return histograms(clean, features, bins)


def mass_histograms(clean: DataFrame, features: Sequence[str] = MASS_FEATURES, bins: int = 60) -> DataFrame:
    return histograms(clean, features, bins)


def correlation_matrix(df: DataFrame, columns: Sequence[str] = (*FEATURES, LABEL)) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns``.

    Each pair uses the rows where both values are present (pairwise
    deletion).  The result is null with fewer than two such rows or when
    either column is constant on them, the diagonal included.

    Two light scans: column means (used only as a shift that keeps the sums
    well conditioned), then per Arrow batch every pair's shifted sums as
    NumPy matrix products.  Each batch emits one row per pair, and one
    small aggregation merges them.
    """
    from ..functions.comoments import comoment_batches

    columns = list(columns)
    d = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    means = d.agg(*[F.avg(c).alias(c) for c in columns]).collect()[0]
    shift = [float(means[c]) if means[c] is not None else 0.0 for c in columns]
    ship_code()

    def run(batches):
        return comoment_batches(batches, columns, shift)

    parts = d.mapInArrow(run, COMOMENT_SCHEMA)
    sums = parts.groupBy("i", "j").agg(
        *[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")],
        F.min("amin").alias("amin"), F.max("amax").alias("amax"),
        F.min("bmin").alias("bmin"), F.max("bmax").alias("bmax"),
    )
    n = F.col("n").cast("double")
    var_a = F.col("saa") - F.col("sa") * F.col("sa") / n
    var_b = F.col("sbb") - F.col("sb") * F.col("sb") / n
    cov = F.col("sab") - F.col("sa") * F.col("sb") / n
    varies = (F.col("n") >= 2) & (F.col("amin") < F.col("amax")) & (F.col("bmin") < F.col("bmax"))
    corr = F.when(varies & (F.col("i") == F.col("j")), F.lit(1.0)).when(
        varies & (var_a > 0) & (var_b > 0), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(var_a * var_b)))
    )
    names = F.array(*[F.lit(c) for c in columns])
    # Every pair has a row, also without any input.
    grid = df.sparkSession.createDataFrame([(i, j) for i in range(len(columns)) for j in range(len(columns))], "i int, j int")
    return grid.join(sums, ["i", "j"], "left").select(
        F.element_at(names, F.col("i") + 1).alias("col_a"),
        F.element_at(names, F.col("j") + 1).alias("col_b"),
        corr.alias("corr"),
    )


COMOMENT_SCHEMA = (
    "i int, j int, n bigint, sa double, sb double, saa double, sbb double, sab double, "
    "amin double, amax double, bmin double, bmax double"
)


def feature_auc(clean: DataFrame, by: Sequence[str] = (), features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """Exact AUC of each feature alone as a score for label 1, per group."""
    long = to_long(clean, features, [*by, label])
    auc = exact_auc(long, [*by, "feature"], "value", label)
    out = with_every_feature(auc, clean, by, features)
    return out.select(
        *by, "feature", "auc",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_signal", "n_background")],
    )


def feature_auc_approx(clean: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL, bins: int = 1000) -> DataFrame:
    """Approximate AUC of each feature (error well under 0.002), with class counts."""
    out = with_every_feature(approx_auc(clean, features, label, bins=bins), clean, [], features)
    return out.select(
        "feature", "auc", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_signal", "n_background")]
    )


def separation_ranking(auc: DataFrame, features: Sequence[str] = FEATURES, strong: float = 0.55) -> DataFrame:
    """Rank features by max(auc, 1 - auc); flag those at or above ``strong``.

    Ranking runs on one row per feature; ties go to tensor position and
    missing scores come last.
    """
    positions = F.create_map(*[x for i, c in enumerate(features) for x in (F.lit(c), F.lit(i))])
    sep = F.greatest(F.col("auc"), 1.0 - F.col("auc"))
    scored = auc.select("feature", "auc", sep.alias("separation")).withColumn(
        "is_strong", F.col("separation") >= strong
    )
    w = Window.orderBy(F.col("separation").desc_nulls_last(), positions[F.col("feature")].asc())
    return scored.withColumn("rank", F.row_number().over(w).cast("int"))
