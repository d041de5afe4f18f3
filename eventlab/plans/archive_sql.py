"""Expected-result SQL (DuckDB dialect) for the archive reports.

Each constant states, over the ``archive_events`` table, what the report of
the same name in :mod:`eventlab.plans.archive_reports` returns.  The tests
run them with DuckDB and compare.  They are written for clarity, not
speed: they sort whole columns where the Spark jobs avoid it.
"""

from __future__ import annotations

from ..schema import AUDIT_EXEMPT, BRIEF_COLUMNS, FEATURES, MASS_FEATURES, SENTINEL_COLUMNS


def _q(c: str) -> str:
    return f'"{c}"'


def _nonfinite(c: str) -> str:
    # DuckDB may fold isnan() on Parquet columns from column statistics,
    # which leave NaN out; the text form of the value is never folded.
    return f"lower(CAST({_q(c)} AS VARCHAR)) IN ('nan', '-nan', 'inf', '-inf')"


def _finite(c: str) -> str:
    return f"CASE WHEN {_nonfinite(c)} THEN NULL ELSE {_q(c)} END"


def _fixed(c: str) -> str:
    if c in SENTINEL_COLUMNS:
        return f"CASE WHEN {_q(c)} < 0 THEN CAST(0 AS FLOAT) ELSE {_q(c)} END AS {_q(c)}"
    return _q(c)


_FEATS = ", ".join(_q(c) for c in FEATURES)

# NaN and infinities to null in label and features, every row kept.
_NONFINITE = (
    "SELECT source_shard, record_index, split, "
    + f"{_finite('label')} AS label, "
    + ", ".join(f"{_finite(c)} AS {_q(c)}" for c in FEATURES)
    + " FROM archive_events"
)

# The full cleaning rules as a CTE named clean.
_CLEAN = (
    f"WITH nn AS ({_NONFINITE}), clean AS (SELECT source_shard, record_index, split, "
    + "CAST(label AS INTEGER) AS label, "
    + ", ".join(_fixed(c) for c in FEATURES)
    + " FROM nn WHERE label IN (0.0, 1.0))"
)

NONFINITE_TO_NULL_SQL = _NONFINITE

LABEL_FILTER_STRICT_SQL = (
    "SELECT source_shard, record_index, split, CAST(label AS INTEGER) AS label, "
    + _FEATS
    + " FROM archive_events WHERE label IN (0.0, 1.0)"
)

LABEL_FILTER_TRUNCATE_SQL = (
    "SELECT source_shard, record_index, split, CAST(trunc(label) AS INTEGER) AS label, "
    + _FEATS
    + f" FROM archive_events WHERE NOT {_nonfinite('label')} AND trunc(label) IN (0, 1)"
)

SENTINEL_FIX_SQL = (
    "SELECT source_shard, record_index, split, label, "
    + ", ".join(_fixed(c) for c in FEATURES)
    + " FROM archive_events"
)

CLASS_SUBSET_SQL = (
    "SELECT source_shard, record_index, "
    + ", ".join(_q(c) for c in MASS_FEATURES)
    + " FROM archive_events WHERE label = 1.0"
)

VALIDATE_CLEAN_SQL = _CLEAN + " SELECT * FROM clean"

_NONFINITE_COUNT = " + ".join(f"CAST(coalesce({_nonfinite(c)}, false) AS INTEGER)" for c in FEATURES)

CLEAN_MODE_DIFF_SQL = f"""
WITH m AS (
  SELECT source_shard, record_index, label AS raw_label,
    CASE WHEN label IN (0.0, 1.0) THEN CAST(label AS INTEGER) END AS strict_label,
    CASE WHEN NOT {_nonfinite('label')} AND trunc(label) IN (0, 1)
         THEN CAST(trunc(label) AS INTEGER) END AS truncate_label,
    CAST({_NONFINITE_COUNT} AS INTEGER) AS n_nonfinite
  FROM archive_events)
SELECT * FROM m
WHERE strict_label IS DISTINCT FROM truncate_label
   OR (strict_label IS NOT NULL AND truncate_label IS NOT NULL AND n_nonfinite > 0)
"""

LABEL_COUNTS_SQL = f"""
WITH v AS (SELECT CASE WHEN label = 0 THEN 0.0 ELSE label END AS label
           FROM archive_events WHERE label IS NOT NULL AND lower(CAST(label AS VARCHAR)) NOT IN ('nan', '-nan')),
c AS (SELECT label, CAST(count(*) AS BIGINT) AS n FROM v GROUP BY label)
SELECT label, n, CAST(row_number() OVER (ORDER BY n DESC, label ASC) AS INTEGER) AS rank FROM c
"""

_AUDITED = ["label"] + [c for c in FEATURES if c not in AUDIT_EXEMPT]

MISSING_COUNTS_SQL = (
    "SELECT column_name, n FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {_q(c)} IS NULL OR {_nonfinite(c)}) "
        "AS BIGINT) AS n FROM archive_events"
        for c in _AUDITED
    )
    + ") WHERE n > 0"
)

SENTINEL_COUNTS_SQL = (
    f"WITH nn AS ({_NONFINITE}) SELECT column_name, n FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {_q(c)} < 0) AS BIGINT) AS n "
        "FROM nn WHERE label IN (0.0, 1.0)"
        for c in SENTINEL_COLUMNS
    )
    + ") WHERE n > 0"
)

CLEANING_AUDIT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows_in,
       CAST(count(*) FILTER (WHERE label IN (0.0, 1.0)) AS BIGINT) AS rows_out,
       CAST(count(*) - count(*) FILTER (WHERE label IN (0.0, 1.0)) AS BIGINT) AS rows_dropped,
       CAST(29 AS INTEGER) AS n_columns
FROM archive_events
"""

_BALANCE = """
SELECT {by},
  CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS total,
  CAST(count(*) FILTER (WHERE ok AND label = 1) AS BIGINT) AS signal,
  CAST(count(*) FILTER (WHERE ok AND label = 0) AS BIGINT) AS background,
  100.0 * count(*) FILTER (WHERE ok AND label = 1) / nullif(count(*) FILTER (WHERE ok), 0) AS signal_pct{bg}
FROM (SELECT *, coalesce(label IN (0.0, 1.0), false) AS ok FROM archive_events)
GROUP BY {by}
"""

CLASS_BALANCE_SQL = _BALANCE.format(
    by="split",
    bg=",\n  100.0 * count(*) FILTER (WHERE ok AND label = 0) / nullif(count(*) FILTER (WHERE ok), 0) AS background_pct",
)

CLASS_BALANCE_BY_SHARD_SQL = _BALANCE.format(by="source_shard", bg="")

MISSING_JET_RATE_SQL = (
    _CLEAN
    + " SELECT * FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS feature, 100.0 * count(*) FILTER (WHERE {_q(c)} = 0) / nullif(count(*), 0) AS missing_pct FROM clean"
        for c in SENTINEL_COLUMNS
    )
    + ")"
)

MISSING_JET_RATE_BY_CLASS_SQL = (
    _CLEAN
    + " SELECT * FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS feature, label, 100.0 * count(*) FILTER (WHERE {_q(c)} = 0) / count(*) AS missing_pct "
        "FROM clean GROUP BY label"
        for c in SENTINEL_COLUMNS
    )
    + ")"
)

BRIEF_SUMMARY_SQL = f"""
WITH nn AS ({_NONFINITE}),
s AS (SELECT split, CASE WHEN label IN (0.0, 1.0) THEN 1 ELSE 0 END AS ok, label,
      {", ".join(_fixed(c) for c in BRIEF_COLUMNS[1:])} FROM nn)
SELECT * FROM (""" + " UNION ALL ".join(
    f"""SELECT split, '{c}' AS column_name,
       CAST(count(CASE WHEN ok = 1 THEN {_q(c)} END) AS BIGINT) AS n,
       avg(CASE WHEN ok = 1 THEN CAST({_q(c)} AS DOUBLE) END) AS mean,
       stddev_samp(CASE WHEN ok = 1 THEN CAST({_q(c)} AS DOUBLE) END) AS std,
       min(CASE WHEN ok = 1 THEN CAST({_q(c)} AS DOUBLE) END) AS min,
       max(CASE WHEN ok = 1 THEN CAST({_q(c)} AS DOUBLE) END) AS max
    FROM s GROUP BY split"""
    for c in BRIEF_COLUMNS
) + ")"


def _summary(by: list[str], where: str, feature_first: bool = False) -> str:
    keys = ", ".join(["feature"] + by if feature_first else by + ["feature"])
    r = "round_even({x}, 4)"
    return (
        _CLEAN
        + f", long AS (UNPIVOT (SELECT {', '.join(by + [_q(c) + '::DOUBLE AS ' + _q(c) for c in FEATURES])} "
        + f"FROM clean {where}) ON {_FEATS} INTO NAME feature VALUE value) "
        + f"SELECT {keys}, CAST(count(value) AS BIGINT) AS n, "
        + ", ".join(
            r.format(x=e) + f" AS {name}"
            for e, name in [
                ("avg(value)", "mean"), ("stddev_samp(value)", "std"), ("min(value)", "min"),
                ("quantile_cont(value, 0.25)", "p25"), ("quantile_cont(value, 0.5)", "p50"),
                ("quantile_cont(value, 0.75)", "p75"), ("max(value)", "max"),
            ]
        )
        + f" FROM long GROUP BY {keys}"
    )


FEATURE_SUMMARY_SQL = _summary([], "WHERE split = 'train'")
FEATURE_SUMMARY_BY_CLASS_SQL = _summary(["label"], "WHERE split = 'train'", feature_first=True)
FEATURE_SUMMARY_BY_SPLIT_SQL = _summary(["split"], "")


def _auc(by: list[str], where: str) -> str:
    keys = ", ".join(by + ["feature"])
    return (
        _CLEAN
        + f", long AS (UNPIVOT (SELECT {', '.join(by + ['label'] + [_q(c) + '::DOUBLE AS ' + _q(c) for c in FEATURES])} "
        + f"FROM clean {where}) ON {_FEATS} INTO NAME feature VALUE value), "
        + f"c AS (SELECT {keys}, value, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n "
        + f"FROM long GROUP BY {keys}, value), "
        + f"r AS (SELECT *, coalesce(sum(n) OVER (PARTITION BY {keys} ORDER BY value "
        + "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c), "
        + f"a AS (SELECT {keys}, sum(p * (2.0 * below + n)) / nullif(2.0 * sum(p) * sum(n), 0) AS auc FROM r GROUP BY {keys}) "
    )


FEATURE_AUC_SQL = _auc([], "WHERE split = 'train'") + "SELECT feature, auc FROM a"

FEATURE_AUC_BY_SPLIT_SQL = (
    _auc(["split"], "") + "SELECT split, feature, auc, greatest(auc, 1 - auc) AS separation FROM a"
)

_POSITIONS = " ".join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(FEATURES))

SEPARATION_RANKING_SQL = (
    _auc([], "WHERE split = 'train'")
    + "SELECT feature, auc, greatest(auc, 1 - auc) AS separation, greatest(auc, 1 - auc) >= 0.55 AS is_strong, "
    + f"CAST(row_number() OVER (ORDER BY greatest(auc, 1 - auc) DESC NULLS LAST, CASE feature {_POSITIONS} END) AS INTEGER) AS rank "
    + "FROM a"
)

_CORR_COLS = list(FEATURES) + ["label"]

CORRELATION_MATRIX_SQL = (
    _CLEAN
    + " SELECT * FROM ("
    + " UNION ALL ".join(
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN lower(CAST(c AS VARCHAR)) = 'nan' THEN NULL ELSE c END AS corr FROM "
        f"(SELECT corr(CAST({_q(a)} AS DOUBLE), CAST({_q(b)} AS DOUBLE)) AS c FROM clean WHERE split = 'train')"
        for a in _CORR_COLS
        for b in _CORR_COLS
    )
    + ")"
)


def _histograms(features, bins: int) -> str:
    """Density histograms per feature and class, each class with its own edges."""
    cols = ", ".join(f"{_q(c)}::DOUBLE AS {_q(c)}" for c in features)
    on = ", ".join(_q(c) for c in features)
    edge = "CASE WHEN ({i}) >= {b} THEN hi ELSE ({i}) * step + lo END"
    e0 = edge.format(i="b0", b=bins)
    e1 = edge.format(i="b0 + 1", b=bins)
    return (
        _CLEAN
        + f", long AS (UNPIVOT (SELECT label, {cols} FROM clean WHERE split = 'train') ON {on} "
        + "INTO NAME feature VALUE value), "
        + "st AS (SELECT feature, label, count(*) AS n_class, "
        + "CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo, "
        + "CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi "
        + "FROM long GROUP BY feature, label), "
        + f"st2 AS (SELECT *, (hi - lo) / {bins} AS step FROM st), "
        + "est AS (SELECT l.feature, l.label, value, lo, hi, step, "
        + f"CAST(least(floor((value - lo) / (hi - lo) * {bins}), {bins - 1}) AS INTEGER) AS b0 "
        + "FROM long l JOIN st2 USING (feature, label)), "
        + f"binned AS (SELECT feature, label, CASE WHEN value < {e0} THEN b0 - 1 "
        + f"WHEN value >= {e1} AND b0 <> {bins - 1} THEN b0 + 1 ELSE b0 END AS bin FROM est), "
        + "counts AS (SELECT feature, label, bin, count(*) AS n FROM binned GROUP BY feature, label, bin), "
        + f"grid AS (SELECT st2.*, CAST(g.bin AS INTEGER) AS bin FROM st2, range(0, {bins}) g(bin)) "
        + "SELECT feature, label, bin, "
        + f"{edge.format(i='bin', b=bins)} AS bin_lo, {edge.format(i='bin + 1', b=bins)} AS bin_hi, "
        + "CAST(coalesce(n, 0) AS BIGINT) AS n, "
        + f"coalesce(n, 0) / (n_class * (({edge.format(i='bin + 1', b=bins)}) - ({edge.format(i='bin', b=bins)}))) AS density "
        + "FROM grid LEFT JOIN counts USING (feature, label, bin)"
    )


FEATURE_HISTOGRAMS_SQL = _histograms(FEATURES, 50)
MASS_HISTOGRAMS_SQL = _histograms(MASS_FEATURES, 60)

_N_JETS = " + ".join(f"CAST({_q(c)} > 0 AS INTEGER)" for c in SENTINEL_COLUMNS)
_N_BTAGS = " + ".join(
    f"CASE WHEN {_q(c)} > 0 THEN CAST({_q(c.replace('_pt', '_b_tag'))} > 0 AS INTEGER) ELSE 0 END" for c in SENTINEL_COLUMNS
)

JET_CATEGORY_YIELDS_SQL = (
    f"{_CLEAN}, jets AS (SELECT label, {_N_JETS} AS n_jets, {_N_BTAGS} AS tagged FROM clean) "
    "SELECT n_jets, CAST(CASE WHEN n_jets IS NOT NULL THEN tagged END AS INTEGER) AS n_btags, count(*) AS total, "
    "count(*) FILTER (label = 1) AS signal, count(*) FILTER (label = 0) AS background, "
    "100.0 * count(*) FILTER (label = 1) / count(*) AS signal_pct FROM jets GROUP BY 1, 2"
)
