"""Archive reports against their expected-result SQL run by DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from eventlab.plans import archive_reports as ar
from eventlab.plans import archive_sql as sql

from .helpers import assert_same_rows

CASES = [
    "nonfinite_to_null", "label_filter_strict", "label_filter_truncate", "sentinel_fix", "class_subset",
    "validate_clean", "clean_mode_diff", "label_counts", "missing_counts", "sentinel_counts",
    "cleaning_audit", "class_balance", "class_balance_by_shard", "missing_jet_rate",
    "missing_jet_rate_by_class", "brief_summary", "feature_summary", "feature_summary_by_class",
    "feature_summary_by_split", "correlation_matrix", "feature_auc", "feature_auc_by_split",
    "separation_ranking", "feature_histograms", "mass_histograms",
    "jet_category_yields",
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    for t in ("archive_events", "shard_deliveries"):
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return c


@pytest.mark.parametrize("name", CASES)
def test_matches_expected_sql(spark, folder, con, name):
    expected = con.execute(getattr(sql, name.upper() + "_SQL")).fetchall()
    cols = [d[0] for d in con.description]
    got = getattr(ar, name)(spark, folder)
    assert got.columns == cols
    assert_same_rows(got, expected)


@pytest.mark.parametrize("name", ["late_delivery_report", "latest_delivery_per_shard"])
def test_log_reports_match_expected_sql(spark, folder, con, name):
    from eventlab.plans import log_sql
    from eventlab.plans import record_reports as rr

    expected = con.execute(getattr(log_sql, name.upper() + "_SQL")).fetchall()
    cols = [d[0] for d in con.description]
    got = getattr(rr, name)(spark, folder)
    assert got.columns == cols
    assert_same_rows(got, expected)
