"""End-to-end jobs: their reports agree with the standalone reports and
with brute-force answers."""

from __future__ import annotations

import os

import pytest

from eventlab.plans import archive_reports as ar
from eventlab.plans import record_reports as rr
from eventlab.plans.profile_job import profile_events, training_rows

from . import brute
from .helpers import assert_same_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_profile_job_reports(spark, folder, tmp_path):
    out = str(tmp_path / "profile")
    report = profile_events(training_rows(spark, folder), out)
    assert_same_rows(report.separation_ranking, ar.separation_ranking(spark, folder))
    assert_same_rows(report.feature_summary, ar.feature_summary(spark, folder))
    assert_same_rows(report.correlation_matrix, ar.correlation_matrix(spark, folder))
    assert_same_rows(report.feature_histograms, ar.feature_histograms(spark, folder))
    assert_same_rows(report.mass_histograms, ar.mass_histograms(spark, folder))
    from eventlab.operators import profile

    train_rate = profile.missing_jet_rate(ar.clean_archive(spark, folder, "train"))
    assert_same_rows(report.missing_jet_rate.select("feature", "missing_pct"), train_rate)
    shape = report.stored_shape.collect()[0]
    n_clean = ar.clean_archive(spark, folder, "train").count()
    assert (shape["n_rows"], shape["n_columns"]) == (n_clean, 32)
    audit = report.cleaning_audit.collect()[0]
    assert audit["rows_out"] == n_clean


def test_profile_job_sample_takes_first_rows(spark, data_root):
    from eventlab.plans.profile_job import first_training_rows

    folder = os.path.join(data_root, "sf0.1")
    rows = first_training_rows(spark, folder, 3000).select("source_shard", "record_index").collect()
    all_rows = sorted(
        (r["source_shard"].encode(), r["record_index"])
        for r in brute.table(folder, "archive_events") if r["split"] == "train"
    )
    assert sorted((r[0].encode(), r[1]) for r in rows) == all_rows[:3000]


def test_etl_job_sample(spark, folder, tmp_path):
    shards = sorted({r["shard"] for r in brute.table(folder, "raw_records")}, key=str.encode)
    firsts = {}
    for s in shards:
        firsts.setdefault(s.split("/")[0], s)
    rows = [r for r in brute.readable(brute.latest(brute.analysed(folder))) if r["shard"] in firsts.values()]
    counts = {brute.split_of(s): [0, 0] for s in firsts.values()}
    for r in rows:
        t = brute.truncated(r["label"]) if r["error"] is None else None
        if t is not None:
            counts[brute.split_of(r["shard"])][t] += 1
    exp = [(k, bg + sg, sg, bg, 100.0 * sg / (bg + sg), 100.0 * bg / (bg + sg)) for k, (bg, sg) in counts.items()]
    assert_same_rows(rr.etl_job_sample(spark, folder, str(tmp_path / "sample")), exp)
