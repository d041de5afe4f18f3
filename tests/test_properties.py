"""Properties that hold for any input, and checks on physical plans."""

from __future__ import annotations

import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlab.operators import profile, quality
from eventlab.operators.auc import exact_auc
from eventlab.plans import archive_reports as ar

from .helpers import rows_of

VALUES = st.one_of(
    st.none(), st.just(float("nan")), st.just(float("inf")), st.just(float("-inf")),
    st.floats(-5, 5, allow_nan=False, width=32),
)
LABELS = st.sampled_from([0.0, 1.0, 0.7, -0.5, 2.0, float("nan"), None])
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SLOW
@given(st.lists(st.tuples(LABELS, VALUES, VALUES), min_size=1, max_size=30))
def test_cleaning_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "label double, jet1_pt float, m_bb float")
    feats = ["jet1_pt", "m_bb"]
    once = quality.validate_clean(df, feats)
    twice = quality.validate_clean(once.withColumn("label", F.col("label").cast("double")), feats)
    assert rows_of(once) == rows_of(twice)
    assert rows_of(quality.sentinel_fix(df, ["jet1_pt"])) == rows_of(
        quality.sentinel_fix(quality.sentinel_fix(df, ["jet1_pt"]), ["jet1_pt"])
    )


@SLOW
@given(st.lists(st.tuples(st.integers(0, 1), st.integers(-4, 4)), min_size=2, max_size=40))
def test_auc_of_negated_score(spark, rows):
    df = spark.createDataFrame([(float(v), y) for y, v in rows], "value double, label int")
    a = exact_auc(df, []).collect()[0]["auc"]
    b = exact_auc(df.select((-F.col("value")).alias("value"), "label"), []).collect()[0]["auc"]
    if a is None:
        assert b is None
    else:
        assert a + b == pytest.approx(1.0)


def test_densities_integrate_to_one(spark, sf_small):
    h = ar.feature_histograms(spark, sf_small)
    sums = h.groupBy("feature", "label").agg(F.sum(F.col("density") * (F.col("bin_hi") - F.col("bin_lo"))).alias("s"))
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in sums.collect())


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    clean = ar.clean_archive(spark, sf_small, "train")
    a = rows_of(profile.feature_summary(clean))
    b = rows_of(profile.feature_summary(clean.repartition(5)))
    assert a == b
    c = rows_of(profile.feature_auc(clean))
    d = rows_of(profile.feature_auc(clean.repartition(7)))
    assert c == d


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["validate_clean", "class_balance", "brief_summary", "missing_counts", "label_filter_truncate"])
def test_plain_reports_stay_in_the_jvm(spark, sf_small, name):
    plan = _plan(getattr(ar, name)(spark, sf_small))
    assert "Python" not in plan and "Arrow" not in plan


def test_split_filter_and_columns_reach_the_scan(spark, sf_small):
    plan = _plan(ar.clean_archive(spark, sf_small, "train").select("label", "m_bb"))
    assert "PushedFilters: [IsNotNull(split), EqualTo(split,train)]" in plan
    scan = ar.class_balance(spark, sf_small)
    assert "ReadSchema: struct<split:string,label:double>" in _plan(scan)


def test_decoding_reads_only_needed_columns(spark, data_root):
    from eventlab.plans import record_reports as rr

    folder = os.path.join(data_root, "sf0.01")
    plan = _plan(rr.late_delivery_report(spark, folder))
    assert "producer" not in plan.split("ReadSchema")[1]


def test_stop_rule_uses_a_small_lookup_not_a_window(spark, data_root):
    """Per-file facts are joined back from a broadcast lookup; no window
    gathers the frames of one file into one task."""
    from eventlab.plans import record_reports as rr

    folder = os.path.join(data_root, "sf0.01")
    plan = _plan(rr.tolerant_ingest(spark, folder))
    assert "BroadcastHashJoin" in plan and "Window" not in plan
    plan = _plan(rr.frame_checksum_audit(spark, folder))
    assert "Window" not in plan
