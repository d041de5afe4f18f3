"""Hand-computed cases for the cleaning rules and the profile formulas."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlab.operators import profile, quality
from eventlab.operators.auc import approx_auc, exact_auc
from eventlab.operators.model import working_points

INF = float("inf")
NAN = float("nan")


def test_label_rules(spark):
    # Made-up labels covering every rule.
    labels = [0.0, 1.0, 0.7, -0.5, 1.9, 2.0, -1.0, NAN, INF, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(labels)], "i int, label double")
    strict = {r["i"]: r["label"] for r in quality.label_filter_strict(df).collect()}
    assert strict == {0: 0, 1: 1}
    trunc = {r["i"]: r["label"] for r in quality.label_filter_truncate(df).collect()}
    assert trunc == {0: 0, 1: 1, 2: 0, 3: 0, 4: 1}


def test_sentinel_and_nonfinite(spark):
    df = spark.createDataFrame(
        [(-2.0, -2.0, 1.0), (-INF, 1.0, INF), (NAN, 1.0, 1.0), (None, 1.0, 1.0), (0.0, 1.0, 1.0)],
        "jet1_pt float, lepton_pT float, m_bb float",
    )
    fixed = quality.sentinel_fix(df, ["jet1_pt"]).collect()
    assert [r["jet1_pt"] for r in fixed][:2] == [0.0, 0.0]
    assert math.isnan(fixed[2]["jet1_pt"]) and fixed[3]["jet1_pt"] is None
    assert fixed[0]["lepton_pT"] == -2.0
    assert quality.sentinel_fix(df, ["jet1_pt"]).schema["jet1_pt"].dataType.simpleString() == "float"
    both = quality.sentinel_fix(quality.nonfinite_to_null(df, ["jet1_pt", "m_bb"]), ["jet1_pt"]).collect()
    assert [r["jet1_pt"] for r in both] == [0.0, None, None, None, 0.0]
    assert both[1]["m_bb"] is None


def test_summary_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    out = profile.feature_summary(df, features=["x"]).collect()[0]
    assert (out["n"], out["mean"], out["std"]) == (4, 2.5, 1.291)
    assert (out["p25"], out["p50"], out["p75"]) == (1.75, 2.5, 3.25)


def test_histograms(spark):
    df = spark.createDataFrame([(0.0, 0), (1.0, 0), (1.0, 0), (4.0, 0), (3.0, 1), (3.0, 1)], "x double, label int")
    h = profile.histograms(df, ["x"], 4).orderBy("label", "bin").collect()
    assert [r["n"] for r in h if r["label"] == 0] == [1, 2, 0, 1]
    assert [r["density"] for r in h if r["label"] == 0] == [0.25, 0.5, 0.0, 0.25]
    h2 = profile.histograms(df, ["x"], 2).orderBy("label", "bin").collect()
    ones = [r for r in h2 if r["label"] == 1]
    assert [(r["bin_lo"], r["bin_hi"], r["n"], r["density"]) for r in ones] == [(2.5, 3.0, 0, 0.0), (3.0, 3.5, 2, 2.0)]


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(1)
    vals = np.concatenate([rng.normal(size=500), np.round(rng.normal(size=300), 1)])
    df = spark.createDataFrame([(float(v), 0) for v in vals], "x double, label int")
    got = [r["n"] for r in profile.histograms(df, ["x"], 50).orderBy("bin").collect()]
    assert got == np.histogram(vals, bins=50)[0].tolist()


def test_correlation(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 7.0, 5.0), (None, 9.0, 5.0)], "x double, y double, z double"
    )
    out = {(r["col_a"], r["col_b"]): r["corr"] for r in profile.correlation_matrix(df, ["x", "y", "z"]).collect()}
    assert len(out) == 9
    assert out[("x", "y")] == pytest.approx(0.993399, abs=1e-6) and out[("y", "x")] == out[("x", "y")]
    assert all(out[(a, "z")] is None and out[("z", a)] is None for a in "xyz")
    assert out[("x", "x")] == 1.0


def test_auc_cases(spark):
    rows = [(1.0, 0), (2.0, 0), (3.0, 0), (2.0, 1), (3.0, 1), (4.0, 1)]
    df = spark.createDataFrame(rows, "value double, label int")
    assert exact_auc(df, []).collect()[0]["auc"] == pytest.approx(7 / 9)
    neg = df.select((-F.col("value")).alias("value"), "label")
    assert exact_auc(neg, []).collect()[0]["auc"] == pytest.approx(2 / 9)
    flat = spark.createDataFrame([(1.0, 0), (1.0, 1)], "value double, label int")
    assert exact_auc(flat, []).collect()[0]["auc"] == 0.5
    one = spark.createDataFrame([(1.0, 1), (2.0, 1)], "value double, label int")
    assert exact_auc(one, []).collect()[0]["auc"] is None


def test_missing_jet_rate(spark):
    df = spark.createDataFrame([(0.0,), (0.0,), (1.5,), (None,)], "jet1_pt double")
    assert profile.missing_jet_rate(df, columns=["jet1_pt"]).collect()[0]["missing_pct"] == 50.0


def test_class_balance_empty(spark):
    df = spark.createDataFrame([("train", NAN), ("train", 2.0)], "split string, label double")
    r = profile.class_balance(df).collect()[0]
    assert (r["total"], r["signal_pct"], r["background_pct"]) == (0, None, None)


def _brute_auc(x, y):
    pos = [a for a, b in zip(x, y) if b == 1]
    neg = [a for a, b in zip(x, y) if b == 0]
    s = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return s / (len(pos) * len(neg))


def test_exact_auc_many_partitions(spark):
    """The two-level running sum gives the brute-force answer whatever the partitioning."""
    rng = np.random.default_rng(7)
    rows = []
    for g in ("a", "b", "c"):
        for _ in range(400):
            y = int(rng.integers(0, 2))
            rows.append((g, float(np.round(rng.normal(y * 0.5), 1)), y))
    df = spark.createDataFrame(rows, "g string, value double, label int")
    for parts in (1, 3, 17):
        got = {r["g"]: r["auc"] for r in exact_auc(df, ["g"], partitions=parts).collect()}
        for g in ("a", "b", "c"):
            xs = [v for gg, v, _ in rows if gg == g]
            ys = [y for gg, _, y in rows if gg == g]
            assert got[g] == pytest.approx(_brute_auc(xs, ys), abs=1e-12)


def test_approx_auc_within_bound(spark):
    rng = np.random.default_rng(3)
    rows = [(float(rng.normal(y)), float(rng.integers(0, 5)), y) for y in rng.integers(0, 2, 3000).tolist()]
    df = spark.createDataFrame(rows, "a double, b double, label int")
    got = {r["feature"]: r for r in approx_auc(df, ["a", "b"]).collect()}
    for i, f in enumerate(["a", "b"]):
        exact = _brute_auc([r[i] for r in rows], [r[2] for r in rows])
        assert abs(got[f]["auc"] - exact) <= 0.002


def test_feature_drift_edge_groups(spark):
    # Made-up values: a normal group, a one-value group, an all-non-finite
    # group and a null group key.
    rows = [("a", 1.0), ("a", 3.0), ("a", None), ("b", 5.0), ("c", NAN), ("c", INF), (None, 2.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r for r in profile.feature_drift(df, "g", ["x"]).collect()}
    every = np.array([1.0, 3.0, 5.0, 2.0])
    mu, sd = every.mean(), every.std(ddof=1)
    a = got["a"]
    assert (a["n_events"], a["n"], a["nonfinite"]) == (3, 2, 0)
    assert a["mean"] == 2.0 and a["std"] == pytest.approx(math.sqrt(2.0), abs=1e-4)
    assert a["mean_shift"] == pytest.approx((2.0 - mu) / sd, abs=1e-4)
    b = got["b"]
    assert (b["n"], b["std"], b["min"], b["max"]) == (1, None, 5.0, 5.0)
    c = got["c"]
    assert (c["n_events"], c["n"], c["nonfinite"], c["mean"], c["mean_shift"]) == (2, 0, 2, None, None)
    assert got[None]["mean_shift"] == pytest.approx((2.0 - mu) / sd, abs=1e-4)


def test_calibration_bins_at_edges(spark):
    from eventlab.operators.model import calibration_table

    # Made-up scores on and near the bin edges, plus a null score.
    scores = [(0.0, 0), (0.1, 1), (0.3, 0), (0.3, 1), (0.7, 1), (0.9999, 1), (1.0, 1), (None, 0)]
    df = spark.createDataFrame(scores, "probability double, label int")
    got = {r["bin"]: (r["n"], r["mean_score"], r["signal_rate"]) for r in calibration_table(df, 10).collect()}
    assert sorted(got) == list(range(10))
    assert got[0] == (1, 0.0, 0.0) and got[1] == (1, 0.1, 1.0) and got[3] == (2, 0.3, 0.5)
    assert got[7] == (1, 0.7, 1.0) and got[9][0] == 2 and got[9][2] == 1.0
    assert got[2] == (0, None, None)


def test_exact_auc_reads_many_batches_in_order(spark):
    """Groups and ties that reach over Arrow batches and partitions."""
    rng = random.Random(5)
    rows = [(g, float(rng.randrange(60)), rng.randrange(2)) for g in ("a", "b", None) for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, value double, label int")
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        got = {r["g"]: r["auc"] for r in exact_auc(df, ["g"], partitions=3).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    for g in ("a", "b", None):
        pos, neg = ([v for k, v, y in rows if k == g and y == cls] for cls in (1, 0))
        wanted = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
        assert abs(got[g] - wanted) < 1e-12


def test_working_points(spark):
    rows = [(1, 0.9), (1, 0.9), (1, 0.5), (1, 0.1), (0, 0.9), (0, 0.3), (0, 0.1), (1, None)]
    df = spark.createDataFrame(rows, "label int, score double")
    got = [tuple(r) for r in working_points(df, (10, 50, 75, 99)).collect()]
    assert got == [(10, 0.9, 2, 1, 100 / 3, 2 / 3), (50, 0.9, 2, 1, 100 / 3, 2 / 3), (75, 0.5, 3, 1, 100 / 3, 0.75), (99, 0.1, 4, 3, 100.0, 4 / 7)]
    assert working_points(df.where("label = 0"), (50,)).count() == 0
    assert working_points(df.where("label = 1"), (50,)).first()["background_pct"] is None
