"""Distances between archived and current events against a plain computation."""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from eventlab.operators.shift import sample_distance
from eventlab.plans import record_reports as rr
from eventlab.schema import FEATURES, SENTINEL_COLUMNS

from . import brute
from .helpers import assert_same_rows


def distance(a, b):
    """Greatest gap between the two samples' shares at or below any of their values."""
    if not len(a) or not len(b):
        return None
    x = np.union1d(a, b)
    shares = [np.searchsorted(np.sort(v), x, side="right") / len(v) for v in (a, b)]
    return float(np.abs(shares[0] - shares[1]).max())


def test_distance_of_small_samples(spark):
    draw = np.random.default_rng(3)
    samples = {
        "apart": ([1.0, 2.0], [3.0]), "equal": ([1.0, 2.0], [2.0, 1.0]), "one side": ([1.0], []),
        "ties": ([0.0] * 50 + [1.0], [-0.0] * 3 + [5.0]),
        "many": (draw.normal(size=900).round(2).tolist(), draw.normal(0.3, size=700).round(2).tolist()),
    }
    rows = [(k, v, second) for k, both in samples.items() for second, vs in zip((False, True), both) for v in [*vs, None]]
    found = sample_distance(spark.createDataFrame(rows, "k string, value double, second boolean"), ["k"])
    assert_same_rows(found, [(k, len(a), len(b), distance(a, b)) for k, (a, b) in samples.items()])


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_archive_shift(spark, data_root, name):
    pytest.importorskip("google.protobuf")
    folder = os.path.join(data_root, name)
    rows = [r for r in brute.analysed(folder)]
    latest = {}
    for r in rows:
        latest[r["shard"]] = max(latest.get(r["shard"], r["delivery_id"]), r["delivery_id"])
    current = [r for r in brute.readable(rows) if r["delivery_id"] == latest[r["shard"]] and r["error"] is None]
    sides = (
        pq.read_table(f"{folder}/archive_events.parquet").select(["label", *FEATURES]).to_pylist(),
        [dict(zip(FEATURES, r["floats"]), label=r["label"]) for r in current],
    )

    def values(side, feature, label):
        found = [r[feature] for r in side if r["label"] == label and r[feature] is not None and math.isfinite(r[feature])]
        return np.array([max(v, 0.0) for v in found] if feature in SENTINEL_COLUMNS else found)

    expected = []
    for c in FEATURES:
        for k in (0, 1):
            a, b = (values(side, c, k) for side in sides)
            expected.append((c, k, len(a), len(b), distance(a, b)))
    assert_same_rows(rr.archive_shift(spark, folder), expected)
