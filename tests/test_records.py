"""Record-file queries against a brute-force reading of the frame table."""

from __future__ import annotations

import datetime
import math
import os
import statistics
from collections import Counter

import numpy as np
import pytest

from eventlab.plans import record_reports as rr
from eventlab.schema import FEATURES

from . import brute
from .helpers import assert_same_rows

pytest.importorskip("google.protobuf")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_example_decode(spark, folder):
    exp = []
    for r in brute.analysed(folder):
        ok = r["error"] is None
        exp.append((r["delivery_id"], r["record_index"], r["error"], r["label"] if ok else None,
                    r["floats"] if ok else None))
    assert_same_rows(rr.example_decode(spark, folder), exp)


def test_tolerant_ingest(spark, folder):
    exp = []
    for r in brute.readable(brute.analysed(folder)):
        if r["error"] is not None or brute.truncated(r["label"]) is None:
            continue
        f = list(r["floats"])
        for i in (5, 9, 13, 17):
            if f[i] < 0:
                f[i] = 0.0
        exp.append((r["delivery_id"], r["shard"], r["record_index"], brute.truncated(r["label"]), *f))
    assert_same_rows(rr.tolerant_ingest(spark, folder), exp)


def test_frame_checksum_audit(spark, folder):
    exp = []
    for d, rs in brute.by_delivery(brute.analysed(folder)).items():
        bad = brute.first_bad(rs)
        if bad:
            lost = sum(1 for r in rs if r["record_index"] >= bad["record_index"])
            exp.append((d, bad["shard"], bad["record_index"], bad["status"], lost))
    assert_same_rows(rr.frame_checksum_audit(spark, folder), exp)


def test_duplicate_record_audit(spark, folder):
    rows = [r for r in brute.latest(brute.analysed(folder)) if r["status"] == "ok"]
    rows.sort(key=lambda r: (r["shard"].encode(), r["record_index"]))
    first: dict[bytes, tuple] = {}
    exp = []
    for r in rows:
        data = r["frame"][12:12 + r["n_bytes"]]
        if data in first:
            exp.append((r["shard"], r["record_index"], *first[data]))
        else:
            first[data] = (r["shard"], r["record_index"])
    assert_same_rows(rr.duplicate_record_audit(spark, folder), exp)


def test_payload_layout_summary(spark, folder):
    counts: dict[tuple, int] = {}
    for r in brute.analysed(folder):
        if r["status"] == "ok" and r["marker_offset"] is not None:
            k = (r["marker_offset"], r["payload_bytes"])
            counts[k] = counts.get(k, 0) + 1
    assert_same_rows(rr.payload_layout_summary(spark, folder), [(*k, v) for k, v in counts.items()])


def test_record_inspect_counts(spark, folder):
    got = rr.record_inspect(spark, folder)
    n = sum(len(r["floats"]) for r in brute.analysed(folder)
            if r["status"] == "ok" and r["marker_offset"] is not None)
    assert got.count() == n
    names = {r["name"] for r in got.select("name").distinct().collect()}
    assert "feature_07" in names and "feature_27" in names


def test_manifest_reconcile(spark, folder):
    log = {}
    for r in brute.table(folder, "shard_deliveries"):
        log[r["delivery_id"]] = r
    files = brute.by_delivery(brute.analysed(folder))
    exp = []
    for d in set(log) | set(files):
        rs = files.get(d, [])
        bad = brute.first_bad(rs)
        frames = len(rs)
        intact = sum(1 for r in rs if bad is None or r["record_index"] < bad["record_index"])
        claimed = log[d]["claimed_records"] if d in log else None
        if claimed is None:
            complete = None
        elif not rs:
            complete = False
        else:
            complete = claimed == frames == intact
        shard = log[d]["shard"] if d in log else rs[0]["shard"]
        exp.append((d, shard, d in log, bool(rs), claimed, frames, intact, complete))
    assert_same_rows(rr.manifest_reconcile(spark, folder), exp)


def test_reject_quarantine(spark, folder):
    exp = []
    for d, rs in brute.by_delivery(brute.latest(brute.analysed(folder))).items():
        bad = brute.first_bad(rs)
        for r in rs:
            if bad is not None and r["record_index"] == bad["record_index"]:
                reason = "frame"
            elif bad is not None and r["record_index"] > bad["record_index"]:
                reason = "after_frame"
            elif r["error"] is not None:
                reason = "decode"
            elif brute.truncated(r["label"]) is None:
                reason = "label"
            else:
                continue
            exp.append((d, r["shard"], r["record_index"], reason))
    assert_same_rows(rr.reject_quarantine(spark, folder), exp)


def _ordered_training(folder):
    rows = [r for r in brute.readable(brute.latest(brute.analysed(folder))) if r["shard"].startswith("training/")]
    return sorted(rows, key=lambda r: (r["shard"].encode(), r["record_index"]))


@pytest.mark.parametrize("n", [1, 700, 50_000])
def test_first_records(spark, folder, n):
    exp = [(r["shard"], r["record_index"], r["n_bytes"]) for r in _ordered_training(folder)[:n]]
    assert_same_rows(rr.first_records(spark, folder, n), exp)


def test_first_shards(spark, folder):
    rows = brute.readable(brute.latest(brute.analysed(folder)))
    firsts = {}
    for s in sorted({r["shard"] for r in brute.analysed(folder)}, key=str.encode):
        firsts.setdefault(s.split("/")[0], s)
    exp = [(brute.split_of(r["shard"]), r["shard"], r["record_index"], r["n_bytes"])
           for r in rows if r["shard"] in firsts.values()]
    assert_same_rows(rr.first_shards(spark, folder), exp)


def test_etl_job_balance_and_output(spark, folder, tmp_path):
    counts: dict[str, list[int]] = {}
    for r in brute.latest(brute.analysed(folder)):
        counts.setdefault(brute.split_of(r["shard"]), [0, 0])
    for r in brute.readable(brute.latest(brute.analysed(folder))):
        t = brute.truncated(r["label"]) if r["error"] is None else None
        if t is not None:
            counts[brute.split_of(r["shard"])][t] += 1
    exp = []
    for split, (bg, sig) in counts.items():
        tot = sig + bg
        exp.append((split, tot, sig, bg, 100.0 * sig / tot if tot else None, 100.0 * bg / tot if tot else None))
    out = str(tmp_path / "etl")
    assert_same_rows(rr.etl_job(spark, folder, out), exp)
    stored = spark.read.parquet(out)
    assert stored.schema["label"].dataType.simpleString() == "int"
    assert stored.columns[1] == "lepton_pT" and stored.columns[28] == "m_wwbb"
    n_stored = stored.count()
    assert n_stored == sum(v[0] + v[1] for v in counts.values())
    # Writing again replaces the output instead of adding to it.
    rr.etl_job(spark, folder, out)
    assert spark.read.parquet(out).count() == n_stored


def test_latest_delivery_and_lateness(spark, folder):
    log = {r["delivery_id"]: r for r in brute.table(folder, "shard_deliveries")}
    best: dict[str, tuple] = {}
    n: dict[str, int] = {}
    for r in log.values():
        k = (r["landed_at"], r["delivery_id"])
        best[r["shard"]] = max(best.get(r["shard"], k), k)
        n[r["shard"]] = n.get(r["shard"], 0) + 1
    exp = [(s, b[1], b[0], n[s]) for s, b in best.items()]
    assert_same_rows(rr.latest_delivery_per_shard(spark, folder), exp)
    exp = []
    for d, r in log.items():
        lag = (r["landed_at"] - r["produced_at"]).total_seconds() if r["produced_at"] else None
        exp.append((d, r["shard"], r["landed_at"], lag, None if lag is None else lag > 86400))
    assert_same_rows(rr.late_delivery_report(spark, folder), exp)


def test_shard_quality_report(spark, folder):
    cur = brute.latest(brute.analysed(folder))
    ok = sorted((r for r in cur if r["status"] == "ok"), key=lambda r: (r["shard"].encode(), r["record_index"]))
    seen, dups = set(), {}
    for r in ok:
        data = r["frame"][12:12 + r["n_bytes"]]
        if data in seen:
            dups[r["shard"]] = dups.get(r["shard"], 0) + 1
        seen.add(data)
    exp = []
    for d, rs in brute.by_delivery(cur).items():
        bad = brute.first_bad(rs)
        readable = [r for r in rs if bad is None or r["record_index"] < bad["record_index"]]
        dec = sum(1 for r in readable if r["error"] is not None)
        labs = [brute.truncated(r["label"]) for r in readable if r["error"] is None]
        kept = [t for t in labs if t is not None]
        exp.append((rs[0]["shard"], d, len(rs), len(readable), dec, len(labs) - len(kept), len(kept),
                    dups.get(rs[0]["shard"], 0), 100.0 * sum(kept) / len(kept) if kept else None))
    assert_same_rows(rr.shard_quality_report(spark, folder), exp)


def _week_start(ts):
    if ts is None:
        return None
    day = ts.date()
    return day - datetime.timedelta(days=day.weekday())


def test_feature_drift_by_landing_week(spark, folder):
    week_of = {r["delivery_id"]: _week_start(r["landed_at"]) for r in brute.table(folder, "shard_deliveries")}
    groups: dict = {}
    for r in brute.readable(brute.latest(brute.analysed(folder))):
        if r["error"] is not None or brute.truncated(r["label"]) is None:
            continue
        f = list(r["floats"])
        for i in (5, 9, 13, 17):
            if f[i] < 0:
                f[i] = 0.0
        groups.setdefault(week_of.get(r["delivery_id"]), []).append(f)
    exp = {}
    for j, name in enumerate(FEATURES):
        every = np.array([f[j] for rows in groups.values() for f in rows], dtype=float)
        every = every[np.isfinite(every)]
        mu, sd = every.mean(), every.std(ddof=1)
        for week, rows in groups.items():
            col = np.array([f[j] for f in rows], dtype=float)
            fin = col[np.isfinite(col)]
            std = fin.std(ddof=1) if len(fin) > 1 else None
            stats = (fin.mean(), std, fin.min(), fin.max(), (fin.mean() - mu) / sd) if len(fin) else (None,) * 5
            exp[(week, name)] = (len(col), len(fin), len(col) - len(fin), *stats)
    got = {(r["landing_week"], r["feature"]): tuple(r)[2:] for r in rr.feature_drift_by_landing_week(spark, folder).collect()}
    assert got.keys() == exp.keys()
    for k, e in exp.items():
        g = got[k]
        assert g[:3] == e[:3], k
        for a, b in zip(g[3:], e[3:]):
            assert (a is None and b is None) or abs(a - b) <= 1.01e-4, (k, g, e)


def test_producer_delivery_report(spark, folder):
    log = {r["delivery_id"]: r for r in brute.table(folder, "shard_deliveries")}
    files = brute.by_delivery(brute.analysed(folder))
    acc: dict = {}
    for d in set(log) | set(files):
        rs = files.get(d, [])
        bad = brute.first_bad(rs)
        intact = sum(1 for r in rs if bad is None or r["record_index"] < bad["record_index"])
        e = log.get(d)
        name = e["producer"].strip().lower() if e and e["producer"] is not None else None
        lag = (e["landed_at"] - e["produced_at"]).total_seconds() if e and e["produced_at"] else None
        a = acc.setdefault(name, {"n": 0, "unlisted": 0, "missing": 0, "short": 0, "unclaimed": 0,
                                  "unknown": 0, "late": 0, "lags": []})
        claimed = e["claimed_records"] if e else None
        a["n"] += e is not None
        a["unlisted"] += e is None
        a["missing"] += e is not None and not rs
        a["short"] += bool(rs) and claimed is not None and intact < claimed
        a["unclaimed"] += e is not None and claimed is None
        a["unknown"] += e is not None and lag is None
        a["late"] += lag is not None and lag > 86400
        if lag is not None:
            a["lags"].append(lag)
    exp = [
        (p, a["n"], a["unlisted"], a["missing"], a["short"], a["unclaimed"], a["unknown"], a["late"],
         round(sum(a["lags"]) / len(a["lags"]) / 3600.0, 4) if a["lags"] else None)
        for p, a in acc.items()
    ]
    assert_same_rows(rr.producer_delivery_report(spark, folder), exp, places=4)


def _clean_event(r):
    t = brute.truncated(r["label"]) if r["error"] is None else None
    if t is None:
        return None
    return (t, *(0.0 if i in (5, 9, 13, 17) and v < 0 else v for i, v in enumerate(r["floats"])))


def test_etl_report(spark, folder, tmp_path):
    rows = brute.latest(brute.analysed(folder))
    readable = {(r["delivery_id"], r["record_index"]) for r in brute.readable(rows)}
    exp = []
    for split in {brute.split_of(r["shard"]) for r in rows}:
        mine = [r for r in rows if brute.split_of(r["shard"]) == split]
        ok = [r for r in mine if (r["delivery_id"], r["record_index"]) in readable]
        kept = [e for e in map(_clean_event, ok) if e]
        undecodable = sum(r["error"] is not None for r in ok)
        row = [split, len({r["delivery_id"] for r in mine}), len({r["delivery_id"] for r in mine if r["status"] != "ok"}), len(mine),
               len(mine) - len(ok), undecodable, len(ok) - undecodable - len(kept), len(kept), sum(e[0] for e in kept), sum(1 - e[0] for e in kept)]
        for i in (0, 1, 26, 28):
            v = [float(e[i]) for e in kept if math.isfinite(e[i])]
            row += [len(kept) - len(v)] if i else []
            row += [statistics.fmean(v), statistics.stdev(v), min(v), max(v)] if len(v) > 1 else [*v, None, *v, *v] if v else [None] * 4
        exp.append(tuple(row))
    got = rr.etl_report(spark, folder, str(tmp_path / "out"))
    assert got.columns[10:16] == ["label_mean", "label_std", "label_min", "label_max", "lepton_pT_nonfinite", "lepton_pT_mean"]
    assert_same_rows(got, exp)


def test_redelivery_changes(spark, folder):
    files = {}
    for d, rs in brute.by_delivery(brute.analysed(folder)).items():
        files.setdefault(rs[0]["shard"], {})[d] = {}
    for r in brute.readable(brute.analysed(folder)):
        if event := _clean_event(r):
            files[r["shard"]][r["delivery_id"]][r["record_index"]] = event
    exp = []
    for shard, deliveries in files.items():
        order = sorted(deliveries)
        for old, new in zip(order, order[1:]):
            a, b = deliveries[old], deliveries[new]
            exp += [(shard, new, i, "insert", *b[i]) for i in b.keys() - a.keys()]
            exp += [(shard, new, i, "delete", *[None] * 29) for i in a.keys() - b.keys()]
            exp += [(shard, new, i, "update", *b[i]) for i in a.keys() & b.keys()
                    if not all(x == y or (x != x and y != y) for x, y in zip(a[i], b[i]))]
    assert_same_rows(rr.redelivery_changes(spark, folder), exp)


def test_name_features(spark, folder):
    exp = [(r["delivery_id"], r["record_index"], r["label"], *r["floats"]) for r in brute.analysed(folder) if r["error"] is None]
    assert_same_rows(rr.name_features(spark, folder), exp)


def test_readable_frame_count_and_rejects(spark, folder):
    readable = brute.readable(brute.analysed(folder))
    assert_same_rows(rr.readable_frame_count(spark, folder), list(Counter(r["delivery_id"] for r in readable).items()))
    reasons = {r["reason"]: r["n"] for r in rr.tolerant_ingest_rejects(spark, folder).collect()}
    assert reasons.get("decode", 0) == sum(r["error"] is not None for r in readable)
    assert sum(reasons.values()) == len(brute.analysed(folder)) - sum(_clean_event(r) is not None for r in readable)
