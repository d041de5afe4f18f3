"""Model queries (checked by properties, since fitting is randomised by
partitioning) and Parquet storage round trips."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventlab.operators import model as M
from eventlab.plans import archive_reports as ar
from eventlab.plans import training as tr
from eventlab.schema import FEATURES

from .helpers import assert_same_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_split_is_stable_and_complete(spark, folder):
    a = {r["part"]: r["n"] for r in tr.train_test_split(spark, folder).collect()}
    b = {r["part"]: r["n"] for r in tr.train_test_split(spark, folder).collect()}
    assert a == b
    n = tr.assemble_features(spark, folder).count()
    assert a["train"] + a["test"] == n
    assert abs(a["train"] - 0.8 * n) <= 4 * math.sqrt(0.16 * n) + 1


def test_assembled_features_in_order(spark, folder):
    row = tr.assemble_features(spark, folder).first()
    clean = ar.clean_archive(spark, folder, "train").where(
        (F.col("source_shard") == row["source_shard"]) & (F.col("record_index") == row["record_index"])
    ).first()
    assert row["features"] == [float(clean[c]) for c in FEATURES]


def test_training_report(spark, folder, tmp_path):
    report = tr.training_report(spark, folder, str(tmp_path / "run"))
    m = report.metrics.collect()[0]
    assert m["mode"] == "full" and m["num_trees"] == 100 and m["max_depth"] == 10
    assert m["auc_roc"] > 0.7 and m["accuracy"] > 0.6
    imp = report.importance.collect()
    assert len(imp) == 28 and abs(sum(r["importance"] for r in imp) - 1) < 1e-9
    assert sorted(r["rank"] for r in imp) == list(range(1, 29))
    trees = report.trees.collect()
    assert len(trees) == 100 and all(r["n_nodes"] % 2 == 1 and r["depth"] <= 10 for r in trees)
    vs = report.importance_vs_auc.orderBy("rank").collect()
    assert vs[0]["importance"] >= vs[-1]["importance"]
    assert M.load_model(report.model_path).getNumTrees == 100
    again = spark.read.json(report.metrics_path).collect()
    assert len(again) == 1


def test_queries_share_one_forest(spark, folder, monkeypatch):
    model, path = tr.fitted_forest(spark, folder)
    assert M.load_model(path).getNumTrees == model.getNumTrees == 100

    def fit_again(*_):
        raise AssertionError("the stored forest was not used")

    monkeypatch.setattr(M, "fit_forest", fit_again)
    assert tr.fitted_forest(spark, folder)[1] == path
    assert tr.forest_train(spark, folder).count() == 100
    importance = {r["feature"]: r["importance"] for r in tr.feature_importance(spark, folder).collect()}
    assert {r["feature"]: r["importance"] for r in tr.importance_vs_auc(spark, folder).collect()} == importance
    assert tr.forest_predict(spark, folder).count() > 0
    fewer = M.complete_rows(ar.clean_archive(spark, folder, "train")).limit(500)
    with pytest.raises(AssertionError):  # other rows have a forest of their own
        M.stored_forest(fewer, os.path.dirname(path))


def test_parquet_round_trip(spark, folder, tmp_path):
    target = str(tmp_path / "events")
    first = ar.parquet_sink(spark, folder, target)
    assert sorted(d for d in os.listdir(target) if d.startswith("split=")) == ["split=train", "split=validation"]
    again = ar.parquet_sink(spark, folder, target)
    assert_same_rows(again, ar.parquet_scan(spark, folder))
    assert first.schema == ar.parquet_scan(spark, folder).schema


def test_write_verify(spark, folder, tmp_path):
    r = ar.write_verify(spark, folder, str(tmp_path / "v")).collect()[0]
    assert (r["n_rows"], r["n_columns"]) == (ar.parquet_scan(spark, folder).count(), 32)
    assert r["size_mib"] > 0


def test_approx_reports_bounds(spark, folder):
    exact = {r["feature"]: r["auc"] for r in ar.feature_auc(spark, folder).collect()}
    for r in ar.feature_auc_approx(spark, folder).collect():
        assert abs(r["auc"] - exact[r["feature"]]) <= 0.002
    clean = ar.clean_archive(spark, folder, "train")
    for r in ar.feature_quantiles_approx(spark, folder).collect():
        vals = sorted(x[0] for x in clean.select(F.col(r["feature"]).cast("double")).collect() if x[0] is not None)
        n = len(vals)
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(k - q * n) <= 0.001 * n + 1 for k in ranks)


def test_metrics_match_mllib_evaluators(spark, folder):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
    from pyspark.ml.functions import array_to_vector

    preds = tr.forest_predict(spark, folder).cache()
    mine = M.classifier_metrics(preds).collect()[0]
    scored = preds.select(
        F.col("label").cast("double").alias("label"), "prediction",
        array_to_vector(F.array(1.0 - F.col("probability"), F.col("probability"))).alias("raw"),
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label", numBins=0).evaluate(scored)
    multi = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    assert mine["auc_roc"] == pytest.approx(auc, abs=1e-9)
    assert mine["accuracy"] == pytest.approx(multi.setMetricName("accuracy").evaluate(scored), abs=1e-12)
    assert mine["f1_score"] == pytest.approx(multi.setMetricName("f1").evaluate(scored), abs=1e-12)
    preds.unpersist()


def test_validation_scores_and_calibration(spark, folder):
    preds = tr.forest_predict_validation(spark, folder).cache()
    rows = preds.collect()
    # Exact copies share their key, so keys are compared with their counts.
    valid = M.complete_rows(ar.clean_archive(spark, folder, "validation")).collect()
    keys = Counter((r["source_shard"], r["record_index"]) for r in valid)
    assert Counter((r["source_shard"], r["record_index"]) for r in rows) == keys
    assert all(0.0 <= r["probability"] <= 1.0 and r["prediction"] == float(r["probability"] > 0.5) for r in rows)
    bins: dict[int, list] = {k: [] for k in range(10)}
    for r in rows:
        k = max(k for k in range(10) if k / 10 <= r["probability"])
        bins[k].append(r)
    exp = []
    for k, rs in bins.items():
        mean = sum(r["probability"] for r in rs) / len(rs) if rs else None
        rate = sum(r["label"] for r in rs) / len(rs) if rs else None
        exp.append((k, k / 10, (k + 1) / 10, len(rs), mean, rate))
    assert_same_rows(M.calibration_table(preds), exp)
    preds.unpersist()


def test_validation_evaluate(spark, folder):
    found = tr.validation_evaluate(spark, folder).first()
    rows = {split: M.complete_rows(ar.clean_archive(spark, folder, split)).count() for split in ("train", "validation")}
    assert (found["n_train"], found["n_validation"]) == (rows["train"], rows["validation"])
    assert 0.6 < found["auc_roc"] < 1 and 0.5 < found["accuracy"] < 1 and 0.5 < found["f1_score"] < 1


def test_etl_predictions_give_the_metrics_of_their_run(spark, folder, tmp_path):
    report = tr.etl_training_report(spark, folder, str(tmp_path / "run"))
    again = M.classifier_metrics(report.predictions).first()
    stored = report.metrics.first()
    assert all(abs(again[c] - stored[c]) <= 5.1e-5 for c in ("auc_roc", "accuracy", "f1_score"))
    assert report.predictions.columns == ["shard", "record_index", "label", "probability", "prediction"]
    assert report.predictions.select("shard", "record_index").distinct().count() == again["n"] > 0


def test_scored_shards_hold_every_clean_event(spark, folder, tmp_path):
    from eventlab.plans import record_reports as rr

    report = tr.score_shards(spark, folder, str(tmp_path / "run"))
    balance = {r["split"]: r["total"] for r in rr.etl_job(spark, folder, str(tmp_path / "etl")).collect()}
    assert {r["split"]: r["count"] for r in report.events.groupBy("split").count().collect()} == balance
    clean = spark.read.parquet(str(tmp_path / "etl"))
    odd = clean.where(" or ".join(f"isnan({c}) or abs({c}) = double('inf')" for c in FEATURES)).count()
    assert report.unscored == odd == report.events.where("prediction is null").count()
    assert M.classifier_metrics(report.events.where("probability is not null")).first()["auc_roc"] > 0.6


def test_model_selection(spark, folder, tmp_path):
    from pyspark.ml import PipelineModel

    rows = tr.model_selection_job(spark, folder, str(tmp_path / "run")).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2, 3] and rows[0]["mean_auc"] >= rows[1]["mean_auc"] >= rows[2]["mean_auc"] > 0.6
    assert rows[0]["test_auc"] > 0.6 and rows[1]["test_auc"] is rows[2]["test_auc"] is None
    assert PipelineModel.load(str(tmp_path / "run" / "model")).stages


def test_permutation_importance(spark, folder):
    rows = tr.permutation_importance(spark, folder).orderBy("rank").collect()
    assert sorted(r["feature"] for r in rows) == sorted(FEATURES) and [r["rank"] for r in rows] == list(range(1, 29))
    assert len({r["base_auc"] for r in rows}) == 1 and rows[0]["base_auc"] > 0.6
    assert all(a["auc_drop"] >= b["auc_drop"] for a, b in zip(rows, rows[1:]))
    assert rows[0]["auc_drop"] > 0.01 and rows[-1]["auc_drop"] > -0.05
    model, _ = tr.fitted_forest(spark, folder)
    constant = ar.clean_archive(spark, folder, "validation").withColumn(FEATURES[0], F.lit(1.0))
    found = {r["feature"]: r for r in M.permutation_importance(model, constant).collect()}
    scores = M.predict(model, M.complete_rows(constant), ["source_shard"])
    assert found[FEATURES[0]]["auc_drop"] == 0
    assert found[FEATURES[0]]["base_auc"] == pytest.approx(M.classifier_metrics(scores).first()["auc_roc"], abs=1e-12)
    assert M.permutation_importance(model, constant.limit(0)).count() == 28


def test_learning_curve_grows_with_the_training_events(spark, folder):
    rows = tr.learning_curve_job(spark, folder).orderBy("share_pct").collect()
    assert [r["share_pct"] for r in rows] == [1, 3, 10, 30, 100]
    n = rows[-1]["n_train"]
    assert n == M.complete_rows(ar.clean_archive(spark, folder, "train")).distinct().count()
    for r in rows:
        p = r["share_pct"] / 100
        assert abs(r["n_train"] - p * n) <= 4 * math.sqrt(p * (1 - p) * n) + 1
        if r["auc_roc"] is not None:
            assert r["train_auc"] > 0.5 and 0 <= r["accuracy"] <= 1 and 0 <= r["f1_score"] <= 1
    assert rows[-1]["auc_roc"] > 0.6


def test_learning_curve_without_a_class_has_no_metrics(spark, folder):
    signal = M.complete_rows(ar.clean_archive(spark, folder, "train")).where("label = 1").limit(20)
    rows = M.learning_curve(signal, signal, tr.ARCHIVE_KEYS, (50, 100), "unused").collect()
    assert rows[-1]["n_train"] == 20 and all(v is None for r in rows for v in r[2:])


def test_refresh_keeps_the_better_forest(spark, folder, tmp_path, monkeypatch):
    rows = tr.model_refresh_job(spark, folder, str(tmp_path)).collect()
    assert {r["model"] for r in rows} == {"archive", "current"} and len({r["n_validation"] for r in rows}) == 1
    best = max(rows, key=lambda r: (r["auc_roc"], r["model"] == "archive"))
    assert [r["model"] for r in rows if r["chosen"]] == [best["model"]]
    validation = tr.current_events(spark, folder).where(F.col("shard").startswith("validation/"))
    scored = M.predict(tr.chosen_forest(spark, str(tmp_path)), validation, tr.RECORD_KEYS)
    assert M.classifier_metrics(scored).first()["auc_roc"] == pytest.approx(best["auc_roc"])
    monkeypatch.setattr(M, "fit_forest", lambda *_, **__: pytest.fail("fitted a stored forest again"))
    assert_same_rows(tr.model_refresh_job(spark, folder, str(tmp_path)), rows)


def _made_up_events(spark, n):
    """Invented events in one partition: the label follows the first feature."""
    x = [F.rand(i).alias(c) for i, c in enumerate(FEATURES)]
    events = spark.range(n, numPartitions=1).select("id", *x).withColumn("label", (F.col(FEATURES[0]) > 0.5).cast("int"))
    return events.withColumns({"source_shard": F.lit("made up"), "record_index": F.col("id")})


def test_fit_deals_events_out_in_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(M, "EVENTS_PER_TASK", 100)
    events = _made_up_events(spark, 3_000)
    monkeypatch.setattr(M, "forest", lambda **kw: type("Fit", (), {"fit": lambda self, data: data})())
    sizes = [r["count"] for r in M.fit_forest(events).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 3_000 and max(sizes) <= 110


def test_learning_curve_scores_each_event_once(spark, tmp_path, monkeypatch):
    train, validation = _made_up_events(spark, 300), _made_up_events(spark, 200)
    scored, predict = spark.sparkContext.accumulator(0), M.predict

    def counted(batches):
        for batch in batches:
            scored.add(batch.num_rows)
            yield batch

    def counting(*args):
        found = predict(*args)
        return found.mapInArrow(counted, found.schema)

    monkeypatch.setattr(M, "predict", counting)
    row = M.learning_curve(train, validation, tr.ARCHIVE_KEYS, (100,), str(tmp_path)).first()
    assert row["auc_roc"] > 0.9 and scored.value == 500


def test_shuffled_events_are_scored_on_all_cores(spark, folder, monkeypatch):
    model, tasks, auc = tr.fitted_forest(spark, folder)[0], [], M.exact_auc

    def watched(scores, keys):
        tasks.append(scores.select(F.spark_partition_id()).distinct().count())
        return auc(scores, keys)

    monkeypatch.setattr(M, "exact_auc", watched)
    assert M.permutation_importance(model, _made_up_events(spark, 400)).count() == 28
    assert tasks == [spark.sparkContext.defaultParallelism]
