"""Train, evaluate and explain the random forest.

The training job cleans the archived training events, leaves out rows
with a missing feature, splits the rest 80/20 by a seeded hash of the row
key, fits 100 trees of depth at most 10, scores the held-out fifth once
(the predictions are stored and every metric reads them), and reports
metrics, feature importances and importance beside per-feature
separation.  The metrics record is written as JSON and the model saved.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import is_missing
from ..operators import model as M
from ..operators import profile, quality
from ..operators.auc import exact_auc
from ..schema import FEATURES, LABEL
from ..session import checkpoint_root, work_dir
from ..sources import markers
from ..sources import records as rec
from ..sources.metrics import write_metrics
from ..sources.tables import archive_events, raw_records
from .archive_reports import clean_archive
from .etl import etl_job
from .record_reports import current_events

ARCHIVE_KEYS = ["source_shard", "record_index"]
RECORD_KEYS = ["shard", "record_index"]


@dataclass
class TrainingReport:
    metrics: DataFrame
    predictions: DataFrame
    part_sizes: DataFrame
    importance: DataFrame
    importance_vs_auc: DataFrame
    trees: DataFrame
    model_path: str
    metrics_path: str


def _local(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def _stored(df: DataFrame, path: str) -> DataFrame:
    """Write a table, replacing an earlier one, and return it as stored."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def fit_and_evaluate(
    clean: DataFrame, keys: list[str], output: str, training_records: int | None = None,
    separation_source: DataFrame | None = None,
) -> TrainingReport:
    """Split, fit, score and report on a clean table (null features allowed;
    such rows are left out before the split)."""
    spark = clean.sparkSession
    complete = M.complete_rows(clean)
    parted = complete.withColumn("part", M.split_part(keys))
    sizes = _local(M.split_sizes(parted))
    n_complete = sum(r["n"] for r in sizes.collect())
    model = M.fit_forest(parted.where(F.col("part") == "train"))
    model_path = M.save_model(model, f"{output}/model")
    preds = _stored(M.predict(model, parted.where(F.col("part") == "test"), keys), f"{output}/predictions")
    metrics = M.classifier_metrics(preds)
    record = M.metrics_record(metrics, "full", M.NUM_TREES, M.MAX_DEPTH,
                              training_records if training_records is not None else n_complete)
    metrics_path = f"{output}/metrics"
    written = _local(write_metrics(record, metrics_path))
    importance = M.feature_importance(spark, model)
    auc = profile.feature_auc(separation_source if separation_source is not None else clean)
    return TrainingReport(
        metrics=written,
        predictions=preds,
        part_sizes=sizes,
        importance=_local(importance),
        importance_vs_auc=_local(M.importance_vs_separation(importance, auc)),
        trees=M.tree_summary(spark, model),
        model_path=model_path,
        metrics_path=metrics_path,
    )


def training_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The full training job on the archive; returns the metrics record."""
    return training_report(spark, folder, output).metrics


def training_report(spark: SparkSession, folder: str, output: str | None = None) -> TrainingReport:
    output = output or work_dir(spark, "training")
    # Cleaned once: the fit, the scoring and the separation all read the stored rows.
    clean = _stored(clean_archive(spark, folder, "train"), f"{output}/clean")
    return fit_and_evaluate(clean, ARCHIVE_KEYS, output)


def _parts(spark: SparkSession, folder: str) -> DataFrame:
    clean = M.complete_rows(clean_archive(spark, folder, "train"))
    return clean.withColumn("part", M.split_part(ARCHIVE_KEYS))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Clean training events with the 28 features packed into one array."""
    return M.assemble_array(clean_archive(spark, folder, "train"), ARCHIVE_KEYS)


def assembly_left_out(spark: SparkSession, folder: str) -> DataFrame:
    """How many clean training rows were left out for a missing feature."""
    n = M.count_incomplete(clean_archive(spark, folder, "train"))
    return spark.createDataFrame([(n,)], "left_out bigint")


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    return M.split_sizes(_parts(spark, folder))


def _forests(spark: SparkSession) -> str:
    """Where forests are kept, each under a name that stands for its input and settings."""
    return f"{checkpoint_root(spark)}/eventlab-work/forests"


def fitted_forest(spark: SparkSession, folder: str) -> tuple[RandomForestClassificationModel, str]:
    """The forest of the fitting part, and its path.  All queries on it share one fit."""
    return M.stored_forest(_parts(spark, folder).where(F.col("part") == "train"), _forests(spark))


def forest_train(spark: SparkSession, folder: str) -> DataFrame:
    """The forest of the fitting part, one row per tree.  :func:`fitted_forest` tells where it is stored."""
    return M.tree_summary(spark, fitted_forest(spark, folder)[0])


def forest_predict(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Scores of the held-out fifth, stored so that all metrics read one scoring."""
    model, _ = fitted_forest(spark, folder)
    preds = M.predict(model, _parts(spark, folder).where(F.col("part") == "test"), ARCHIVE_KEYS)
    return _stored(preds, f"{output or work_dir(spark, 'predictions')}/predictions")


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    return M.feature_importance(spark, fitted_forest(spark, folder)[0])


def importance_vs_auc(spark: SparkSession, folder: str) -> DataFrame:
    importance = M.feature_importance(spark, fitted_forest(spark, folder)[0])
    return M.importance_vs_separation(importance, profile.feature_auc(clean_archive(spark, folder, "train")))


def validation_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on every clean training row, score every clean validation row."""
    train = M.complete_rows(clean_archive(spark, folder, "train"))
    valid = M.complete_rows(clean_archive(spark, folder, "validation"))
    model = M.fit_forest(train)
    preds = M.predict(model, valid, ARCHIVE_KEYS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        metrics = M.classifier_metrics(preds).collect()[0]
    finally:
        preds.unpersist()
    n_train = train.count()
    return spark.createDataFrame(
        [(metrics["auc_roc"], metrics["accuracy"], metrics["f1_score"], n_train, metrics["n"])],
        "auc_roc double, accuracy double, f1_score double, n_train bigint, n_validation bigint",
    ).select(*[F.bround(c, 4).alias(c) for c in ("auc_roc", "accuracy", "f1_score")], "n_train", "n_validation")


def forest_predict_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Signal probability and predicted class of every complete clean
    validation event, by the forest fitted on every complete clean
    training event."""
    model = M.fit_forest(M.complete_rows(clean_archive(spark, folder, "train")))
    return M.predict(model, M.complete_rows(clean_archive(spark, folder, "validation")), ARCHIVE_KEYS)


def permutation_importance(spark: SparkSession, folder: str) -> DataFrame:
    """How much a forest of all clean training events relies on each feature:
    the ROC AUC it loses on validation events when that feature is shuffled."""
    train = M.complete_rows(clean_archive(spark, folder, "train"))
    model, _ = M.stored_forest(train, _forests(spark))
    return M.permutation_importance(model, clean_archive(spark, folder, "validation"))


def validation_calibration(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """How well the validation scores match observed signal rates, per
    probability bin: the table behind a reliability chart."""
    return M.calibration_table(forest_predict_validation(spark, folder), bins)


def train_on_etl_output(spark: SparkSession, etl_output: str, output: str) -> TrainingReport:
    """Fit and evaluate on the ETL job's train split, leaving out rows with a
    non-finite feature; training_records counts the ETL's train rows."""
    train = spark.read.parquet(etl_output).where(F.col("split") == "train")
    missing = F.lit(False)
    for c in FEATURES:
        missing = missing | is_missing(F.col(c))
    return fit_and_evaluate(train.where(~missing), RECORD_KEYS, output, training_records=train.count())


def etl_training_report(spark: SparkSession, folder: str, output: str | None = None) -> TrainingReport:
    """Run the ETL job, then train and evaluate on its train-split output."""
    output = output or work_dir(spark, "etl-train")
    etl_job(raw_records(spark, folder), f"{output}/clean")
    return train_on_etl_output(spark, f"{output}/clean", f"{output}/fit")


def etl_train_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The metrics record of a training run on the ETL output."""
    return etl_training_report(spark, folder, output).metrics


def etl_train_predictions(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Scores of the held-out events of a training run on the ETL output, each
    with the shard and record it came from."""
    return etl_training_report(spark, folder, output).predictions


@dataclass
class ScoringReport:
    """Scored events, how many of them have no score, and the stored forest."""

    events: DataFrame
    unscored: int
    model_path: str


def score_shards(spark: SparkSession, folder: str, output: str) -> ScoringReport:
    """Score every clean event of the current shard files with a forest fitted on the archive.

    The forest is stored and loaded again before it scores.  Events are written
    with one directory per split, replacing earlier output; an event with a
    non-finite feature has a null score.
    """
    archive = M.complete_rows(clean_archive(spark, folder, "train"))
    model_path = M.save_model(M.fit_forest(archive), f"{output}/model")
    current = rec.latest_files(raw_records(spark, folder))
    clean = rec.tolerant_rows(rec.decode(rec.readable(current), RECORD_KEYS, intact=True), RECORD_KEYS)
    scored = M.score_events(M.load_model(model_path), clean, RECORD_KEYS).withColumn("split", rec.split_of(F.col("shard")))
    scored.write.mode("overwrite").partitionBy("split").parquet(f"{output}/events")
    events = spark.read.parquet(f"{output}/events").select("split", *scored.columns[:-1])
    return ScoringReport(events, events.where(F.col("probability").isNull()).count(), model_path)


def shard_scoring_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The scored events of :func:`score_shards`."""
    return score_shards(spark, folder, output or work_dir(spark, "scoring")).events


def model_selection_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Choose between forests and boosted trees by cross-validation, then test the winner.

    A fifth of the clean training events is held out of every fit and of the
    choice.  The winner, refitted on the rest, is stored under ``output`` and
    its ROC AUC on the held-out events is reported beside it.
    """
    output = output or work_dir(spark, "model-selection")
    parted = _stored(_parts(spark, folder), f"{output}/events")
    table, best = M.compare_classifiers(parted.where(F.col("part") == "train"), ARCHIVE_KEYS)
    best.write().overwrite().save(f"{output}/model")
    scored = best.transform(M.assemble_vector(parted.where(F.col("part") == "test")))
    held_out = scored.select(LABEL, vector_to_array("probability")[1].alias("value"))
    auc = [r["auc"] for r in exact_auc(held_out, []).collect()]
    return table.withColumn("test_auc", F.when(F.col("rank") == 1, F.lit(auc[0] if auc else None).cast("double")))


def learning_curve_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Whether more training events would still help: forests fitted on growing
    shares of the clean training events, all tested on the same validation events.
    Exact copies count once."""
    output = output or work_dir(spark, "learning-curve")
    clean = M.complete_rows(quality.validate_clean(archive_events(spark, folder).distinct()))
    events = _stored(clean, f"{output}/events")
    train, validation = (events.where(F.col("split") == split) for split in ("train", "validation"))
    return M.learning_curve(train, validation, ARCHIVE_KEYS, (1, 3, 10, 30, 100), _forests(spark))


def model_refresh_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Retrain on the current shard files and keep the better forest.

    A forest of the current training events and one of the archive score the same
    current validation events; the greater ROC AUC wins, the archive's on a tie.
    Forests whose input and settings did not change are not fitted again.  The
    comparison is stored under ``output`` with each forest's path and settings, and
    :func:`chosen_forest` loads the winner from there.
    """
    output = output or work_dir(spark, "model-refresh")
    state = markers.following(markers.newest(spark, f"{output}/published"))
    current = M.complete_rows(current_events(spark, folder)).withColumn("split", rec.split_of(F.col("shard")))
    current = _stored(current, f"{output}/events/{state}")
    validation = current.where(F.col("split") == "validation")
    inputs = {"archive": M.complete_rows(clean_archive(spark, folder, "train")), "current": current.where(F.col("split") == "train")}
    rows = []
    for name, train in inputs.items():
        n_train, path, metrics = train.count(), None, {"n": validation.count(), "auc_roc": None, "accuracy": None, "f1_score": None}
        if n_train:
            model, path = M.stored_forest(train, _forests(spark))
            metrics = M.forest_metrics(model, validation)
        rows.append((name, n_train, metrics["n"], metrics["auc_roc"], metrics["accuracy"], metrics["f1_score"], path, M.NUM_TREES, M.MAX_DEPTH, M.SEED))
    best = max(rows, key=lambda row: (row[6] is not None, row[3] or 0.0))[0]  # the first of equals
    schema = (
        "model string, n_train long, n_validation long, auc_roc double, accuracy double, f1_score double, "
        "path string, num_trees int, max_depth int, seed int"
    )
    table = spark.createDataFrame(rows, schema).withColumn("chosen", F.col("model") == best)
    stored = _stored(table, f"{output}/comparisons/{state}")
    markers.publish(spark, f"{output}/published", state)
    return stored.select("model", "n_train", "n_validation", "auc_roc", "accuracy", "f1_score", "chosen")


def chosen_forest(spark: SparkSession, output: str) -> RandomForestClassificationModel:
    """The forest that the last :func:`model_refresh_job` under ``output`` chose for scoring."""
    state = markers.newest(spark, f"{output}/published")
    return M.load_model(spark.read.parquet(f"{output}/comparisons/{state}").where("chosen").first()["path"])
