"""Random-forest classification of clean events with MLlib.

Fitting stays in the JVM: tasks aggregate split statistics and the driver
grows the trees, so only the (small) model reaches the driver.  Metrics
and importances are DataFrames.
"""

from __future__ import annotations

import hashlib
import random
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from ..functions.columns import is_missing
from ..schema import FEATURES, LABEL
from ..session import ensure_checkpoint_dir
from .auc import exact_auc
from .quantiles import values_at_ranks

SEED = 42
NUM_TREES = 100
MAX_DEPTH = 10
# A fit keeps about 2 KB for each event (its bins, and its weight and node in every tree).
EVENTS_PER_TASK = 100_000


def complete_rows(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Rows with every feature present (null-free)."""
    cond = F.lit(True)
    for c in features:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def count_incomplete(df: DataFrame, features: Sequence[str] = FEATURES) -> int:
    """How many rows :func:`complete_rows` leaves out."""
    missing = F.lit(False)
    for c in features:
        missing = missing | F.col(c).isNull()
    return df.agg(F.count_if(missing).alias("n")).collect()[0]["n"]


def assemble_array(df: DataFrame, keys: Sequence[str], features: Sequence[str] = FEATURES) -> DataFrame:
    """The features of complete rows as one array<double> in the given order."""
    rows = complete_rows(df, features)
    return rows.select(*keys, LABEL, F.array(*[F.col(c).cast("double") for c in features]).alias("features"))


def assemble_vector(df: DataFrame, features: Sequence[str] = FEATURES, output: str = "features_vec") -> DataFrame:
    """MLlib feature vector of complete rows (the assembler runs in the JVM)."""
    return VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid="error").transform(
        complete_rows(df, features)
    )


def split_part(keys: Sequence[str], seed: int = SEED, train_fraction: float = 0.8) -> F.Column:
    """'train' or 'test' from a seeded hash of the row key.

    Unlike ``randomSplit``, membership depends only on the key and the
    seed, not on how the input happens to be partitioned, so reruns and
    rescaled clusters give the same parts.  Rows sharing a key (exact
    copies) fall into the same part.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return F.when(u < train_fraction, F.lit("train")).otherwise(F.lit("test"))


def split_sizes(parted: DataFrame) -> DataFrame:
    return parted.groupBy("part").agg(F.count(F.lit(1)).alias("n"))


def forest(features_col: str = "features_vec", label_col: str = LABEL, seed: int = SEED,
           num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH) -> RandomForestClassifier:
    """The classifier: Gini impurity, bootstrap samples, square-root feature
    subsets and 32 bins, as MLlib defaults them.  Node ids are cached
    between levels (with periodic checkpoints when a checkpoint folder is
    set), so deep trees are not shipped to the executors at every level."""
    return RandomForestClassifier(
        featuresCol=features_col, labelCol=label_col, numTrees=num_trees, maxDepth=max_depth,
        seed=seed, impurity="gini", featureSubsetStrategy="auto", maxBins=32, cacheNodeIds=True,
    )


def dealt_evenly(train: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """The complete rows, in equal partitions of at most ``EVENTS_PER_TASK``.

    Every pass of a fit reads a partition whole, so a task's share must not grow
    with the table.  There are as many partitions for each core.  Rows that fit in
    one partition stay where they are.
    """
    rows = complete_rows(train, features)
    n, cores = rows.count(), train.sparkSession.sparkContext.defaultParallelism
    return rows if n <= EVENTS_PER_TASK else rows.repartition(-(-n // (EVENTS_PER_TASK * cores)) * cores)


def fit_forest(train: DataFrame, features: Sequence[str] = FEATURES, **kw) -> RandomForestClassificationModel:
    """Fit the forest; each tree level is one pass over the data."""

    data = assemble_vector(dealt_evenly(train.select(LABEL, *features), features), features).select("features_vec", F.col(LABEL).cast("double").alias(LABEL))
    return forest(**kw).fit(data)


def tree_summary(spark: SparkSession, model: RandomForestClassificationModel) -> DataFrame:
    """One row per tree: index, depth and node count (read from the model)."""
    rows = [(i, int(t.depth), int(t.numNodes)) for i, t in enumerate(model.trees)]
    return spark.createDataFrame(rows, "tree int, depth int, n_nodes int")


def predict(model: RandomForestClassificationModel, df: DataFrame, keys: Sequence[str],
            features: Sequence[str] = FEATURES) -> DataFrame:
    """Signal probability and predicted class of every complete row."""
    scored = model.transform(assemble_vector(df, features))
    prob = vector_to_array(F.col("probability"))[1]
    return scored.select(*keys, F.col(LABEL).cast("int").alias(LABEL), prob.alias("probability"),
                         F.when(prob > 0.5, 1.0).otherwise(0.0).alias("prediction"))


def score_events(model: RandomForestClassificationModel, df: DataFrame, keys: Sequence[str],
                 features: Sequence[str] = FEATURES) -> DataFrame:
    """Signal probability and predicted class of every row; both are null
    where a feature is null, NaN or infinite."""
    missing = F.lit(False)
    for c in features:
        missing = missing | is_missing(F.col(c))
    vectors = VectorAssembler(inputCols=list(features), outputCol="features_vec", handleInvalid="keep").transform(df)
    prob = F.when(~missing, vector_to_array(F.col("probability"))[1])
    return model.transform(vectors).select(
        *keys, F.col(LABEL).cast("int").alias(LABEL), prob.alias("probability"),
        F.when(prob > 0.5, 1.0).when(prob.isNotNull(), 0.0).alias("prediction"),
    )


def working_points(scored: DataFrame, percents: Sequence[int], score: str = "score", label: str = LABEL) -> DataFrame:
    """The greatest score cut that keeps each percentage of the signal, and what passes it.

    Returns efficiency_pct, cut, signal and background (rows at or above the
    cut), background_pct and purity; no rows without signal.  Rows with a null
    score are left out.  Cuts are found by rank selection, so no task sorts
    all scores.
    """
    spark = scored.sparkSession
    s = F.col(score).cast("double")
    rows = scored.where(s.isNotNull()).select(F.col(label).alias("label"), s.alias("score"))
    totals = rows.agg(F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") == 0).alias("n")).first()
    schema = ("efficiency_pct int, cut double, signal bigint, background bigint, background_pct double, purity double")
    if not totals["p"]:
        return spark.createDataFrame([], schema)
    # As many signal rows as each percentage needs, rounded up, counted from the top.
    ranks = {e: totals["p"] - max(1, -(-e * totals["p"] // 100)) for e in percents}
    cuts = values_at_ranks(rows.where(F.col("label") == 1).select("score"), list(ranks.values()))
    cuts = {e: cuts[rank] for e, rank in ranks.items()}
    passed = rows.agg(*[
        F.count_if((F.col("label") == k) & (F.col("score") >= cut)).alias(f"{e}_{k}") for e, cut in cuts.items() for k in (0, 1)
    ]).first()
    table = []
    for e, cut in cuts.items():
        signal, background = passed[f"{e}_1"], passed[f"{e}_0"]
        let_through = 100.0 * background / totals["n"] if totals["n"] else None
        table.append((e, cut, signal, background, let_through, signal / (signal + background)))
    return spark.createDataFrame(table, schema)


def compare_classifiers(train: DataFrame, keys: Sequence[str], folds: int = 3) -> tuple[DataFrame, PipelineModel]:
    """Cross-validate forests of two depths and boosted trees on complete rows.

    Returns one row per candidate (model, num_trees, max_depth, mean_auc, rank)
    and the best one refitted on all rows.  Folds follow from the row keys, so
    exact copies of an event are never on both sides.
    """
    boosted = GBTClassifier(featuresCol="features_vec", labelCol=LABEL, maxIter=20, maxDepth=5, seed=SEED)
    candidates = [("forest", NUM_TREES, 5, forest(max_depth=5)), ("forest", NUM_TREES, 10, forest(max_depth=10)), ("boosted", 20, 5, boosted)]
    fold = F.pmod(F.xxhash64(F.lit("fold"), F.lit(SEED), *keys), F.lit(folds)).cast("int")
    data = assemble_vector(dealt_evenly(train)).select("features_vec", F.col(LABEL).cast("double").alias(LABEL), fold.alias("fold"))
    pipeline = Pipeline(stages=[])
    search = CrossValidator(
        estimator=pipeline, estimatorParamMaps=[{pipeline.stages: [c[3]]} for c in candidates],
        evaluator=BinaryClassificationEvaluator(labelCol=LABEL, numBins=0), numFolds=folds, foldCol="fold", seed=SEED,
    )
    found = search.fit(data)
    order = sorted(range(len(candidates)), key=lambda i: -found.avgMetrics[i])
    rows = [(*candidates[i][:3], float(found.avgMetrics[i]), rank) for rank, i in enumerate(order, 1)]
    table = train.sparkSession.createDataFrame(rows, "model string, num_trees int, max_depth int, mean_auc double, rank int")
    return table, found.bestModel


def calibration_table(pred: DataFrame, bins: int = 10, score: str = "probability", label: str = LABEL) -> DataFrame:
    """Reliability table of a score in [0, 1]: ``bins`` equal-width bins
    (closed on the left, the last on both sides); per bin the rows, the mean
    score and the observed share of signal.  Empty bins are listed with n = 0.

    One aggregation with map-side partial results; the output has ``bins`` rows.
    """
    s = F.col(score).cast("double")
    guess = F.least(F.greatest(F.floor(s * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    # Move a value by one bin where rounding in s * bins put it past an edge.
    b = (
        F.when((guess > 0) & (s < guess / F.lit(float(bins))), guess - 1)
        .when((guess < bins - 1) & (s >= (guess + 1) / F.lit(float(bins))), guess + 1)
        .otherwise(guess)
    )
    agg = pred.where(s.isNotNull()).groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(s).alias("mean_score"),
        F.avg(F.col(label).cast("double")).alias("signal_rate"),
    )
    grid = pred.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(F.broadcast(agg), "bin", "left").select(
        "bin",
        (F.col("bin") / F.lit(float(bins))).alias("lo"),
        ((F.col("bin") + 1) / F.lit(float(bins))).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "mean_score", "signal_rate",
    )


def classifier_metrics(pred: DataFrame, score: str = "probability", prediction: str = "prediction",
                       label: str = LABEL) -> DataFrame:
    """n, ROC AUC of the score (ties one half), accuracy and support-weighted F1.

    AUC is exact (see :func:`exact_auc`); the other two come from the
    confusion table, at most four rows.
    """
    spark = pred.sparkSession
    auc_row = exact_auc(pred.select(F.col(score).alias("value"), label), [], "value", label).collect()
    auc = auc_row[0]["auc"] if auc_row else None
    conf = {(r[0], r[1]): r[2] for r in pred.groupBy(label, prediction).count().collect()}
    n = sum(conf.values())
    correct = sum(v for (y, p), v in conf.items() if y is not None and p is not None and float(y) == float(p))
    accuracy = correct / n if n else None
    f1 = 0.0
    for cls in (0, 1):
        tp = sum(v for (y, p), v in conf.items() if y == cls and p == cls)
        fp = sum(v for (y, p), v in conf.items() if y != cls and p == cls)
        fn = sum(v for (y, p), v in conf.items() if y == cls and p != cls)
        support = tp + fn
        prec = tp / (tp + fp) if tp + fp else 0.0
        rec = tp / (tp + fn) if tp + fn else 0.0
        f1c = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        f1 += f1c * support
    f1_score = f1 / n if n else None
    schema = StructType([StructField("n", LongType()), StructField("auc_roc", DoubleType()),
                         StructField("accuracy", DoubleType()), StructField("f1_score", DoubleType())])
    return spark.createDataFrame([(n, auc, accuracy, f1_score)], schema)


def forest_metrics(model: RandomForestClassificationModel, events: DataFrame) -> dict:
    """:func:`classifier_metrics` of a forest on the complete rows, each scored once."""
    scored = predict(model, dealt_evenly(events.select(LABEL, *FEATURES)), []).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return classifier_metrics(scored).first().asDict()
    finally:
        scored.unpersist()


def metrics_record(metrics: DataFrame, mode: str, num_trees: int | None, max_depth: int | None,
                   training_records: int, places: int = 4) -> DataFrame:
    """The stored metrics record: scores rounded half-to-even."""
    return metrics.select(
        F.lit(mode).alias("mode"),
        *[F.bround(F.col(c), places).alias(c) for c in ("auc_roc", "accuracy", "f1_score")],
        F.lit(num_trees).cast("long").alias("num_trees"),
        F.lit(max_depth).cast("long").alias("max_depth"),
        F.lit(training_records).cast("long").alias("training_records"),
    )


def feature_importance(spark: SparkSession, model: RandomForestClassificationModel,
                       features: Sequence[str] = FEATURES) -> DataFrame:
    """Impurity importance per feature, rank 1 = smallest (ties by position),
    flagged at or above the median importance."""
    imp = model.featureImportances.toArray().tolist()
    rows = [(c, float(imp[i]) if i < len(imp) else 0.0, i) for i, c in enumerate(features)]
    df = spark.createDataFrame(rows, "feature string, importance double, position int")
    ordered = sorted(v for _, v, _ in rows)
    m = len(ordered)
    median = (ordered[(m - 1) // 2] + ordered[m // 2]) / 2.0
    w = Window.orderBy(F.col("importance").asc(), F.col("position").asc())
    return df.select(
        "feature", "importance", (F.col("importance") >= F.lit(median)).alias("is_above_median"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def importance_vs_separation(importance: DataFrame, auc: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Importance beside separation max(auc, 1 - auc) and its excess over 0.5,
    rank 1 = largest importance (ties by position).  Both inputs have one
    row per feature, so the join is between two tiny tables."""
    positions = F.create_map(*[x for i, c in enumerate(features) for x in (F.lit(c), F.lit(i))])
    sep = auc.select("feature", F.greatest(F.col("auc"), 1.0 - F.col("auc")).alias("separation"))
    joined = importance.select("feature", "importance").join(F.broadcast(sep), "feature", "left")
    w = Window.orderBy(F.col("importance").desc(), positions[F.col("feature")].asc())
    return joined.select(
        "feature", "importance", "separation", (F.col("separation") - 0.5).alias("excess"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def save_model(model: RandomForestClassificationModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> RandomForestClassificationModel:
    return RandomForestClassificationModel.load(path)


def rows_fingerprint(train: DataFrame, features: Sequence[str] = FEATURES) -> str:
    """A digest of the rows to fit on, whatever their order, and of the forest's settings."""
    row = F.xxhash64(LABEL, *features)
    found = train.agg(F.count(F.lit(1)), F.bit_xor(row), F.sum(row.cast("decimal(20,0)"))).first()
    settings = sorted((p.name, str(v)) for p, v in forest().extractParamMap().items())
    return hashlib.sha256(repr((list(found), list(features), settings)).encode()).hexdigest()[:32]


def stored_forest(train: DataFrame, store: str) -> tuple[RandomForestClassificationModel, str]:
    """The forest for these rows and where it is stored.

    It is fitted only if ``store`` does not hold it yet.  A new one is written
    beside its place and then renamed, so a fit that was stopped leaves no half model.
    """
    spark = train.sparkSession
    place = f"{store}/forest-{rows_fingerprint(train)}"
    final = spark._jvm.org.apache.hadoop.fs.Path(place)
    files = final.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(final):
        written = save_model(fit_forest(train), f"{store}/unfinished-{uuid.uuid4().hex}")
        if not files.exists(final):
            files.rename(spark._jvm.org.apache.hadoop.fs.Path(written), final)
    return load_model(place), place


def has_both_classes(events: DataFrame) -> bool:
    return events.select(LABEL).distinct().count() == 2


def learning_curve(train: DataFrame, validation: DataFrame, keys: Sequence[str], percents: Sequence[int], store: str) -> DataFrame:
    """How a forest's quality on validation events grows with its training events.

    For each percentage, that share of the training rows is drawn by a hash of the
    row key, so that each draw contains the smaller ones.  Forests are kept in
    ``store`` (see :func:`stored_forest`).  Returns share_pct, n_train, train_auc (on
    the drawn rows) and auc_roc, accuracy and f1_score on all validation rows; these
    are null where the draw or the validation rows lack a class.
    """
    spark = train.sparkSession
    drawn_at = F.pmod(F.xxhash64(F.lit("draw"), F.lit(SEED), *keys), F.lit(1 << 53)) / float(1 << 53)
    testable = has_both_classes(validation)
    rows = []
    for percent in percents:
        drawn = train.where(drawn_at < percent / 100)
        metrics = (None,) * 4
        if testable and has_both_classes(drawn):
            model, _ = stored_forest(drawn, store)
            own, new = forest_metrics(model, drawn), forest_metrics(model, validation)
            metrics = (own["auc_roc"], new["auc_roc"], new["accuracy"], new["f1_score"])
        rows.append((percent, drawn.count(), *metrics))
    return spark.createDataFrame(rows, "share_pct int, n_train long, train_auc double, auc_roc double, accuracy double, f1_score double")


_PERMUTED = "feature string, base_auc double, shuffled_auc double, auc_drop double, rank int"


def permutation_importance(model: RandomForestClassificationModel, events: DataFrame,
                           features: Sequence[str] = FEATURES, seed: int = SEED) -> DataFrame:
    """Loss of ROC AUC when one feature's values are dealt anew among the events.

    Complete rows are put in a random order and numbered.  For each feature every
    row takes the value of the row a random distance further on, so each value is
    used exactly once.  All features are scored in one pass.  Returns feature,
    base_auc, shuffled_auc, auc_drop and rank (largest drop first, ties by position).
    """
    spark = events.sparkSession
    ensure_checkpoint_dir(spark)
    rows = complete_rows(events, features).select(F.col(LABEL).alias("label"), F.array(*[F.col(c).cast("double") for c in features]).alias("x"))
    # The checkpoint fixes the random order; rows are then numbered across partitions.
    order = rows.withColumn("r", F.rand(seed)).repartitionByRange("r").sortWithinPartitions("r")
    order = order.select("label", "x", F.monotonically_increasing_id().alias("at")).checkpoint()
    part = F.shiftright("at", 33)
    sizes = {r["part"]: r["n"] for r in order.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).collect()}
    starts, n = {}, 0
    for k in sorted(sizes):
        starts[k], n = n, n + sizes[k]
    if not n:
        return spark.createDataFrame([(c, None, None, None, i) for i, c in enumerate(features, 1)], _PERMUTED)
    first = F.create_map(*[F.lit(v).cast("long") for item in starts.items() for v in item])
    numbered = order.select("label", "x", (first[part] + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))).alias("row"))
    draw = random.Random(seed)
    steps = F.array(*[F.lit(draw.randrange(1, n) if n > 1 else 0).cast("long") for _ in features])
    given = numbered.select(F.posexplode("x").alias("feature", "value"), "row").select(
        F.pmod(F.col("row") - steps[F.col("feature")], F.lit(n)).alias("row"), F.struct("feature", "value").alias("given")
    )
    dealt = numbered.join(given.groupBy("row").agg(F.collect_list("given").alias("given")), "row")
    # Rows are small but scored once per feature, so tasks are dealt by scores, not by bytes.
    share = EVENTS_PER_TASK // len(features) * spark.sparkContext.defaultParallelism
    dealt = dealt.repartition(-(-n // share) * spark.sparkContext.defaultParallelism)
    # Feature -1 stands for the events as they are.
    variants = dealt.select("label", "x", F.explode(F.concat("given", F.array(F.struct(F.lit(-1).alias("feature"), F.lit(0.0).alias("value"))))).alias("v"))
    changed = F.transform("x", lambda old, i: F.when(i == F.col("v.feature"), F.col("v.value")).otherwise(old))
    scored = model.transform(variants.select("label", F.col("v.feature").alias("feature"), array_to_vector(changed).alias("features_vec")))
    auc = exact_auc(scored.select("label", "feature", vector_to_array("probability")[1].alias("value")), ["feature"])
    found = {r["feature"]: r["auc"] for r in auc.collect()}
    base = found[-1]
    drops = [(c, base, found[i], base - found[i] if base is not None else None) for i, c in enumerate(features)]
    ranked = sorted(drops, key=lambda row: -(row[3] or 0.0))
    return spark.createDataFrame([(*row, rank) for rank, row in enumerate(ranked, 1)], _PERMUTED)
