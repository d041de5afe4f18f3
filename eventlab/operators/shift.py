"""How far two samples of one quantity lie apart, for many groups at once.

The Kolmogorov-Smirnov distance is the greatest difference, over all x,
between the shares of the two samples at or below x.  Rows are first counted
per distinct value, then range partitioned, so that no task holds a whole
group: each partition sums up its own part of a group and starts from what
earlier partitions hold of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import FEATURES, LABEL
from ..session import ensure_checkpoint_dir, small_lookup


def sample_distance(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Exact distance between two samples per group.

    ``values`` has ``keys``, ``value`` and ``second`` (true for rows of the
    second sample).  Returns keys, n_first, n_second and distance, which is
    null where a sample is empty.  Null values are left out.
    """
    ensure_checkpoint_dir(values.sparkSession)
    counts = values.where(F.col("value").isNotNull()).groupBy(*keys, "value").agg(
        F.count_if(~F.col("second")).alias("a"), F.count_if("second").alias("b")
    )
    partitions = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The checkpoint fixes which partition holds which values.
    ranged = counts.repartitionByRange(partitions, *keys, "value").withColumn("part", F.spark_partition_id()).checkpoint()
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per group and partition.
    parts = ranged.groupBy(*keys, "part").agg(F.sum("a").alias("a_part"), F.sum("b").alias("b_part")).select(
        *keys, "part",
        *[F.coalesce(F.sum(f"{c}_part").over(earlier), F.lit(0)).alias(f"{c}_before") for c in "ab"],
        *[F.sum(f"{c}_part").over(group).alias(f"{c}_all") for c in "ab"],
    )
    so_far = Window.partitionBy(*keys, "part").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = [F.try_divide(F.col(f"{c}_before") + F.sum(c).over(so_far), F.col(f"{c}_all")) for c in "ab"]
    steps = ranged.join(small_lookup(parts), [*keys, "part"]).select(*keys, "a_all", "b_all", F.abs(shares[0] - shares[1]).alias("gap"))
    return steps.groupBy(*keys).agg(F.max("a_all").alias("n_first"), F.max("b_all").alias("n_second"), F.max("gap").alias("distance"))


def feature_shift(archive: DataFrame, current: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Distance between archived and current clean events per feature and class.

    One row per feature and label 0 or 1, also where there are no events:
    feature, label, n_archive, n_current (values present), distance.
    """
    spark = archive.sparkSession

    def long(df: DataFrame, second: bool) -> DataFrame:
        rows = df.select(F.col(LABEL).cast("int").alias("label"), *[F.col(c).cast("double").alias(c) for c in features])
        return rows.unpivot(["label"], list(features), "feature", "value").withColumn("second", F.lit(second))

    found = sample_distance(long(archive, False).unionByName(long(current, True)), ["feature", "label"])
    grid = spark.createDataFrame([(c, k) for c in features for k in (0, 1)], "feature string, label int")
    return grid.join(found, ["feature", "label"], "left").select(
        "feature", "label", F.coalesce("n_first", F.lit(0)).alias("n_archive"), F.coalesce("n_second", F.lit(0)).alias("n_current"), "distance"
    )
