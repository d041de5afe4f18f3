"""Session-level helpers: shared work folders and size-checked lookups.

Jobs that cut lineage or stage intermediate tables write under the shared
checkpoint folder the cluster names in ``spark.checkpoint.dir``.  Nothing
here falls back to a machine-local folder: on a cluster such a folder is
not visible to other executors and disappears with a lost executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest lookup table we broadcast.  Lookups here are keyed by shard,
# delivery or feature; a million rows of a few longs stays well under the
# broadcast limits of a typical executor.
DEFAULT_BROADCAST_ROWS = 1_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Taken from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
    folder).  Only a single-machine (local-mode) session without one gets
    a folder of its own; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by "
                "all executors (for example on HDFS or object storage)"
            )
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventlab-checkpoints-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the SparkContext checkpoints into the configured shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/eventlab-work/{name}-{uuid.uuid4().hex[:12]}"


def small_lookup(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Materialise a lookup table once and broadcast it only if it is proven small.

    The table is checkpointed into the shared folder (so a lost executor does
    not force recomputing the aggregate that produced it), counted, and
    marked for broadcast when it holds at most ``max_rows`` rows.  Larger
    tables are returned as they are, and the join falls back to a shuffle
    join where adaptive execution splits skewed partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    table = df.checkpoint(eager=True)
    n = table.count()
    return F.broadcast(table) if n <= max_rows else table


def ship_code() -> None:
    """Send this package's code to Python workers by value.

    Workers then need no installed copy of the package: functions passed to
    ``mapInArrow`` or a Python data source carry the package code with them.
    """
    import eventlab
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(eventlab)
