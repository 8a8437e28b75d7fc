"""Spark session settings and the shared scratch folder.

Jobs that need to cut lineage or keep state between runs write under the folder the
cluster names in ``spark.checkpoint.dir``.  That folder must be shared storage on a
cluster; only when it is unset (a laptop, a test) do we pick a fresh local one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings the jobs are written for: UTC wall clock, AQE with skew-join splitting, and
# a broadcast threshold that Spark checks against plan statistics before broadcasting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A union of children that share a hash partitioning may otherwise report that partitioning
    # while adaptive execution coalesces the children differently, and a join planned on it then
    # fails; a state built by several unions and joined again (versioned tables) hits this.
    "spark.sql.unionOutputPartitioning": "false",
}


def build_session(master: str | None = None, app_name: str = "martforge",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    The master and the number of shuffle partitions stay as submitted unless they are given here.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing a fresh local one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0] if _is_generated(current) else current
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="martforge-ckpt-")
        spark.conf.set(CHECKPOINT_KEY, configured)
    sc.setCheckpointDir(configured)
    return configured


def _is_generated(path: str) -> bool:
    # SparkContext appends a random UUID folder to the configured checkpoint root.
    tail = path.rstrip("/").rsplit("/", 1)[-1]
    try:
        uuid.UUID(tail)
        return True
    except ValueError:
        return False


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, "martforge", f"{purpose}-{uuid.uuid4().hex[:12]}")


def stage_table(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and return it read back.

    This cuts the lineage like a checkpoint, in one pass and in a columnar format: later
    passes read the stored rows instead of recomputing the input, and a lost executor costs
    only a re-read.  The folder is new for every call.
    """
    return stage_counted(df, purpose)[0]


def stage_counted(df: DataFrame, purpose: str = "stage") -> tuple[DataFrame, int]:
    """stage_table that also returns the number of rows, counted while writing."""
    path = scratch_folder(df.sparkSession, purpose)
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path), int(obs.get["rows"])


def stage_split(df: DataFrame, column: str, purpose: str = "stage") -> DataFrame:
    """stage_table with a folder for each value of ``column``: who wants the rows of one value reads only those.

    Rows of a value are gathered in as few files as their size allows, and a value with many rows is split.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.hint("rebalance", F.col(column)).write.partitionBy(column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
