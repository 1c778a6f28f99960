"""Session settings and shared storage locations.

Jobs that persist tables or cut lineage write under the checkpoint folder the
cluster names in ``spark.checkpoint.dir``. On a cluster that folder must be on
shared storage; only a local session without one gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: UTC session time (timestamps are naive market
# times), AQE for runtime coalescing and skew splits, dynamic partition
# overwrite for per-partition upserts.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "voltframe") -> SparkSession:
    """A local session for development and tests, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the session settings the jobs rely on."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    checkpoint_root(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, taken from the session.

    A local session without one gets a fresh folder; a cluster session
    without one is refused, since a machine-local folder would not be seen
    by the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        configured = tempfile.mkdtemp(prefix="voltframe-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one job's output."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/voltframe/{name}/{uuid.uuid4().hex}"


def table_path(root: str, name: str) -> str:
    """Path of a named input table under a data folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table (Parquet) from a data folder."""
    return spark.read.parquet(table_path(root, name))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the reliable checkpoint folder.

    Used where a plan is reused many times or read while its source is
    rewritten; survives executor loss because the data lives on shared storage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
