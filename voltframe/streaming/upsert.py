"""Tables that micro-batches extend, without a transactional table format.

Arriving rows go to a log: each micro-batch writes a folder of its own and leaves the
folders of all other batches alone. Result tables hold only what follows from the log,
and a batch rebuilds the partitions that it touches. A stop at any moment therefore
loses nothing: the stream runs the same batch again, which writes the same folder and
rebuilds the same partitions.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_name(checkpoint: str, epoch: int) -> str:
    """The name of a micro-batch in the log; a restarted stream gives a repeated batch the same one."""
    return f"b{zlib.crc32(checkpoint.encode()):08x}_{epoch}"


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def log_rows(rows: DataFrame, path: str, part_col: str, name: str) -> None:
    """Write the rows of the micro-batch ``name`` to the log at ``path``."""
    _write_partitions(rows.withColumn("batch", F.lit(name)), path, "batch", part_col)


def logged_rows(spark: SparkSession, path: str, schema: str, part_col: str, touched: DataFrame) -> DataFrame:
    """Rows of all batches in the touched partitions (none if nothing has been logged yet)."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    # A shuffle by the few partitions would leave the rows of each to one task.
    return spark.read.schema(schema).parquet(path).drop("batch").join(F.broadcast(touched), part_col, "left_semi")


def overwrite_partitions(df: DataFrame, path: str, part_col: str, touched: DataFrame) -> None:
    """Replace the partitions in ``touched`` by the rows of ``df`` and leave all others alone.

    Each touched partition also gets a row that is NULL in all other columns, which
    readers leave out, so that one without any row is replaced too.
    """
    _write_partitions(df.unionByName(touched.select(part_col).distinct(), allowMissingColumns=True), path, part_col)


def _write_partitions(df: DataFrame, path: str, *part_cols: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*part_cols).parquet(path)
