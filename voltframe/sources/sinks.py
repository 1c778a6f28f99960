"""Writing tables and reading them back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


#: How many files of different partitions a task may write at once; without it rows are first sorted by partition.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite", open_files: int = 0) -> DataFrame:
    """Write ``df`` as Parquet (optionally partitioned) and return the table read back.

    For wide rows and few partitions, ``open_files`` may give the number of partitions,
    so that each task keeps a file of every one open and sorts nothing.
    """
    spark = df.sparkSession
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    before = spark.conf.get(OPEN_FILES)
    if open_files:
        # The limit itself counts as reached, from which on rows are sorted.
        spark.conf.set(OPEN_FILES, str(open_files + 1))
    try:
        writer.parquet(path)
    finally:
        spark.conf.set(OPEN_FILES, before)
    return spark.read.parquet(path)


def write_csv_by(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write headered CSV, one folder per value of ``partition_by``, without an index column."""
    df.write.mode("overwrite").partitionBy(*partition_by).option("header", True).csv(path)
