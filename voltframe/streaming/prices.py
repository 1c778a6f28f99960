"""Incremental ingest of price-file lines as downloads arrive.

State is kept in three tables under ``table_root``, all partitioned by the
file's delivery date:

* ``lines``: the log of all arrived lines;
* ``prices``: typed hourly prices per area, day and hour (``ingest_price_files``);
* ``rejects``: quarantined data lines of the valid downloads.

A later download of a file replaces every row that file gave before, even days
late, because the touched date partition is rebuilt from the latest lines of
all its files. Whatever order the downloads arrive in, the tables converge to
the batch ingest of all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltframe.session import cut_lineage
from voltframe.sources import price_files
from voltframe.streaming.upsert import batch_name, log_rows, logged_rows, overwrite_partitions

LINE_SCHEMA = "file_name STRING, line_no INT, line STRING, fetched_at TIMESTAMP_NTZ"
STORED_LINE_SCHEMA = LINE_SCHEMA + ", file_date DATE"
PRICE_COLUMNS = ["area", "delivery_date", "hour", *price_files.PRICE_COLUMNS]


def upsert_batch(batch: DataFrame, table_root: str, name: str) -> None:
    """Log one micro-batch of lines and rebuild the prices and rejects of the days it touches."""
    spark = batch.sparkSession
    routed = price_files.route_files(batch.select("file_name", "line_no", "line", "fetched_at"))
    # Small, and read for every table below.
    touched = cut_lineage(routed.select("file_date").distinct())
    log_rows(routed.select("file_name", "line_no", "line", "fetched_at", "file_date"), f"{table_root}/lines", "file_date", name)

    lines = logged_rows(spark, f"{table_root}/lines", STORED_LINE_SCHEMA, "file_date", touched)
    # Both tables follow from one pass over the lines.
    parsed = cut_lineage(price_files.without_texts(price_files.parse_lines(lines.drop("file_date"))))
    prices = price_files.hourly_prices(parsed).withColumn("file_date", F.col("delivery_date"))
    overwrite_partitions(prices, f"{table_root}/prices", "file_date", touched)
    rejects = price_files.route_files(price_files.rejected_lines(parsed)).select("file_name", "fetched_at", "line_no", "line", "file_date")
    overwrite_partitions(rejects, f"{table_root}/rejects", "file_date", touched)


def run_price_stream(spark: SparkSession, landing: str, table_root: str, checkpoint: str,
                     files_per_batch: int = 1) -> StreamingQuery:
    """Consume every file now in ``landing`` (resuming from ``checkpoint``) and stop."""
    source = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    # One task reads an arriving file. The end of a file's name is its day, so that all tasks share
    # the work on the lines and each day is still logged in few files.
    spread = source.repartition(F.substring_index("file_name", "_", -1))
    query = (
        spread.writeStream.foreachBatch(lambda df, epoch: upsert_batch(df, table_root, batch_name(checkpoint, epoch)))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def read_prices(spark: SparkSession, table_root: str) -> DataFrame:
    """The streamed prices table."""
    return spark.read.parquet(f"{table_root}/prices").where("area IS NOT NULL").select(*PRICE_COLUMNS)


def read_rejects(spark: SparkSession, table_root: str) -> DataFrame:
    return spark.read.parquet(f"{table_root}/rejects").where("file_name IS NOT NULL").select("file_name", "fetched_at", "line_no", "line")
