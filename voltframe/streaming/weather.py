"""Incremental load of weather-grid rows by source file.

State under ``table_root``, partitioned by observation month:

* ``rows``: the log of all arrived readings;
* ``sites``: the site weather table (``ingest_weather_grid``).

Each micro-batch rebuilds the months it touches from their distinct readings,
so late rows merge into existing site-time means and a repeated row or a
replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltframe.sources import weather
from voltframe.streaming.upsert import batch_name, log_rows, logged_rows, overwrite_partitions

READING_SCHEMA = (
    "location_name STRING, source_file STRING, seq BIGINT, valid_time TIMESTAMP_NTZ, latitude DOUBLE, "
    "longitude DOUBLE, t2m DOUBLE, ssr DOUBLE, u10 DOUBLE, v10 DOUBLE, sp DOUBLE, tp DOUBLE"
)
SITE_COLUMNS = ["location_name", "valid_time", "n_rows", "latitude", "longitude", *weather.SITE_MEASURES]


def _month(c: str = "valid_time"):
    return F.date_format(c, "yyyy-MM")


def upsert_batch(batch: DataFrame, table_root: str, name: str) -> None:
    """Log one micro-batch of readings and rebuild the site weather of the months it touches."""
    spark = batch.sparkSession
    incoming = batch.withColumn("month", _month())
    touched = incoming.select("month").distinct()
    log_rows(incoming, f"{table_root}/rows", "month", name)
    readings = logged_rows(spark, f"{table_root}/rows", READING_SCHEMA + ", month STRING", "month", touched)
    readings = readings.dropDuplicates(["source_file", "seq"]).drop("month")
    sites = weather.site_means(readings).withColumn("month", _month())
    overwrite_partitions(sites, f"{table_root}/sites", "month", touched)


def run_weather_stream(spark: SparkSession, landing: str, table_root: str, checkpoint: str,
                       files_per_batch: int = 1) -> StreamingQuery:
    """Consume every file now in ``landing`` (resuming from ``checkpoint``) and stop."""
    source = spark.readStream.schema(READING_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    query = (
        source.writeStream.foreachBatch(lambda df, epoch: upsert_batch(df, table_root, batch_name(checkpoint, epoch)))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def read_sites(spark: SparkSession, table_root: str) -> DataFrame:
    return spark.read.parquet(f"{table_root}/sites").where("valid_time IS NOT NULL").select(*SITE_COLUMNS)
