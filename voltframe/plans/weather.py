"""Weather-grid jobs: site means, file checks, cell matching, pivots and JSON documents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltframe.session import read_table, work_path
from voltframe.sources import published, weather
from voltframe.sources.sinks import write_parquet

RECORD_FIELDS = ["valid_time", "latitude", "longitude", *weather.SITE_MEASURES]
RECORD_TYPE = T.StructType(
    [T.StructField("valid_time", T.TimestampNTZType())]
    + [T.StructField(c, T.DoubleType()) for c in RECORD_FIELDS[1:]]
)
DOCUMENT_TYPE = T.MapType(T.StringType(), T.ArrayType(RECORD_TYPE))


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_readings")


def _site_names(spark: SparkSession, root: str) -> list[str]:
    """Configured site names; the site table is a small fixed list."""
    return [r.name for r in read_table(spark, root, "weather_sites").select("name").orderBy("name").collect()]


def ingest_weather_grid(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each site's distinct readings per observation time, written partitioned by month.

    Also writes, per source file, how many repeated rows were removed.
    """
    readings = _readings(spark, root)
    out = work_path(spark, "site_weather")
    write_parquet(weather.repeated_rows(readings), f"{out}/repeats_removed")
    table = weather.site_means(readings).withColumn("month", F.date_format("valid_time", "yyyy-MM"))
    return write_parquet(table, f"{out}/site_weather", ["month"]).drop("month").select(
        "location_name", F.col("valid_time").cast("timestamp_ntz").alias("valid_time"), "n_rows", "latitude", "longitude",
        *weather.SITE_MEASURES,
    )


def first_valid_reading(spark: SparkSession, root: str) -> DataFrame:
    """Per site and time, each measure's first non-null value in file order."""
    return weather.first_valid(_readings(spark, root))


def duplicate_weather_rows(spark: SparkSession, root: str) -> DataFrame:
    """Weather source files with repeated rows."""
    return weather.repeated_rows(_readings(spark, root))


def cells_near_sites(spark: SparkSession, root: str) -> DataFrame:
    """Grid cells inside each configured site's box."""
    return weather.cells_near_sites(_readings(spark, root), read_table(spark, root, "weather_sites"))


def ingest_weather_folder(spark: SparkSession, folder: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Site weather from a folder of monthly files, of the months from ``first`` to ``last`` or of all.

    Also writes the months without any file, and the files that gave no row.
    """
    readings = published.weather_folder_readings(spark, folder, first, last)
    out = work_path(spark, "weather_folder")
    files = published.weather_files(spark, folder, first, last)
    months = files.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    bounds = [F.lit(day).cast("date") if day else F.col(c) for day, c in ((first, "lo"), (last, "hi"))]
    asked = months.select(F.explode(F.sequence(F.trunc(bounds[0], "month"), F.trunc(bounds[1], "month"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    write_parquet(asked.join(files, "month", "left_anti"), f"{out}/absent_months")
    write_parquet(files.join(readings.select("source_file").distinct(), "source_file", "left_anti"), f"{out}/unreadable_files")
    return weather.site_means(readings)


def missing_weather_months(spark: SparkSession, root: str) -> DataFrame:
    """Site and month slots with no readings."""
    return weather.missing_months(_readings(spark, root), read_table(spark, root, "weather_sites"))


def pivot_weather(spark: SparkSession, root: str) -> DataFrame:
    """One row per observation time with a ``{site}_{measure}`` column per configured site and measure."""
    site_tbl = weather.site_means(_readings(spark, root))
    return weather.wide_weather(site_tbl, _site_names(spark, root))


def nest_site_documents(site_tbl: DataFrame) -> DataFrame:
    """One JSON text per site: ``{site: [records in valid_time order]}``.

    A document holds one site's time series of cell means, so its size grows
    with the time span covered, not with the number of grid cells.
    """
    records = site_tbl.groupBy("location_name").agg(
        F.sort_array(F.collect_list(F.struct(*RECORD_FIELDS))).alias("records")
    )
    return records.select(F.to_json(F.create_map("location_name", "records")).alias("value"))


def flatten_site_documents(docs: DataFrame) -> DataFrame:
    """Parse site documents back into one row per site and record."""
    parsed = docs.select(F.explode(F.from_json("value", DOCUMENT_TYPE)).alias("location_name", "records"))
    return parsed.select("location_name", F.explode("records").alias("r")).select("location_name", "r.*")


def weather_json_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write one JSON document per site with time-ordered records, read them back and flatten."""
    site_tbl = weather.site_means(_readings(spark, root))
    out = work_path(spark, "site_weather_json")
    nest_site_documents(site_tbl).write.mode("overwrite").text(out)
    return flatten_site_documents(spark.read.text(out))
