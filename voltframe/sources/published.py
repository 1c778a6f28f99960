"""Readers of downloaded files as their publishers name and format them.

Each reader gives the rows in the form of the matching table, so every job on that table
works on a folder of downloads, too. Files with other names are ignored, and a file that
cannot be read costs only its own rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.functions.scalar import to_double
from voltframe.sources.weather import MEASURES

#: Published names: carbon futures, gas trading results by year, and gas storage with the region first.
CARBON_FILES = "*Yearly Futures Historical Data*.csv"
GAS_PRICE_FILES = "MIBGAS_Data_*.csv"
GAS_STORAGE_FILES = "*_StorageData_*.csv"
#: Country codes of regions that file names write out.
REGIONS = {"SPAIN": "ES"}


def price_folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all price files in a folder: ``file_name, line_no, line, fetched_at``.

    A price file holds one area's day, so each is read whole and cut into numbered lines.
    ``fetched_at`` is the time of the file's last change. Intraday files may end in ``.1`` too.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "{marginalpdbc_,precios_pibcic_}*")
        .option("ignoreCorruptFiles", True)
        .load(folder)
    )
    name = F.regexp_replace(F.regexp_extract("path", "[^/]+$", 0), r"^(precios_.*\.1)$", "$1.csv")
    text = F.decode("content", "ISO-8859-1")
    # What follows the last line feed is a line only if it holds anything.
    lines = F.split(F.regexp_replace(text, r"\n\z", ""), "\n")
    return files.select(name.alias("file_name"), F.posexplode(lines).alias("at", "line"), F.col("modificationTime").alias("fetched_at")).select(
        "file_name", (F.col("at") + 1).alias("line_no"), "line", "fetched_at"
    )


def _csv(spark: SparkSession, folder: str, files: str, columns: str, separator: str = ",") -> DataFrame:
    """Text columns of all matching files, by position; a header may hold line breaks."""
    schema = ", ".join(f"{c} string" for c in columns.split())
    options = {"header": True, "multiLine": True, "sep": separator, "pathGlobFilter": files, "ignoreCorruptFiles": True}
    return spark.read.schema(schema).options(**options).csv(folder)


def _numbers(names: str) -> list[Column]:
    return [to_double(F.col(c)).alias(c) for c in names.split()]


def carbon_files(spark: SparkSession, folder: str) -> DataFrame:
    """Carbon futures quotes, as in the table ``carbon_quotes``."""
    rows = _csv(spark, folder, CARBON_FILES, "quote_date price open high low vol change_pct")
    return rows.select("quote_date", *_numbers("price open high low"), "vol", "change_pct")


def gas_price_files(spark: SparkSession, folder: str) -> DataFrame:
    """Gas trading results, as in the table ``gas_prices``."""
    rows = _csv(spark, folder, GAS_PRICE_FILES, "trading_day product delivery_zone gas_type price volume")
    return rows.select(F.expr("try_cast(trading_day AS date)").alias("trading_day"), "product", "delivery_zone", "gas_type", *_numbers("price volume"))


def gas_storage_files(spark: SparkSession, folder: str) -> DataFrame:
    """Gas storage by country, as in the table ``gas_storage``; the country comes from the file name."""
    columns = ("status gas_day storage_twh full_pct trend_pct consumption_twh stock_share injection withdrawal capacity_twh"
               " injection_capacity withdrawal_capacity")
    rows = _csv(spark, folder, GAS_STORAGE_FILES, columns, ";").withColumn("region", F.regexp_extract("_metadata.file_name", "^([^_]+)_", 1))
    country = F.coalesce(F.create_map(*[F.lit(x) for pair in REGIONS.items() for x in pair])[F.col("region")], "region")
    day = F.expr("try_cast(gas_day AS date)").alias("gas_day")
    return rows.select("status", country.alias("country"), day, *_numbers("storage_twh full_pct trend_pct consumption_twh injection withdrawal capacity_twh"))


def file_month(path: str = "_metadata.file_path") -> Column:
    """First day of the month whose folder ``yyyy/MM`` holds the file."""
    return F.expr(f"try_cast(regexp_replace(regexp_extract({path}, '/([0-9]{{4}}/[0-9]{{2}})/[^/]*$', 1), '/', '-') || '-01' AS date)")


WEATHER_FILES = "*_????-??.csv*"


def _of_months(files: DataFrame, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """Rows of files in the folders of the months asked for; the path alone decides which files are opened."""
    if first:
        files = files.where(file_month() >= F.lit(first.replace(day=1)))
    return files.where(file_month() <= F.lit(last)) if last else files


def weather_files(spark: SparkSession, folder: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """``source_file, month`` of the monthly weather files, without reading them."""
    files = spark.read.format("binaryFile").options(recursiveFileLookup=True, pathGlobFilter=WEATHER_FILES).load(folder)
    return _of_months(files, first, last).select(F.col("_metadata.file_path").alias("source_file"), file_month().alias("month"))


def weather_folder_readings(spark: SparkSession, folder: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Readings of the monthly files ``yyyy/MM/{site}_yyyy-MM.csv``, as in the table ``weather_readings``.

    Only months from that of ``first`` to that of ``last`` are read. The site is the file's
    name, in which ``%`` and two digits stand for characters that file names cannot hold.
    """
    columns = ["valid_time", "latitude", "longitude", *MEASURES]
    rows = (
        spark.read.schema(", ".join(f"{c} string" for c in columns))
        .options(header=True, recursiveFileLookup=True, pathGlobFilter=WEATHER_FILES, ignoreCorruptFiles=True)
        .csv(folder)
    )
    rows = _of_months(rows, first, last)
    # Spark gives the name in the form of a URL.
    site = F.url_decode(F.regexp_extract(F.url_decode("_metadata.file_name"), "^(.*)_[0-9]{4}-[0-9]{2}[.]csv", 1))
    return rows.select(
        site.alias("location_name"), F.col("_metadata.file_path").alias("source_file"), F.monotonically_increasing_id().alias("seq"),
        F.expr("try_cast(valid_time AS timestamp_ntz)").alias("valid_time"), *_numbers(" ".join(columns[1:])),
    )
