"""Steps that have to stay cheap when tables grow: what they sort, shuffle and write."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from voltframe.plans.features import asof_by_time
from voltframe.sources import price_files
from voltframe.streaming import prices as price_stream
from voltframe.streaming.upsert import logged_rows
from tests.plans import operators


@pytest.fixture
def large(spark):
    """Every table counts as too large to be broadcast unasked."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield spark
    spark.conf.set(key, before)


def test_price_lines_are_sorted_once(spark):
    lines = spark.createDataFrame([], "file_name string, line_no int, line string, fetched_at timestamp_ntz")
    lines = lines.unionByName(spark.range(9).select(
        F.lit("marginalpdbc_A_20290102.1").alias("file_name"), F.col("id").cast("int").alias("line_no"), F.lit("*").alias("line"),
        F.lit(dt.datetime(2029, 1, 2)).cast("timestamp_ntz").alias("fetched_at")))
    assert operators(price_files.latest_download_lines(lines)).count("Sort") == 1


def test_price_lines_are_parsed_in_more_tasks_when_there_are_more(spark, monkeypatch):
    monkeypatch.setattr(price_files, "LINES_PER_TASK", 10)
    lines = spark.range(200).select(
        F.format_string("marginalpdbc_A%d_20290102.1", F.col("id") % 50).alias("file_name"), F.col("id").cast("int").alias("line_no"), F.lit("*").alias("line"),
        F.lit(dt.datetime(2029, 1, 2)).cast("timestamp_ntz").alias("fetched_at"))
    parsed = price_files.latest_download_lines(lines, price_files.parse_tasks(lines))
    assert parsed.rdd.getNumPartitions() == 21 and parsed.count() == 200
    assert price_files.parse_tasks(lines.limit(20)) is None


def price_lines(spark):
    """Day-ahead lines of 20 days, made up for the test."""
    return spark.range(20).select(
        F.format_string("marginalpdbc_A_202901%02d.1", F.col("id") + 1).alias("file_name"), F.lit(2).alias("line_no"),
        F.format_string("2029;01;%02d;1;10.0;20.0;", F.col("id") + 1).alias("line"), F.lit(dt.datetime(2029, 1, 2)).cast("timestamp_ntz").alias("fetched_at"))


def test_all_tasks_share_the_lines_of_an_arriving_file(spark, monkeypatch, tmp_path):
    tasks = []
    monkeypatch.setattr(price_stream, "upsert_batch", lambda batch, *_: tasks.append(batch.rdd.getNumPartitions()))
    price_lines(spark).coalesce(1).write.parquet(f"{tmp_path}/landing")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        price_stream.run_price_stream(spark, f"{tmp_path}/landing", f"{tmp_path}/tables", f"{tmp_path}/checkpoint")
    finally:
        spark.conf.set(key, before)
    assert tasks == [int(spark.conf.get("spark.sql.shuffle.partitions"))]


def test_a_batch_parses_its_lines_once_for_all_tables(spark, monkeypatch, tmp_path):
    written = {}
    monkeypatch.setattr(price_stream, "overwrite_partitions", lambda df, path, *_: written.update({path.rsplit("/")[-1]: df}))
    price_stream.upsert_batch(price_lines(spark), str(tmp_path), "b0")
    assert written.keys() == {"prices", "rejects"} and written["prices"].count() == 20
    assert not any("Window" in operators(df) for df in written.values())


def test_weather_is_brought_to_the_hours(large):
    times = large.range(9).select(F.timestamp_seconds(F.col("id") * 3600).alias("ts"), F.col("id").alias("v"))
    assert operators(asof_by_time(times.select("ts"), "ts", times.toDF("at", "v"), "at"))[1:3] == ["Project", "BroadcastHashJoin"]


def test_a_batch_reads_its_partitions_without_a_shuffle(large, tmp_path):
    rows = large.range(1000).withColumn("part", F.col("id") % 2)
    touched = rows.where("part = 1").select("part").distinct()
    rows.write.partitionBy("part").parquet(f"{tmp_path}/t")
    found = logged_rows(large, f"{tmp_path}/t", "id long, part long", "part", touched)
    assert "BroadcastHashJoin" in operators(found) and found.count() == 500
