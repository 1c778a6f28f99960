"""Inputs with gaps: areas without a measure, empty files, clock-change days, corrected downloads."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import numpy as np
import pytest
from voltframe.plans.features import filled_system
from voltframe.sources import price_files
from voltframe.sources.system import SYSTEM_MEASURES
from voltframe.streaming import prices as price_stream
from voltframe.streaming.prices import read_prices, read_rejects, upsert_batch

LINES = "file_name string, line_no int, line string, fetched_at timestamp_ntz"


def test_fill_on_a_day_with_25_hours(spark):
    day, at = dt.date(2029, 10, 28), dt.datetime(2029, 10, 30)
    hours = [(day, 24, 1.0), (day, 25, 2.0), (day + dt.timedelta(days=1), 1, None), (day + dt.timedelta(days=1), 2, 5.0)]
    rows = [("A", d, h, *[v] * len(SYSTEM_MEASURES), at) for d, h, v in hours]
    schema = f"area string, delivery_date date, hour int, {', '.join(f'{m} double' for m in SYSTEM_MEASURES)}, published_at timestamp_ntz"
    got = filled_system(spark.createDataFrame(rows, schema)).orderBy("delivery_date", "hour").collect()
    assert [r.demand for r in got] == [1.0, 2.0, 2.0, 5.0]


def test_day_ahead_file_without_hours_is_listed(spark):
    lines = [("marginalpdbc_A_20290102.1", i, text, dt.datetime(2029, 1, 2)) for i, text in enumerate(["MARGINALPDBC;", "*"], 1)]
    got = price_files.day_ahead_hour_counts(price_files.keyed_lines(spark.createDataFrame(lines, LINES))).collect()
    assert [(r.area, r.n_hours) for r in got] == [("A", 0)]


def test_corrected_download_clears_rejects(spark, tmp_path):
    """Invented lines: the second download mends the damaged one."""
    name, root = "marginalpdbc_A_20290102.1", os.path.join(tmp_path, "tables")
    for hour, text in enumerate(["2029;01;xx;1;5.0;5.0;", "2029;01;02;1;5.0;5.0;"]):
        lines = ["MARGINALPDBC;", text, "*"]
        rows = [(name, i, line, dt.datetime(2029, 1, 2, hour)) for i, line in enumerate(lines, 1)]
        upsert_batch(spark.createDataFrame(rows, LINES), root, f"b{hour}")
        spark.catalog.clearCache()
        assert (read_rejects(spark, root).count(), read_prices(spark, root).count()) == ((1, 0), (0, 1))[hour]


def test_stop_while_a_day_is_rewritten_loses_nothing(spark, tmp_path, monkeypatch):
    """Invented lines: two areas share a day, and the second one's batch stops when the day's old rows are gone."""
    root = os.path.join(tmp_path, "tables")

    def batch(area):
        lines = ["MARGINALPDBC;", "2029;01;02;1;5.0;5.0;", "*"]
        rows = [(f"marginalpdbc_{area}_20290102.1", i, line, dt.datetime(2029, 1, 2)) for i, line in enumerate(lines, 1)]
        return spark.createDataFrame(rows, LINES)

    def stop(df, path, *_):
        shutil.rmtree(path)
        raise InterruptedError

    upsert_batch(batch("A"), root, "b0")
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(price_stream, "overwrite_partitions", stop)
        upsert_batch(batch("B"), root, "b1")
    upsert_batch(batch("B"), root, "b1")
    assert sorted(r.area for r in read_prices(spark, root).collect()) == ["A", "B"]
