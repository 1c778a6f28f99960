"""Refreshing the prepared tables, and audits of a stored one."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from voltframe.plans import prices

INPUTS = ["system_hourly", "carbon_quotes", "gas_prices", "gas_storage", "weather_sites", "weather_readings"]


def test_audits_of_a_stored_table(spark, tmp_path):
    day = dt.date(2029, 1, 1)
    # Hours 1 to 8 of one area: right, right, turned, wrong, missing price, absent, equal prices, right twice.
    values = [(1, 5.0, 3.0, 2.0), (2, 4.0, 5.0, -1.0), (3, 5.0, 3.0, -2.0), (4, 5.0, 3.0, 7.0), (5, None, 3.0, 2.0), (7, 3.0, 3.0, 0.0)]
    rows = [("A", day, h, h + 99, da, i, s) for h, da, i, s in [*values, (8, 2.0, 1.0, 1.0), (8, 2.0, 1.0, 1.0)]]
    path = f"{tmp_path}/prices"
    columns = "area string, delivery_date date, hour int, t long, da_es double, id_avg_es double, spread double"
    spark.createDataFrame(rows, columns).write.parquet(path)
    assert [tuple(r) for r in prices.audit_stored_table(spark, path).collect()] == [("A", 8, 5, 2, 2, 1, 1, 1)]
    assert sorted(r["hour"] for r in prices.audit_spread(spark, path).collect()) == [4, 5]
