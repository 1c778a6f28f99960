"""Forecasts of coming and past days: accuracy, and nothing later reaches them."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltframe.plans import next_day
from voltframe.plans.prices import market_grid, parsed_prices
from voltframe.session import cut_lineage, read_table


@pytest.fixture(scope="module")
def prices(spark, sf001):
    return cut_lineage(parsed_prices(read_table(spark, sf001, "price_file_lines")))


def test_coming_day_of_every_area(spark, sf001, prices):
    found = next_day.next_day_forecast(spark, sf001)
    last = {r["area"]: r["last"] for r in prices.groupBy("area").agg(F.max("delivery_date").alias("last")).collect()}
    rows = found.collect()
    assert {(r["area"], r["delivery_date"], r["hour"]) for r in rows} == {(a, d + dt.timedelta(1), h) for a, d in last.items() for h in range(1, 25)}
    assert all(r["spread_low"] <= r["f_spread"] <= r["spread_high"] and r["side"] == np.sign(r["f_spread"]) for r in rows)


def test_last_thirty_days_beat_the_day_before(spark, prices):
    last = prices.agg(F.max("delivery_date")).first()[0]
    days = [last - dt.timedelta(k) for k in range(30)]
    grid = market_grid(prices).select("area", "t", "delivery_date", "hour", "da_es", "id_avg_es", "spread")
    before = grid.select("area", (F.col("t") + 24).alias("t"), *[F.col(c).alias(f"naive_{c}") for c in ("da_es", "id_avg_es", "spread")])
    rows = next_day.forecasts_from(prices, days).join(grid, ["area", "delivery_date", "hour"]).join(before, ["area", "t"]).toPandas()
    for f, y in {"f_da": "da_es", "f_id": "id_avg_es", "f_spread": "spread"}.items():
        assert ((rows[f] - rows[y]) ** 2).mean() <= ((rows[f"naive_{y}"] - rows[y]) ** 2).mean()
    assert 0.45 <= rows["spread"].between(rows["spread_low"], rows["spread_high"]).mean() <= 0.75


def test_later_data_changes_nothing(spark, prices):
    first, last = prices.agg(F.min("delivery_date"), F.max("delivery_date")).first()
    days = [first, first + dt.timedelta(1), first + dt.timedelta(2), first + dt.timedelta(9), last - dt.timedelta(20)]
    # Intraday prices begin on the tenth day only.
    late = prices.withColumn("id_avg_es", F.when(F.col("delivery_date") >= days[3], F.col("id_avg_es")))
    for table in (prices, late):
        whole = next_day.forecasts_from(table, days).toPandas().sort_values(["area", "delivery_date", "hour"])
        for day in days[1:]:
            changed = table.withColumns({c: F.when(F.col("delivery_date") >= day, F.col(c) * 3 + 100).otherwise(F.col(c)) for c in ("da_es", "id_avg_es")})
            part = next_day.forecasts_from(changed, [day]).toPandas().sort_values(["area", "delivery_date", "hour"])
            want = whole[whole["delivery_date"] == day]
            assert np.allclose(part[next_day.COLUMNS].to_numpy(float), want[next_day.COLUMNS].to_numpy(float), equal_nan=True)


def test_missing_prices_give_missing_forecasts_only_without_any_before(spark):
    day = dt.date(2029, 5, 1)
    rows = [("A", day, 20, 50.0, None), ("A", day + dt.timedelta(2), 3, None, 40.0), ("B", day + dt.timedelta(5), 25, None, None)]
    prices = spark.createDataFrame(rows, "area string, delivery_date date, hour int, da_es double, id_avg_es double")
    days = [day, day + dt.timedelta(1), day + dt.timedelta(3)]
    found = next_day.forecasts_from(prices, days).groupBy("area", "delivery_date").agg(*[F.count(c).alias(c) for c in ("f_da", "f_id", "f_spread", "spread_low", "side")])
    counts = {(r["area"], r["delivery_date"]): tuple(r)[2:] for r in found.collect()}
    assert [counts["A", d] for d in days] == [(0,) * 5, (24, 0, 0, 0, 0), (24,) * 5]
    assert all(counts["B", d] == (0,) * 5 for d in days)
