"""Revised prices, weather on market hours, driver correlations, constant fills and the comparison of strategies."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest

from voltframe.plans import features, prices, samples
from voltframe.plans.weather import ingest_weather_grid
from voltframe.sources import price_files

LINES = "file_name string, line_no int, line string, fetched_at timestamp_ntz"


def test_revisions_between_downloads(spark):
    """Invented lines: hour 1 is revised, hour 2 vanishes, and the last download is empty."""
    name = "marginalpdbc_A_20290102.1"
    downloads = [["2029;01;02;1;5.0;6.0;", "2029;01;02;2;7.0;7.0;"], ["2029;01;02;1;5.0;6.5;"], []]
    rows = [
        (name, i, line, dt.datetime(2029, 1, 3, hour))
        for hour, good in enumerate(downloads)
        for i, line in enumerate(["MARGINALPDBC;", *good, "*"], 1)
    ]
    got = price_files.revisions(spark.createDataFrame(rows + rows[:3], LINES)).collect()
    assert sorted((r.fetched_at.hour, r.hour, r.series, r.old_price, r.new_price, r.change) for r in got if r.change) == [
        (1, 1, "DA_ES", 6.0, 6.5, 0.5)
    ]
    assert sorted((r.fetched_at.hour, r.hour, r.series, r.old_price) for r in got if r.new_price is None) == [
        (1, 2, "DA_ES", 7.0), (1, 2, "DA_PT", 7.0), (2, 1, "DA_ES", 6.5), (2, 1, "DA_PT", 5.0),
    ]
    assert len(got) == 5


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_weather_on_market_hours(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = features.weather_feature_join(spark, root).toPandas()
    assert len(got) == prices.hourly_market_prices(spark, root).count()
    sites, names = features.site_columns(spark, root)
    readings = ingest_weather_grid(spark, root).toPandas()
    times = np.sort(readings["valid_time"].dropna().unique())
    measures = [n[len(sites[0]) + 1 :] for n in names if n.startswith(f"{sites[0]}_")][:6]
    known = {(r["location_name"], r["valid_time"]): [r[m] for m in measures] for r in readings.to_dict("records")}
    assert got["valid_time"].notna().any()
    for row in got.sample(min(len(got), 300), random_state=1).to_dict("records"):
        earlier = times[times <= np.datetime64(row["ts"])]
        want = pd.Timestamp(earlier[-1]) if len(earlier) else pd.NaT
        assert row["valid_time"] == want or (pd.isna(want) and pd.isna(row["valid_time"]))
        values = [v for s in sites for v in known.get((s, want), [None] * 6)]
        assert np.allclose(np.array(row["weather"], float), np.array(values, float), equal_nan=True)


def test_stored_weather_holds_each_value_once(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(features, "work_path", lambda spark, name: f"{tmp_path}/{name}")
    root = os.path.join(data_dir, "sf0.001")
    features.weather_feature_join(spark, root)
    names = features.site_columns(spark, root)[1]
    assert spark.read.parquet(f"{tmp_path}/weather_features").columns == ["area", "delivery_date", "hour", "ts", "valid_time", *names]


def test_correlations_by_hand(spark):
    draw = np.random.default_rng(3).normal(size=(50, 2))
    rows = [("A", float(a), float(a - b), None, [float(b), 0.1, None if i else 1.0]) for i, (a, b) in enumerate(draw)]
    df = spark.createDataFrame(rows, "area string, da_es double, id_avg_es double, spread double, values array<double>")
    got = {r.feature: r for r in features.correlations_from(df, ["wind", "flat", "once"]).collect()}
    assert math.isclose(got["wind"].corr_da, np.corrcoef(draw.T)[0, 1], rel_tol=1e-9)
    assert math.isclose(got["wind"].corr_id, np.corrcoef(draw[:, 1], draw[:, 0] - draw[:, 1])[0, 1], rel_tol=1e-9)
    assert [(got[n].n, got[n].corr_da) for n in ("flat", "once")] == [(50, None), (1, None)]
    assert got["wind"].corr_spread is None


def test_missing_prices_become_the_constant(spark):
    start = 24 * 20_000
    rows = [("A", start + i, None if i % 10 == 0 else float(i), float(-i)) for i in range(24 * 5) if i != 100]
    got = samples.constant_filled_from(spark.createDataFrame(rows, "area string, t long, da_es double, id_avg_es double"), 10.0).collect()
    # The third day is the first with two full days before its gate; the fourth lacks an hour ahead.
    assert [r.origin - start for r in got] == [60]
    at = lambda i: 10.0 if i % 10 == 0 else float(i)
    assert got[0].da_history == [at(i) for i in range(12, 60)] and got[0].target == [at(i) for i in range(60, 84)]
    assert got[0].id_history == [float(-i) for i in range(12, 60)]
    assert got[0].n_filled == sum(i % 10 == 0 for i in range(12, 84))
