"""Spread forecasts with weather: planted effects, later readings and missing sites."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from voltframe.plans import weather_forecast
from voltframe.session import cut_lineage

N_HOURS, START = 2_400, 480_000


@pytest.fixture(scope="module")
def wind():
    """Made-up wind that changes every day at midnight."""
    return np.repeat(np.random.default_rng(6).normal(size=N_HOURS // 24), 24)


@pytest.fixture(scope="module")
def hours(spark, wind):
    noise = np.random.default_rng(7).normal(size=N_HOURS)
    table = pd.DataFrame({"area": "A", "t": np.arange(N_HOURS) + START, "spread": 10 * wind + noise})
    return cut_lineage(spark.createDataFrame(table.assign(da_es=1.0, id_avg_es=1.0, demand=1.0, demand_forecast=1.0, res_forecast=1.0)))


def forecasts(hours, site_table):
    return weather_forecast.forecasts_from(hours, site_table).toPandas().sort_values(["origin", "step"]).reset_index(drop=True)


def test_missing_readings_are_marked():
    table = np.full((60, 2), np.nan)
    table[:4, 0] = [1.0, np.nan, 3.0, 5.0]
    found = weather_forecast.weather_inputs(table, np.arange(60) < 3)
    assert found[:4, 0].tolist() == [1, 1, 3, 5]
    # A reading serves for a day; from then on the mean of the train hours stands in.
    assert found[27, 0] == 5 and np.isclose(found[28, 0], 5 / 3)
    assert (found[:, 1] == 0).all() and found.shape[1] == 4
