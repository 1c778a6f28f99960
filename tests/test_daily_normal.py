"""Normal forecasts of days: noise that changes with the day, and series too short for a model."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from voltframe.plans import daily_normal


def made_up_days(n: int, noise: np.ndarray) -> pd.DataFrame:
    """Days whose prices follow the day before, with noise that grows with the day's demand."""
    draw = np.random.default_rng(3)
    profiles = draw.normal(50, 5, (n, len(daily_normal.PROFILES), 24))
    profiles[:, daily_normal.PROFILES.index(("demand", 0))] += noise[:, None] * 10
    da, id_ = (profiles[:, at] + draw.normal(size=(n, 24)) * noise[:, None] for at in (daily_normal.DA_BEFORE, daily_normal.ID_BEFORE))
    return pd.DataFrame({
        "area": "A", "delivery_date": [dt.date(2029, 1, 1) + dt.timedelta(d) for d in range(n)],
        "split": np.where(np.arange(n) % 10, "train", "validation"), "features": list(profiles.reshape(n, -1)),
        "DA": list(da), "ID": list(id_), "Diff": list(da - id_),
    })


def loss(y: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> float:
    return float((np.log(scale) + ((y - mean) / scale) ** 2 / 2).mean())


def test_the_scale_follows_the_noise():
    noise = np.where(np.random.default_rng(4).random(600) < 0.5, 1.0, 6.0)
    found = daily_normal.area_normals(made_up_days(600, noise))
    day = (pd.to_datetime(found["delivery_date"]) - pd.Timestamp(2029, 1, 1)).dt.days
    loud = noise[day] > 1
    assert found["scale"][loud].mean() > 3 * found["scale"][~loud].mean()
    for _, part in found.groupby("target"):
        y, mean = part["y"].to_numpy(), part["mean"].to_numpy()
        assert loss(y, mean, part["scale"].to_numpy()) < loss(y, mean, np.sqrt(((y - mean) ** 2).mean()))


def test_few_days_give_the_day_before():
    days = made_up_days(11, np.ones(11))
    found = daily_normal.area_normals(days)
    assert found["scale"].min() >= daily_normal.MIN_SCALE and len(found) == 2 * 72
    before = np.array(days["features"][0]).reshape(-1, 24)[daily_normal.DA_BEFORE]
    assert np.allclose(found["mean"][:24], before)
    assert found["hour"][:24].tolist() == list(range(1, 25))


def test_missing_prices_have_no_forecast():
    days = made_up_days(60, np.ones(60))
    days["ID"] = days["Diff"] = [np.full(24, np.nan)] * 60
    found = daily_normal.area_normals(days)
    assert (found["mean"].isna() == (found["target"] != "DA")).all()
