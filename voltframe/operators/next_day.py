"""Forecasts of a day's 24 hours from the days before it, for any day of a series.

Each target is forecast as its value a day earlier plus a linear correction. The sums that
a least-squares fit needs are added up day by day, so the model for a past day comes from the
running sums up to the day before: nothing later can reach it, and no day is fitted anew.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

HOURS = 24
#: Days back whose same hour is an input, and days of which an average is one.
LAGS, AVERAGED = (1, 2, 7), 7
#: Pull of the corrections towards 0: a share of the inputs' own variation, and as many days of it.
RIDGE, PRIOR_DAYS = 0.01, 10
#: Days whose errors give the range of a forecast.
RANGE_DAYS = 56


def daily_table(rows: pd.DataFrame, series: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Days with any row, values by day, hour and series, and the first day with a value of each series.

    Gaps take the last value before them; those at the start take the first value.
    """
    days, at = np.unique(rows["day"].to_numpy(), return_inverse=True)
    values = np.full((len(days) * HOURS, len(series)), np.nan)
    known = rows["hour"].between(1, HOURS).to_numpy()
    values[(at * HOURS + rows["hour"].to_numpy() - 1)[known]] = rows.loc[known, series].to_numpy(float)
    real = ~np.isnan(values)
    first = np.where(real.any(axis=0), days[real.argmax(axis=0) // HOURS], np.iinfo(np.int64).max)
    return days, pd.DataFrame(values).ffill().bfill().to_numpy().reshape(len(days), HOURS, -1), first


def day_inputs(values: np.ndarray, at: np.ndarray, weekday: np.ndarray) -> np.ndarray:
    """Inputs for each hour of the days that follow the first ``at`` days of the table.

    Earlier values count by their distance from those of the last day.
    """
    before = lambda k: values[np.maximum(at - k, 0)]
    last = before(1)
    average = np.mean([before(k) for k in range(1, AVERAGED + 1)], axis=0)
    hourly = [*(before(k) - last for k in LAGS[1:]), average - last, last.mean(axis=1, keepdims=True) - last]
    daily = [average.mean(axis=1, keepdims=True) - last.mean(axis=1, keepdims=True), last[:, -1:] - last.mean(axis=1, keepdims=True)]
    kinds = np.stack([weekday == 5, weekday == 6, weekday == 0, np.ones(len(at))], axis=1)[:, None]
    parts = [*hourly, *daily, kinds]
    return np.concatenate([np.broadcast_to(p, (len(at), HOURS, p.shape[2])) for p in parts], axis=2)


def forecast_days(days: np.ndarray, values: np.ndarray, first: np.ndarray, wanted: np.ndarray, quantiles: tuple[float, float]) -> pd.DataFrame:
    """Forecasts of every series for each wanted day, and the quantiles of the last one's range.

    ``days``, ``values`` and ``first`` are those of ``daily_table``; days are counted from
    1970-01-01. A series without a value before a day has no forecast for it.
    """
    values = np.nan_to_num(values)
    weekday = lambda d: (d + 3) % 7
    seen = np.arange(1, len(days))
    inputs = day_inputs(values, seen, weekday(days[1:]))
    change = values[1:] - values[:-1]
    moments = np.cumsum(np.einsum("dhi,dhj->dij", inputs, np.concatenate([inputs, change], axis=2)), axis=0)
    moments = np.concatenate([np.zeros((1, *moments.shape[1:])), moments]) if len(moments) else np.zeros((1, inputs.shape[2], inputs.shape[2] + change.shape[2]))
    out = []
    for day in wanted:
        past = int(np.searchsorted(days, day))
        if past == 0:
            out.append(np.full((HOURS, values.shape[2] + 2), np.nan))
            continue
        # Of the days so far, all but the first have one before them to learn from.
        sums, fitted = moments[past - 1], past - 1
        square, product = sums[:, : len(sums)], sums[:, len(sums) :]
        pull = np.diag(square) * (RIDGE + PRIOR_DAYS / max(fitted, 1)) + 1e-9
        weights = np.linalg.solve(square + np.diag(pull), product)
        at = np.array([past])
        f = values[past - 1] + (day_inputs(values, at, weekday(np.array([day]))) @ weights)[0]
        recent = slice(max(fitted - RANGE_DAYS, 0), fitted)
        errors = change[recent, :, -1] - inputs[recent] @ weights[:, -1]
        low, high = np.quantile(errors, quantiles) if fitted else (0.0, 0.0)
        f[:, first >= day] = np.nan
        out.append(np.column_stack([f, f[:, -1] + min(low, 0.0), f[:, -1] + max(high, 0.0)]))
    table = np.concatenate(out) if out else np.zeros((0, values.shape[2] + 2))
    return pd.DataFrame(table).assign(day=np.repeat(wanted, HOURS), hour=np.tile(np.arange(1, HOURS + 1), len(wanted)))
