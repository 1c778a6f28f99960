"""Normal forecasts of a day's hours: a mean, and a scale that follows the noise of the day.

Both come from the lagged daily profiles. The mean of an hour follows the same hour of the days
before, corrected by all their other hours. The errors that this leaves on days it has not seen
are then modelled in turn: a day's noise level from the same profiles and their ups and downs,
and each hour's share of it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.operators.long_inputs import cross_fit, with_constant
from voltframe.plans.features import features_from
from voltframe.plans.forecasting import TARGETS
from voltframe.plans.samples import DAILY_LAGS, daily_lag_matrix_from, random_day_split_from
from voltframe.session import cut_lineage

HOURS = 24
MIN_SCALE = 0.003
#: Parts of the train days that are left out in turn, and fewest days in each for a model.
FOLDS, FOLD_DAYS = 5, 4
#: Least noise of a day, as a share of the usual variance.
QUIET = 1e-3
#: Positions of yesterday's prices among the lagged profiles.
PROFILES = [(c, lag) for c, lags in DAILY_LAGS.items() for lag in lags]
DA_BEFORE, ID_BEFORE = PROFILES.index(("da_es", 1)), PROFILES.index(("id_avg_es", 1))


def noise_inputs(profiles: np.ndarray) -> np.ndarray:
    """The profiles of each day, the logarithm of how much each varies within the day, and of how much prices changed between days."""
    swings = profiles.std(axis=2)
    changes = np.abs(np.diff(profiles, axis=1)).mean(axis=2)
    return np.concatenate([profiles.reshape(len(profiles), -1), np.log1p(swings), np.log1p(changes)], axis=1)


def day_scales(profiles: np.ndarray, train: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """Scale of each target and hour for every day, from the errors on the train days; both by day, target and hour."""
    usual = np.maximum((errors**2).mean(axis=0), MIN_SCALE**2)
    level = np.log((errors**2 / usual).mean(axis=2) + QUIET)
    x = noise_inputs(profiles)
    weights, unseen = cross_fit(x[train], level, FOLDS)
    # Days unlike any before keep to the noise levels that were found.
    found = np.clip(with_constant(x) @ weights, unseen.min(axis=0), unseen.max(axis=0))
    share = (errors**2 / np.exp(unseen)[:, :, None]).mean(axis=0)
    return np.sqrt(share * np.exp(found)[:, :, None])


def day_means(profiles: np.ndarray, train: np.ndarray, actual: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean of each target and hour for every day, and the errors of unseen forecasts on the train days."""
    mean, errors = np.empty((len(profiles), *actual.shape[1:])), np.empty((len(train), *actual.shape[1:]))
    for hour in range(HOURS):
        own = profiles[:, :, hour]
        weights, unseen = cross_fit(own[train], actual[train, :, hour], FOLDS)
        mean[:, :, hour] = with_constant(own) @ weights
        errors[:, :, hour] = actual[train, :, hour] - unseen
    x = profiles.reshape(len(profiles), -1)
    weights, unseen = cross_fit(x[train], errors.reshape(len(train), -1), FOLDS)
    return mean + (with_constant(x) @ weights).reshape(mean.shape), errors - unseen.reshape(errors.shape)


def area_normals(rows: pd.DataFrame) -> pd.DataFrame:
    """Forecasts for the validation days of one area by a model of its train days."""
    rows = rows.sort_values("delivery_date")
    profiles = np.nan_to_num(np.array(rows["features"].tolist(), float)).reshape(len(rows), -1, HOURS)
    actual = np.stack([np.array(rows[name].tolist(), float) for name in TARGETS], axis=1)
    train = np.flatnonzero(rows["split"] == "train")
    test = np.flatnonzero(rows["split"] == "validation")
    if len(train) >= FOLDS * FOLD_DAYS:
        mean, errors = day_means(profiles, train, np.nan_to_num(actual))
        scale = day_scales(profiles, train, errors)
    else:
        # Too few days for a model: the day before, and the usual change from it.
        da, id_ = profiles[:, DA_BEFORE], profiles[:, ID_BEFORE]
        mean = np.stack([da, id_, da - id_], axis=1)
        usual = np.sqrt(((actual - mean)[train] ** 2).mean(axis=0)) if len(train) else np.full(mean.shape[1:], np.nan)
        scale = np.broadcast_to(usual, mean.shape)
    unknown = np.isnan(actual).all(axis=(0, 2))
    mean, scale = (np.where(unknown[None, :, None], np.nan, v)[test].ravel() for v in (mean, np.maximum(scale, MIN_SCALE)))
    index = pd.MultiIndex.from_product([rows["delivery_date"].to_numpy()[test], list(TARGETS), range(1, HOURS + 1)], names=["delivery_date", "target", "hour"])
    out = pd.DataFrame({"mean": mean, "scale": scale, "y": actual[test].ravel()}, index=index).reset_index()
    return out.assign(area=rows["area"].iloc[0])[["target", "area", "delivery_date", "hour", "mean", "scale", "y"]]


def normal_forecasts(features: DataFrame) -> DataFrame:
    """``target, area, delivery_date, hour, mean, scale, y`` for the validation days of every area, from the feature table.

    The calendar bounds an area's days, so one task fits an area.
    """
    matrix = cut_lineage(daily_lag_matrix_from(features))
    columns = list(TARGETS.values())
    days = features.groupBy("area", "delivery_date").agg(F.sort_array(F.collect_list(F.struct("hour", *columns))).alias("_rows"))
    profiles = days.select("area", "delivery_date", *[F.col("_rows")[c].alias(name) for name, c in TARGETS.items()])
    rows = matrix.drop("target").join(random_day_split_from(matrix), ["area", "delivery_date"]).join(profiles, ["area", "delivery_date"])
    schema = "target string, area string, delivery_date date, hour int, mean double, scale double, y double"
    return rows.groupBy("area").applyInPandas(area_normals, schema)


def gaussian_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Normal mean and scale for each hour of validation days, for both prices and the spread."""
    return normal_forecasts(cut_lineage(features_from(spark, root)))
