"""Spread forecasts with the weather that was measured up to their origin."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.operators import long_inputs
from voltframe.plans.features import features_from, with_site_weather
from voltframe.plans.forecasting import KNOWN_AHEAD
from voltframe.plans.samples import HORIZON, LOOKBACK, with_origin_split
from voltframe.session import cut_lineage, read_table
from voltframe.sources import weather

AHEAD, BACK = np.arange(HORIZON), np.arange(1, LOOKBACK + 1)
#: Columns of which the last day is an input.
LAST_DAY = ["da_es", "id_avg_es", "demand"]
#: Hours for which a site's last reading stands in for a missing one.
STALE_AFTER = 24


def weather_inputs(readings: np.ndarray, trained: np.ndarray) -> np.ndarray:
    """The last known value of each measure by hour, and a mark for each that is missing.

    A missing one takes the mean of the train hours, so that only its mark counts.
    """
    known = pd.DataFrame(readings).ffill(limit=STALE_AFTER).to_numpy()
    missing = np.isnan(known)
    seen = trained[:, None] & ~missing
    mean = np.where(seen, known, 0.0).sum(axis=0) / np.maximum(seen.sum(axis=0), 1)
    # Measures of a site mostly go missing together; equal marks share one weight.
    marks = np.unique(missing, axis=1) if missing.any() else missing[:, :0]
    return np.concatenate([np.where(missing, mean, known), marks], axis=1)


def area_forecasts(rows: pd.DataFrame) -> pd.DataFrame:
    """Forecasts for the test origins of one area by a model of its train origins."""
    first = int(rows["t"].min())
    table = rows.set_index(rows["t"] - first).reindex(range(int(rows["t"].max()) - first + 1))
    spread = table["spread"].to_numpy(float)
    values, ahead, last_day = np.nan_to_num(spread), *(np.nan_to_num(table[c].to_numpy(float)) for c in (KNOWN_AHEAD, LAST_DAY))
    readings = np.full((len(table), len(rows["weather"].iloc[0])), np.nan)
    readings[rows["t"] - first] = np.array(rows["weather"].tolist(), float)
    train, validation, test = (np.flatnonzero(table["split"] == part) for part in ("train", "validation", "test"))
    measured = weather_inputs(readings, (table["split"] == "train").to_numpy())

    def cut(origins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = origins[:, None]
        parts = [values[at - BACK], ahead[at + AHEAD], last_day[at - 1 - AHEAD], measured[origins]]
        return np.concatenate([p.reshape(len(origins), -1) for p in parts], axis=1), values[at + AHEAD]

    names = ["area", "origin", "step", "weather_time", "f", "y"]
    if not len(test):
        return pd.DataFrame(columns=names)
    f, _ = long_inputs.forecast_split(cut, train, validation, test)
    f = f if not np.isnan(spread).all() else np.full(f.shape, np.nan)
    out = pd.DataFrame({"origin": np.repeat(test + first, HORIZON), "step": np.tile(AHEAD, len(test))})
    observed = table["weather_time"].to_numpy()[np.repeat(test, HORIZON)]
    return out.assign(area=rows["area"].iloc[0], weather_time=observed, f=f.ravel(), y=spread[test[:, None] + AHEAD].ravel())[names]


def forecasts_from(features: DataFrame, site_table: DataFrame) -> DataFrame:
    """``area, origin, step, weather_time, f, y`` for the test origins of every area.

    Inputs are those of the covariate forecast with all hours of the lookback, and every site's
    weather at the origin. ``weather_time`` is the latest observation time not after the start
    of the origin's hour; later readings reach neither inputs nor model. The calendar bounds an
    area's hours, so one task fits an area.
    """
    # The sites are a small configured list.
    sites = sorted(r["location_name"] for r in site_table.select("location_name").distinct().collect())
    hours = with_origin_split(features.select("area", "t", "spread", *LAST_DAY, *KNOWN_AHEAD))
    if sites:
        hours = with_site_weather(hours.withColumn("ts", F.timestamp_seconds(F.col("t") * 3600)), site_table, sites,
                                  features.select(F.timestamp_seconds(F.col("t") * 3600).alias("ts")))
    else:
        hours = hours.withColumns({"valid_time": F.lit(None), "weather": F.array().cast("array<double>")})
    rows = hours.drop("ts").withColumn("weather_time", F.col("valid_time").cast("timestamp_ntz")).drop("valid_time")
    schema = "area string, origin long, step int, weather_time timestamp_ntz, f double, y double"
    return rows.groupBy("area").applyInPandas(area_forecasts, schema)


def weather_spread_forecast(spark: SparkSession, root: str) -> DataFrame:
    """24-step spread forecasts with every site's weather at the origin among the inputs."""
    features = cut_lineage(features_from(spark, root))
    return forecasts_from(features, cut_lineage(weather.site_means(read_table(spark, root, "weather_readings"))))
