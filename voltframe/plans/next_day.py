"""Forecasts of a coming delivery day for bidding, and of past days as they would have been made."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.operators.next_day import daily_table, forecast_days
from voltframe.plans.prices import parsed_prices
from voltframe.session import read_table, work_path
from voltframe.sources.sinks import write_parquet

#: The range of the spread forecast runs between these quantiles.
RANGE = (0.2, 0.8)
EPOCH = dt.date(1970, 1, 1)
COLUMNS = ["f_da", "f_id", "f_spread", "spread_low", "spread_high"]


def area_forecasts(rows: pd.DataFrame, wanted: np.ndarray) -> pd.DataFrame:
    """Forecasts of one area for the wanted days, or for the day after its last one if none is named."""
    days, prices, first = daily_table(rows, ["da_es", "id_avg_es"])
    wanted = wanted if len(wanted) else days[-1:] + 1
    both = np.append(first, first.max())
    out = []
    # A market whose first price comes later must not reach a forecast, not even through a filled gap.
    known = [tuple(k) for k in first[None, :] < wanted[:, None]]
    for case in sorted(set(known)):
        seen = np.where(case, prices, np.nan)
        values = np.concatenate([seen, seen[:, :, :1] - seen[:, :, 1:]], axis=2)
        out.append(forecast_days(days, values, both, wanted[[k == case for k in known]], RANGE))
    found = pd.concat(out)
    found.columns = [*COLUMNS, "day", "hour"]
    return found.assign(area=rows["area"].iloc[0])[["area", "day", "hour", *COLUMNS]]


def forecasts_from(prices: DataFrame, days: list[dt.date] | None = None) -> DataFrame:
    """Day-ahead price, intraday price and spread for hours 1 to 24 of each day and every area of ``prices``.

    Each forecast rests on prices of earlier days only. Without ``days``, every area gets the
    day after its last one. The calendar bounds an area's prices, so one task fits an area.
    """
    wanted = np.array([(day - EPOCH).days for day in sorted(set(days or []))], np.int64)
    rows = prices.select("area", F.unix_date("delivery_date").cast("long").alias("day"), F.col("hour").cast("int"), "da_es", "id_avg_es")
    schema = "area string, day long, hour int, " + ", ".join(f"{c} double" for c in COLUMNS)
    found = rows.groupBy("area").applyInPandas(lambda part: area_forecasts(part, wanted), schema)
    return found.select(
        "area", F.date_from_unix_date(F.col("day").cast("int")).alias("delivery_date"), "hour", *COLUMNS,
        F.signum("f_spread").cast("int").alias("side"),
    )


def next_day_forecast(spark: SparkSession, root: str, days: list[dt.date] | None = None) -> DataFrame:
    """Price and spread forecasts of the coming day per area, with range and trading side; also written by day."""
    found = forecasts_from(parsed_prices(read_table(spark, root, "price_file_lines")), days)
    path = work_path(spark, "next_day_forecasts")
    write_parquet(found, path, ["delivery_date"])
    return spark.read.schema(found.schema).parquet(path).select(*found.columns)
