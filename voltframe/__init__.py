"""voltframe: hourly power-market analytics on Spark.

Reads raw day-ahead and intraday price files, system load and renewable data,
weather-grid readings and daily fuel and carbon feeds; cleans and aligns them
into an hourly feature table per market area; builds lookback and horizon
samples; fits point, quantile and Gaussian forecasters as distributed
aggregations; and scores forecasts by error, interval coverage and trading
profit. Every job is a DataFrame plan keyed by market area, so the work
spreads over many areas and, within one area, over blocks of time.
"""

__all__ = ["session"]
