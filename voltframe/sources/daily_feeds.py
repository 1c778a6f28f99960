"""Daily fuel and carbon feeds: carbon futures quotes, gas trading results, gas storage.

These tables have one row per calendar day (per product or country), so their
size is bounded by the number of days covered, not by the hourly data volume;
that bound is what makes broadcasting them onto hourly rows safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltframe.functions.scalar import to_double

# Product code prefix of the Spanish day-ahead gas product.
GAS_DAY_AHEAD_PREFIX = "GDAES"
CARBON_DATE_FORMAT = "MM/dd/yyyy"


def suffixed_number(c: Column) -> Column:
    """'12.34K' -> 12340, '1.02M' -> 1020000, '15' -> 15; empty -> NULL."""
    text = F.upper(F.trim(c))
    mult = F.when(text.endswith("K"), F.lit(1e3)).when(text.endswith("M"), F.lit(1e6)).otherwise(F.lit(1.0))
    digits = F.regexp_replace(text, "[KM]$", "")
    return to_double(digits) * mult


def percent_number(c: Column) -> Column:
    """'-1.25%' -> -1.25."""
    return to_double(F.regexp_replace(F.trim(c), "%$", ""))


def parse_carbon_quotes(quotes: DataFrame) -> DataFrame:
    """Typed carbon futures quotes: date, prices, volume and percent change."""
    return quotes.select(
        F.try_to_date(F.trim("quote_date"), CARBON_DATE_FORMAT).alias("date"),
        "price",
        "open",
        "high",
        "low",
        suffixed_number(F.col("vol")).alias("volume"),
        percent_number(F.col("change_pct")).alias("change_pct"),
    )


def gas_price_daily(gas: DataFrame) -> DataFrame:
    """Per trading day: mean day-ahead price, its volume, and the number of products traded."""
    is_da = F.col("product").startswith(GAS_DAY_AHEAD_PREFIX)
    return gas.groupBy("trading_day").agg(
        F.avg(F.when(is_da, F.col("price"))).alias("gas_price"),
        F.sum(F.when(is_da, F.col("volume"))).alias("gas_volume"),
        F.count("*").alias("n_products"),
    )


def gas_day_ahead_conflicts(gas: DataFrame) -> DataFrame:
    """Trading days with more than one day-ahead product."""
    is_da = F.col("product").startswith(GAS_DAY_AHEAD_PREFIX)
    return (
        gas.where(is_da)
        .groupBy("trading_day")
        .agg(F.count_distinct("product").alias("n_day_ahead_products"))
        .where(F.col("n_day_ahead_products") > 1)
    )


def gas_storage_daily(storage: DataFrame) -> DataFrame:
    """Spanish and EU storage side by side per gas day."""
    storage = storage.dropDuplicates(["country", "gas_day"])

    def pick(country: str, col: str) -> Column:
        return F.max(F.when(F.col("country") == country, F.col(col)))

    return storage.groupBy("gas_day").agg(
        pick("ES", "storage_twh").alias("storage_es"),
        pick("ES", "full_pct").alias("full_pct_es"),
        pick("ES", "withdrawal").alias("withdrawal_es"),
        pick("EU", "storage_twh").alias("storage_eu"),
        pick("EU", "full_pct").alias("full_pct_eu"),
        pick("EU", "withdrawal").alias("withdrawal_eu"),
        F.coalesce(F.bool_or(F.col("status") == "E"), F.lit(False)).alias("estimated"),
    )


def daily_drivers(quotes: DataFrame, gas: DataFrame, storage: DataFrame) -> DataFrame:
    """One row per quoted carbon day with gas price, gas volume and ES and EU storage."""
    carbon = parse_carbon_quotes(quotes).where(F.col("date").isNotNull()).groupBy("date").agg(
        F.max("price").alias("carbon_price")
    )
    gas_daily = gas_price_daily(gas).select(F.col("trading_day").alias("date"), "gas_price", "gas_volume")
    store = gas_storage_daily(storage).select(
        F.col("gas_day").alias("date"), F.col("storage_es").alias("gas_storage_es"), F.col("storage_eu").alias("gas_storage_eu")
    )
    return (
        carbon.join(gas_daily, "date", "left")
        .join(store, "date", "left")
        .select("date", "carbon_price", "gas_price", "gas_volume", "gas_storage_es", "gas_storage_eu")
    )


def asof_by_date(targets: DataFrame, target_date: str, daily: DataFrame, value_cols: list[str]) -> DataFrame:
    """For each target row, each daily value from the latest date on or before
    ``target_date`` where that value is non-null (NULL if there is none).

    The carry is computed on a calendar from the first to the last daily row, so the
    targets are read only once. Its size is the number of days covered: it is
    broadcast onto the targets, and its single ordered window sees one row per day.
    """
    first, last = daily.agg(F.min("date"), F.max("date")).first()
    if first is None:
        return targets.withColumns({c: F.lit(None).cast(daily.schema[c].dataType) for c in value_cols})
    calendar = daily.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date")).join(daily, "date", "left")
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = calendar.select(
        F.col("date").alias("_asof_date"), *[F.last(c, ignorenulls=True).over(w).alias(c) for c in value_cols]
    )
    # Later days keep the values of the last one.
    return targets.join(F.broadcast(carried), F.least(F.col(target_date), F.lit(last)) == F.col("_asof_date"), "left").drop("_asof_date")
