"""Market price jobs: ingest, the 24-hour grid, data checks and spread analytics.

Builders take DataFrames and return DataFrames; the jobs at the bottom take
``(spark, data_root)``, read the raw tables there and run one plan each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltframe.functions.scalar import (
    hour_index,
    market_timestamp,
    max_abs_spread,
    payoff,
    shifted_log,
    signed_log,
)
from voltframe.operators.series import fill_gaps, halo_blocks, running_sums, BLOCK
from voltframe.session import cut_lineage, read_table, work_path
from voltframe.sources import price_files, published
from voltframe.sources.sinks import write_csv_by, write_parquet

# Block length, in hours, for windows over one area's hourly series.
BLOCK_HOURS = 24 * 32
FILLED_PRICES = ["da_es", "id_max_es", "id_min_es", "id_avg_es"]
TOP_K = 12


# ---------------------------------------------------------------- builders


def parsed_prices(lines: DataFrame) -> DataFrame:
    """Typed hourly prices per area from raw lines (see ``price_files``)."""
    return price_files.hourly_prices(price_files.parse_lines(lines, price_files.parse_tasks(lines)))


def market_grid(prices: DataFrame) -> DataFrame:
    """Prices on a 24-hour grid per area and day with gaps filled and the spread derived.

    Each day an area has any row gets hours 1-24 (hour 25 is dropped; absent
    hours are added with ``is_padded``). The day's at most 25 rows are gathered
    into a map, so the grid needs no join. Prices are then filled forward and
    backward in time per area.
    """
    entry = F.struct(*[F.col(c) for c in FILLED_PRICES])
    # Every day with any row, hour 25 included, gets a map of its hours 1-24;
    # a day with only an hour-25 row gets an empty map, so all 24 hours are padded.
    per_day = prices.groupBy("area", "delivery_date").agg(
        F.map_from_entries(
            F.filter(F.collect_list(F.struct("hour", entry)), lambda x: x["hour"].between(1, 24))
        ).alias("_hours")
    )
    grid = per_day.select(
        "area", "delivery_date", F.explode(F.sequence(F.lit(1), F.lit(24))).alias("hour"), "_hours"
    ).select(
        "area",
        "delivery_date",
        "hour",
        F.element_at("_hours", F.col("hour")).alias("_row"),
    )
    grid = grid.select(
        "area",
        "delivery_date",
        "hour",
        *[F.col("_row")[c].alias(c) for c in FILLED_PRICES],
        F.col("_row").isNull().alias("is_padded"),
        hour_index(F.col("delivery_date"), F.col("hour")).alias("t"),
    )
    filled = fill_gaps(grid, ["area"], "t", FILLED_PRICES)
    return filled.select(
        "area",
        "delivery_date",
        F.col("hour").cast("int").alias("hour"),
        market_timestamp(F.col("delivery_date"), F.col("hour")).alias("ts"),
        "t",
        *FILLED_PRICES,
        (F.col("da_es") - F.col("id_avg_es")).alias("spread"),
        "is_padded",
    )


def market_prices(lines: DataFrame) -> DataFrame:
    """Hourly market prices (grid, fills, spread) from raw lines."""
    return market_grid(parsed_prices(lines))


def value_at_offset(df: DataFrame, keys: list[str], order_col: str, col: str, offset: int, out: str,
                    block_size: int = BLOCK_HOURS) -> DataFrame:
    """Add ``out`` = value of ``col`` in the row whose order is exactly ``order - offset``.

    NULL when no such row exists. Uses a one-value range frame inside halo blocks,
    so one long series is spread over many tasks.
    """
    blocked = halo_blocks(df, order_col, block_size, reach_back=offset, reach_ahead=0)
    w = Window.partitionBy(*keys, BLOCK).orderBy(order_col).rangeBetween(-offset, -offset)
    return blocked.withColumn(out, F.first(col).over(w)).where("_home").drop(BLOCK, "_home")


def spread_sign_backtest_from(grid: DataFrame) -> DataFrame:
    """Trade each hour on the sign of the spread 24 hours earlier; daily payoff and running totals."""
    scored = value_at_offset(grid.select("area", "delivery_date", "t", "spread"), ["area"], "t", "spread", 24, "f")
    scored = scored.where(F.col("f").isNotNull() & F.col("spread").isNotNull())
    daily = scored.groupBy("area", "delivery_date").agg(
        F.count("*").alias("n_hours"),
        F.sum(payoff(F.col("f"), F.col("spread"))).alias("pnl"),
        F.avg(F.when(F.col("f") * F.col("spread") > 0, 1.0).otherwise(0.0)).alias("accuracy"),
        F.sum(F.abs("spread")).alias("_perfect"),
    )
    out = running_sums(
        daily,
        ["area"],
        ["delivery_date"],
        {"cum_pnl": F.col("pnl"), "cum_perfect": F.col("_perfect")},
    )
    return out.select("area", "delivery_date", "n_hours", "pnl", "accuracy", "cum_pnl", "cum_perfect")


def band_violations_from(prices: DataFrame) -> DataFrame:
    """Intraday hours whose mean lies outside the max-min band, or whose max is below its min."""
    mx, mn, avg = F.col("id_max_es"), F.col("id_min_es"), F.col("id_avg_es")
    bad = F.coalesce(avg > mx, F.lit(False)) | F.coalesce(avg < mn, F.lit(False)) | F.coalesce(mx < mn, F.lit(False))
    return prices.where(bad).select("area", "delivery_date", "hour", "id_max_es", "id_min_es", "id_avg_es")


def spread_summary_from(prices: DataFrame) -> DataFrame:
    """Per area, mean |DA - ID mean| and mean largest one-sided intraday deviation from DA."""
    da, avg = F.col("da_es"), F.col("id_avg_es")
    both = da.isNotNull() & avg.isNotNull()
    mx = max_abs_spread(da, F.col("id_min_es"), F.col("id_max_es"))
    return prices.groupBy("area").agg(
        F.avg(F.when(both, F.abs(da - avg))).alias("mean_abs_spread"),
        F.avg(mx).alias("mean_max_abs_spread"),
        F.count_if(both).alias("n_spread"),
        F.count(mx).alias("n_max"),
    )


def positive_spread_share_from(prices: DataFrame) -> DataFrame:
    """Percent of hours in which the unfilled DA price exceeded the unfilled ID mean; every day counts 24 hours."""
    n_hours = 24 * F.count_distinct("delivery_date")
    positive = F.count_if(F.col("hour").between(1, 24) & (F.col("da_es") > F.col("id_avg_es")))
    return prices.groupBy("area").agg(n_hours.alias("n_hours"), (F.lit(100.0) * positive / n_hours).alias("pct_positive"))


def _price_values(prices: DataFrame) -> DataFrame:
    """Non-null DA and ID-mean prices as long rows keyed by area, market and month."""
    return (
        prices.select(
            "area",
            F.month("delivery_date").alias("month"),
            F.inline(
                F.array(
                    F.struct(F.lit("DA").alias("market"), F.col("da_es").alias("value")),
                    F.struct(F.lit("ID").alias("market"), F.col("id_avg_es").alias("value")),
                )
            ),
        )
        .where(F.col("value").isNotNull())
    )


def monthly_box_stats_from(prices: DataFrame) -> DataFrame:
    """Quartiles (linear interpolation), 1.5 IQR whiskers and outlier counts per area, market and month.

    ``percentile`` aggregates value counts partially on each partition, so a
    large group costs memory in distinct values, not rows.
    """
    values = _price_values(prices)
    keys = ["area", "market", "month"]
    q = values.groupBy(*keys).agg(
        F.count("*").alias("n"), F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q")
    )
    stats = q.select(
        *keys,
        "n",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    stats = stats.withColumn("_lo", F.col("q1") - 1.5 * F.col("iqr")).withColumn("_hi", F.col("q3") + 1.5 * F.col("iqr"))
    v = F.col("value")
    fences = values.join(stats.select(*keys, "_lo", "_hi"), keys).groupBy(*keys).agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("whisker_high"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("n_outliers"),
    )
    return stats.join(fences, keys).select(
        "area", "market", F.col("month").cast("int").alias("month"), "n", "q1", "median", "q3",
        "whisker_low", "whisker_high", "n_outliers",
    )


def approx_monthly_quantiles_from(prices: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles per area, market and month (one-pass sketch)."""
    values = _price_values(prices)
    q = values.groupBy("area", "market", "month").agg(
        F.count("*").alias("n"),
        F.percentile_approx("value", [0.05, 0.5, 0.95], accuracy).alias("_q"),
    )
    return q.select(
        "area", "market", F.col("month").cast("int").alias("month"), "n",
        F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"),
    )


def negative_price_counts_from(prices: DataFrame) -> DataFrame:
    """Negative and zero prices per area and series (DA_ES, DA_PT, ID_ES)."""
    long = prices.select(
        "area",
        F.inline(
            F.array(
                F.struct(F.lit("DA_ES").alias("series"), F.col("da_es").alias("v")),
                F.struct(F.lit("DA_PT").alias("series"), F.col("da_pt").alias("v")),
                F.struct(F.lit("ID_ES").alias("series"), F.col("id_avg_es").alias("v")),
            )
        ),
    )
    return long.groupBy("area", "series").agg(
        F.count("v").alias("n"), F.count_if(F.col("v") < 0).alias("n_negative"), F.count_if(F.col("v") == 0).alias("n_zero")
    )


def top_spreads_from(prices: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k largest and k smallest spreads per area; earlier hours win ties.

    ``row_number() <= k`` lets Spark cut each partition to k rows per area
    before the exchange (window group limit), so a large area ships only k rows.
    """
    s = prices.where(F.col("da_es").isNotNull() & F.col("id_avg_es").isNotNull()).select(
        "area", "delivery_date", "hour", (F.col("da_es") - F.col("id_avg_es")).alias("spread")
    )
    largest = s.withColumn(
        "rank", F.row_number().over(Window.partitionBy("area").orderBy(F.desc("spread"), "delivery_date", "hour"))
    ).where(F.col("rank") <= k).withColumn("kind", F.lit("largest"))
    smallest = s.withColumn(
        "rank", F.row_number().over(Window.partitionBy("area").orderBy(F.asc("spread"), "delivery_date", "hour"))
    ).where(F.col("rank") <= k).withColumn("kind", F.lit("smallest"))
    return largest.unionByName(smallest).select(
        "area", "kind", F.col("rank").cast("int").alias("rank"), "delivery_date", "hour", "spread"
    )


def extreme_spread_days_from(prices: DataFrame, grid: DataFrame) -> DataFrame:
    """All grid hours of the days holding one of an area's top-k spreads."""
    days = top_spreads_from(prices).select("area", "delivery_date").distinct()
    return grid.join(days, ["area", "delivery_date"], "left_semi").select(
        "area", "delivery_date", "hour", "da_es", "id_avg_es", "spread", "is_padded"
    )


def price_grid_onehot_from(grid: DataFrame, delta: float = 1.0) -> DataFrame:
    """Nearest point of a price grid per area (lower point on ties), as an index into the grid."""
    vals = grid.where(F.col("da_es").isNotNull())

    def toward_zero(c):
        return F.when(c < 0, F.ceil(c)).otherwise(F.floor(c)).cast("double")

    bounds = vals.groupBy("area").agg(
        toward_zero(F.min("da_es")).alias("grid_lo"), toward_zero(F.max("da_es")).alias("_hi")
    ).withColumn("grid_size", (F.floor((F.col("_hi") - F.col("grid_lo")) / F.lit(delta)) + 1).cast("int"))
    raw_idx = F.ceil((F.col("da_es") - F.col("grid_lo")) / F.lit(delta) - F.lit(0.5))
    idx = F.least(F.greatest(raw_idx, F.lit(0)), F.col("grid_size") - 1).cast("int")
    return vals.join(bounds, "area").select(
        "area", "delivery_date", "hour", "da_es", "grid_lo", "grid_size", idx.alias("grid_index")
    )


def log_price_transforms_from(grid: DataFrame) -> DataFrame:
    """Shifted and signed logarithms of day-ahead prices, zero kept at zero."""
    da = F.col("da_es")
    return grid.where(da.isNotNull()).select(
        "area", "delivery_date", "hour", "da_es", shifted_log(da).alias("shifted_log"), signed_log(da).alias("signed_log")
    )


def sign_rules() -> dict[str, Column]:
    """Whether a stored spread is the day-ahead minus the intraday price, or the other way round."""
    spread, da, intraday = (F.col(c) for c in ("spread", "da_es", "id_avg_es"))
    return {"n_da_id": F.coalesce(spread == da - intraday, F.lit(False)), "n_id_da": F.coalesce(spread == intraday - da, F.lit(False))}


def audit_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Per area of a stored hourly price table: spreads by sign rule, and wrong, missing and repeated rows.

    Also writes the rows whose spread matches neither rule, missing values included.
    """
    table = spark.read.parquet(path)
    rules = sign_rules()
    neither = ~(rules["n_da_id"] | rules["n_id_da"])
    write_parquet(table.where(neither), work_path(spark, "wrong_spreads"))
    null = F.col("spread").isNull() | F.col("da_es").isNull() | F.col("id_avg_es").isNull()
    # An area has at most 25 hours a day, so its distinct hours are few.
    hours = F.count_distinct("t")
    return table.groupBy("area").agg(
        F.count("*").alias("n_rows"),
        *[F.count_if(rule).alias(name) for name, rule in rules.items()],
        F.count_if(neither).alias("n_neither"),
        F.count_if(null).alias("n_null"),
        (F.max("t") - F.min("t") + 1 - hours).alias("n_missing"),
        (F.count("*") - hours).alias("n_repeated"),
    )


def audit_spread(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a stored hourly price table whose spread follows neither sign rule, missing values included."""
    rules = sign_rules()
    table = spark.read.parquet(path).where(~(rules["n_da_id"] | rules["n_id_da"]))
    return table.select("area", "delivery_date", "hour", "da_es", "id_avg_es", "spread")


def missing_price_files_from(lines: DataFrame) -> DataFrame:
    """Expected (area, feed, day) files with no download, over the whole date range of all names."""
    routed = price_files.route_files(lines).select("area", "feed", "file_date").distinct()
    # The date range is one aggregate row: two scalars, whatever the data size.
    bounds = routed.agg(F.min("file_date").alias("lo"), F.max("file_date").alias("hi")).first()
    if bounds.lo is None:
        return routed.select("area", "feed", F.col("file_date").alias("delivery_date")).limit(0)
    expected = routed.select("area").distinct().select(
        "area",
        F.explode(F.array(F.lit("DA"), F.lit("ID"))).alias("feed"),
        F.explode(F.sequence(F.lit(bounds.lo), F.lit(bounds.hi))).alias("delivery_date"),
    )
    seen = routed.select("area", "feed", F.col("file_date").alias("delivery_date"))
    return expected.join(seen, ["area", "feed", "delivery_date"], "left_anti")


# ---------------------------------------------------------------- jobs


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_file_lines")


def ingest_lines(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Typed hourly prices per area from raw price-file lines.

    Writes the prices table partitioned by year, the rejected lines, the per-file line
    counts with a closing-footer flag, and the files without any accepted line.
    """
    # The lines are routed, deduplicated and classified once; the tables
    # below are derived from that one materialised pass.
    spark = lines.sparkSession
    keyed = cut_lineage(price_files.keyed_lines(lines, tasks).drop("text"))
    parsed = price_files.parse_keyed(keyed)
    out = work_path(spark, "ingest_price_files")
    write_parquet(price_files.rejected_lines(parsed), f"{out}/rejects")
    stats = write_parquet(price_files.file_stats_keyed(keyed), f"{out}/file_stats")
    write_parquet(stats.where("n_data_lines = n_rejected"), f"{out}/files_without_prices")
    prices = price_files.hourly_prices(parsed).withColumn("year", F.year("delivery_date"))
    return write_parquet(prices, f"{out}/prices", ["year"]).select(
        "area", "delivery_date", "hour", *price_files.PRICE_COLUMNS
    )


def ingest_price_files(spark: SparkSession, root: str) -> DataFrame:
    """Parse raw price-file lines into typed hourly prices per area; see ``ingest_lines`` for what is written."""
    lines = _lines(spark, root)
    return ingest_lines(lines, price_files.parse_tasks(lines))


def ingest_price_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The same from a folder of downloaded price files."""
    return ingest_lines(published.price_folder_lines(spark, folder))


def hourly_market_prices(spark: SparkSession, root: str) -> DataFrame:
    """Prices on the 24-hour grid per area and day, filled, with the spread; written by year."""
    grid = market_prices(_lines(spark, root)).withColumn("year", F.year("delivery_date"))
    out = work_path(spark, "hourly_market_prices")
    return write_parquet(grid, out, ["year"]).select(
        "area", "delivery_date", "hour", F.col("ts").cast("timestamp_ntz").alias("ts"), "t",
        *FILLED_PRICES, "spread", "is_padded",
    )


def price_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every download of every price file with feed, area, date, size, completeness and validity."""
    return price_files.inventory(_lines(spark, root))


def price_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Data lines of valid downloads that cannot be parsed into a date and hour."""
    lines = _lines(spark, root)
    return price_files.rejected_lines(price_files.parse_lines(lines, price_files.parse_tasks(lines)))


def price_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Every price that changed between two downloads of the same file."""
    return price_files.revisions(_lines(spark, root))


def missing_price_files(spark: SparkSession, root: str) -> DataFrame:
    """Expected day-ahead and intraday files never downloaded, per area and day."""
    return missing_price_files_from(_lines(spark, root))


def intraday_header_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Intraday files per header layout."""
    return price_files.header_layouts(_lines(spark, root))


def irregular_days(spark: SparkSession, root: str) -> DataFrame:
    """Market days whose day-ahead file does not hold exactly 24 distinct hours."""
    lines = _lines(spark, root)
    counts = price_files.day_ahead_hour_counts(price_files.keyed_lines(lines, price_files.parse_tasks(lines)))
    return counts.where(F.col("n_hours") != 24)


def intraday_best_bid_spread(spark: SparkSession, root: str) -> DataFrame:
    """Gap between the highest and lowest intraday price per hour, beside the day-ahead to intraday spread.

    Prices are taken as published, so a gap is negative where the published
    maximum lies below the minimum.
    """
    return parsed_prices(_lines(spark, root)).select(
        "area", "delivery_date", "hour", "id_max_es", "id_min_es",
        (F.col("id_max_es") - F.col("id_min_es")).alias("bid_gap"),
        (F.col("da_es") - F.col("id_avg_es")).alias("spread"),
    )


def band_violations(spark: SparkSession, root: str) -> DataFrame:
    """Intraday hours whose mean lies outside its own band."""
    return band_violations_from(parsed_prices(_lines(spark, root)))


def day_profile(spark: SparkSession, root: str, day: dt.date = dt.date(2029, 10, 28)) -> DataFrame:
    """The 24 hourly prices of every area on one day."""
    grid = market_prices(_lines(spark, root))
    return grid.where(F.col("delivery_date") == F.lit(day)).select(
        "area", "hour", "da_es", "id_max_es", "id_min_es", "id_avg_es", "is_padded"
    )


def spread_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute spread and mean largest one-sided intraday deviation per area."""
    return spread_summary_from(parsed_prices(_lines(spark, root)))


def positive_spread_share(spark: SparkSession, root: str) -> DataFrame:
    """Percent of grid hours with DA above the ID mean; missing hours count against."""
    prices = parsed_prices(_lines(spark, root))
    return positive_spread_share_from(prices)


def monthly_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics per area, market and calendar month."""
    return monthly_box_stats_from(parsed_prices(_lines(spark, root)))


def approx_monthly_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles per area, market and month."""
    return approx_monthly_quantiles_from(parsed_prices(_lines(spark, root)))


def negative_price_counts(spark: SparkSession, root: str) -> DataFrame:
    """Negative and zero price counts per area and series."""
    return negative_price_counts_from(parsed_prices(_lines(spark, root)))


def top_spreads(spark: SparkSession, root: str) -> DataFrame:
    """Twelve largest and smallest hourly spreads per area."""
    return top_spreads_from(parsed_prices(_lines(spark, root)))


def extreme_spread_days(spark: SparkSession, root: str) -> DataFrame:
    """All hours of the days holding an area's extreme spreads."""
    prices = parsed_prices(_lines(spark, root))
    return extreme_spread_days_from(prices, market_grid(prices))


def log_price_transforms(spark: SparkSession, root: str) -> DataFrame:
    """Shifted and signed logarithms of day-ahead prices."""
    return log_price_transforms_from(market_prices(_lines(spark, root)))


def price_grid_onehot(spark: SparkSession, root: str) -> DataFrame:
    """Nearest unit price-grid index of each day-ahead price per area."""
    return price_grid_onehot_from(market_prices(_lines(spark, root)))


def spread_sign_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Daily payoff of trading on the sign of the spread 24 hours earlier, with running totals."""
    return spread_sign_backtest_from(market_prices(_lines(spark, root)))


def export_prices_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Write hourly prices as headered CSV, one folder per year, and read them back."""
    cols = ["area", "delivery_date", "hour", "da_es", "id_avg_es", "spread", "is_padded"]
    grid = market_prices(_lines(spark, root)).select(*cols).withColumn("year", F.year("delivery_date"))
    out = work_path(spark, "export_prices_by_year")
    write_csv_by(grid, out, ["year"])
    schema = "area STRING, delivery_date DATE, hour INT, da_es DOUBLE, id_avg_es DOUBLE, spread DOUBLE, is_padded BOOLEAN"
    back = spark.read.schema(schema).option("header", True).csv(out)
    return back.select(F.col("year").cast("int").alias("year"), *cols)
