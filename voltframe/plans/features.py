"""Daily drivers, system data and the hourly feature table per market area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.functions.scalar import cyclic, market_timestamp, weekday, year_scaled
from voltframe.operators.series import fill_gaps, fill_timeline
from voltframe.plans.prices import market_prices, value_at_offset
from voltframe.session import read_table, work_path
from voltframe.sources import daily_feeds, price_files, published, weather
from voltframe.sources.sinks import write_parquet
from voltframe.sources.system import SYSTEM_KEYS, SYSTEM_MEASURES, latest_system, merge_system

DRIVER_COLUMNS = ["carbon_price", "gas_price", "gas_storage_es", "gas_storage_eu"]
FEATURE_COLUMNS = [
    "area", "delivery_date", "hour", "t", "da_es", "id_avg_es", "spread", "is_padded",
    *SYSTEM_MEASURES, *DRIVER_COLUMNS,
    "weekday", "hour_sin", "hour_cos", "day_sin", "day_cos", "month_sin", "month_cos", "year_scaled",
]
# Columns that must be clean for a series to yield samples.
READINESS_COLUMNS = ["da_es", "id_avg_es", "spread", "demand", "res_forecast"]
READY_LOOKBACK = 168
READY_HORIZON = 24


# ---------------------------------------------------------------- builders


def drivers_from(spark: SparkSession, root: str) -> DataFrame:
    return daily_feeds.daily_drivers(
        read_table(spark, root, "carbon_quotes"), read_table(spark, root, "gas_prices"), read_table(spark, root, "gas_storage")
    )


def filled_system(system_rows: DataFrame) -> DataFrame:
    """Latest publication per hour, each measure filled forward then backward in time per area."""
    # A day has up to 25 market hours, so each day takes 25 places in the order.
    latest = latest_system(system_rows).withColumn(
        "t", F.unix_date("delivery_date").cast("bigint") * 25 + F.col("hour").cast("bigint") - 1
    )
    filled = fill_gaps(latest, ["area"], "t", SYSTEM_MEASURES)
    return filled.select(*SYSTEM_KEYS, *SYSTEM_MEASURES)


def calendar_features(df: DataFrame) -> DataFrame:
    """Weekday (Monday 0) and sine/cosine encodings of hour, day of month and month; scaled year."""
    hs, hc = cyclic(F.col("hour"), 24)
    ds, dc = cyclic(F.dayofmonth("delivery_date"), 31)
    ms, mc = cyclic(F.month("delivery_date"), 12)
    return (
        df.withColumn("weekday", weekday(F.col("delivery_date")).cast("int"))
        .withColumn("hour_sin", hs)
        .withColumn("hour_cos", hc)
        .withColumn("day_sin", ds)
        .withColumn("day_cos", dc)
        .withColumn("month_sin", ms)
        .withColumn("month_cos", mc)
        .withColumn("year_scaled", year_scaled(F.year("delivery_date")))
    )


def feature_table(grid: DataFrame, system_rows: DataFrame, drivers: DataFrame) -> DataFrame:
    """Hourly features per area: filled prices, latest system data filled over the
    grid, daily drivers carried onto hours, and calendar encodings."""
    sysl = latest_system(system_rows).select(*SYSTEM_KEYS, *SYSTEM_MEASURES)
    joined = grid.join(sysl, SYSTEM_KEYS, "left")
    filled = fill_gaps(joined, ["area"], "t", SYSTEM_MEASURES)
    with_drivers = daily_feeds.asof_by_date(filled, "delivery_date", drivers, DRIVER_COLUMNS)
    return calendar_features(with_drivers)


def features_from(spark: SparkSession, root: str) -> DataFrame:
    grid = market_prices(read_table(spark, root, "price_file_lines"))
    return feature_table(grid, read_table(spark, root, "system_hourly"), drivers_from(spark, root)).select(
        *FEATURE_COLUMNS
    )


def asof_by_time(targets: DataFrame, target_ts: str, timed: DataFrame, time_col: str, times: DataFrame | None = None,
                 block_micros: int = 32 * 24 * 3600 * 1_000_000) -> DataFrame:
    """Attach the row of ``timed`` with the latest ``time_col`` not after ``target_ts``.

    ``timed`` holds at most one row per time. Its values are found once for each distinct
    time of the targets, and that small table is broadcast to them: the calendar bounds it,
    and the targets are neither shuffled nor put in another order. ``times``
    may name those times in one column, where they are cheaper to get than from ``targets``.
    """
    values = [c for c in timed.columns if c != time_col]
    rows = timed.select(F.col(time_col).cast("timestamp").alias("_ts"), F.struct(*values).alias("_row"))
    asked = (targets.select(target_ts) if times is None else times).toDF("_ts").select(F.col("_ts").cast("timestamp"))
    marks = asked.distinct().unionByName(rows, allowMissingColumns=True).groupBy("_ts").agg(
        F.first("_row", ignorenulls=True).alias("_row")
    )
    filled = fill_timeline(marks.withColumn("_us", F.unix_micros("_ts")), "_us", "_row", block_micros)
    lookup = filled.select("_ts", "_row.*")
    return targets.join(F.broadcast(lookup), F.col(target_ts).cast("timestamp") == F.col("_ts"), "left").drop("_ts")


def market_hours(lines: DataFrame) -> DataFrame:
    """``ts`` of every hour that the price table can hold, from the names of its files alone."""
    days = price_files.route_files(lines.select("file_name")).select("file_date").distinct()
    hours = days.select("file_date", F.explode(F.sequence(F.lit(1), F.lit(24))).alias("hour"))
    return hours.select(market_timestamp(F.col("file_date"), F.col("hour")).alias("ts"))


def with_site_weather(hours: DataFrame, site_table: DataFrame, sites: list[str], times: DataFrame | None = None) -> DataFrame:
    """Add ``valid_time`` and ``weather`` to hours with ``ts``; ``times`` may hold all of their ``ts``, if that is cheaper.

    ``valid_time`` is the latest observation time of any site that is not after ``ts``.
    ``weather`` holds the measures of each of ``sites`` at exactly that time, NULL where
    a site has no reading then.
    """
    entry = F.struct("location_name", F.array(*weather.SITE_MEASURES))
    by_time = site_table.groupBy("valid_time").agg(F.map_from_entries(F.collect_list(entry)).alias("by_site"))
    none = F.array(*[F.lit(None).cast("double")] * len(weather.SITE_MEASURES))
    values = F.concat(*[F.coalesce(F.try_element_at("by_site", F.lit(s)), none) for s in sites])
    # Put together once for each observation time, not for each hour and column.
    timed = by_time.select("valid_time", F.col("valid_time").alias("observed_at"), values.alias("weather"))
    joined = asof_by_time(hours, "ts", timed, "observed_at", times=hours.select("ts") if times is None else times)
    missing = F.array_repeat(F.lit(None).cast("double"), len(sites) * len(weather.SITE_MEASURES))
    return joined.withColumn("weather", F.coalesce("weather", missing))


def correlations_from(rows: DataFrame, names: list[str]) -> DataFrame:
    """Pearson correlations of each feature with both prices and the spread, per area.

    ``values`` of ``rows`` holds the features in the order of ``names``. A correlation is
    NULL where fewer than two hours have both sides, or one side never changes.
    """
    labels = F.array(*[F.lit(n) for n in names])
    targets = {"corr_da": "da_es", "corr_id": "id_avg_es", "corr_spread": "spread"}
    long = rows.select("area", *targets.values(), F.posexplode("values").alias("at", "x"))

    def corr(y: str):
        a, b = F.when(F.col(y).isNotNull(), F.col("x")), F.when(F.col("x").isNotNull(), F.col(y))
        varies = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
        return F.when(varies, F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b)))

    found = long.groupBy("area", "at").agg(F.count("x").alias("n"), *[corr(y).alias(name) for name, y in targets.items()])
    return found.select("area", F.get(labels, F.col("at")).alias("feature"), "n", *targets)


def readiness_from(features: DataFrame) -> DataFrame:
    """Per area: rows, rows with NULLs in the sample columns, gaps in t, and sample origins."""
    nulls = F.lit(False)
    for c in READINESS_COLUMNS:
        nulls = nulls | F.col(c).isNull()
    marked = value_at_offset(features.select("area", "t", nulls.alias("_null"), F.lit(1).alias("_one")),
                             ["area"], "t", "_one", 1, "_prev")
    per_area = marked.groupBy("area").agg(
        F.count("*").alias("n_rows"),
        F.count_if("_null").alias("n_null_rows"),
        (F.count_if(F.col("_prev").isNull()) - 1).alias("n_gaps"),
    )
    origins = F.greatest(F.col("n_rows") - READY_LOOKBACK - READY_HORIZON + 1, F.lit(0)).cast("bigint")
    return per_area.select(
        "area", "n_rows", "n_null_rows", F.col("n_gaps").cast("bigint").alias("n_gaps"), origins.alias("n_origins"),
        ((F.col("n_null_rows") == 0) & (F.col("n_gaps") == 0) & (origins > 0)).alias("ready"),
    )


# ---------------------------------------------------------------- jobs


def daily_driver_table(spark: SparkSession, root: str) -> DataFrame:
    """Carbon price, day-ahead gas price and volume, ES and EU storage per quoted day.

    Also writes the trading days that carry more than one day-ahead gas product.
    """
    out = work_path(spark, "daily_driver_table")
    write_parquet(daily_feeds.gas_day_ahead_conflicts(read_table(spark, root, "gas_prices")), f"{out}/gas_conflicts")
    return drivers_from(spark, root)


def ingest_daily_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The daily driver table from a folder of downloaded carbon, gas price and gas storage files.

    Also writes the trading days that carry more than one day-ahead gas product.
    """
    gas = published.gas_price_files(spark, folder)
    write_parquet(daily_feeds.gas_day_ahead_conflicts(gas), f"{work_path(spark, 'daily_feed_files')}/gas_conflicts")
    return daily_feeds.daily_drivers(published.carbon_files(spark, folder), gas, published.gas_storage_files(spark, folder))


def parse_carbon_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Typed carbon futures quotes."""
    return daily_feeds.parse_carbon_quotes(read_table(spark, root, "carbon_quotes"))


def gas_price_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily Spanish day-ahead gas price, volume and product count."""
    return daily_feeds.gas_price_daily(read_table(spark, root, "gas_prices"))


def gas_storage_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily gas storage for Spain and the EU side by side."""
    return daily_feeds.gas_storage_daily(read_table(spark, root, "gas_storage"))


def carbon_price_hourly(spark: SparkSession, root: str) -> DataFrame:
    """The latest carbon quote on or before each market day, on every hour."""
    grid = market_prices(read_table(spark, root, "price_file_lines")).select(*SYSTEM_KEYS)
    carbon = daily_feeds.parse_carbon_quotes(read_table(spark, root, "carbon_quotes")).where(F.col("date").isNotNull())
    carbon = carbon.groupBy("date").agg(F.max("price").alias("carbon_price"))
    return daily_feeds.asof_by_date(grid, "delivery_date", carbon, ["carbon_price"]).select(*SYSTEM_KEYS, "carbon_price")


def ingest_system_hourly(spark: SparkSession, root: str, earlier: str | None = None) -> DataFrame:
    """Latest publication per area and market hour, with its version count; written as the system table by month.

    ``earlier`` may name the folder of a system table that this job wrote before: new
    publications are merged into its rows, and the table is written anew beside it.
    """
    rows = read_table(spark, root, "system_hourly")
    latest = merge_system(spark.read.parquet(earlier), rows) if earlier else latest_system(rows)
    table = write_parquet(latest.withColumn("month", F.date_format("delivery_date", "yyyy-MM")), work_path(spark, "system_table"), ["month"])
    return table.select(*SYSTEM_KEYS, *SYSTEM_MEASURES, F.col("published_at").cast("timestamp_ntz").alias("published_at"), "n_versions")


def fill_system_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Latest system data per hour with gaps filled forward, then backward, in time."""
    return filled_system(read_table(spark, root, "system_hourly"))


def wide_site_weather(joined: DataFrame, names: list[str]) -> DataFrame:
    """The rows of ``with_site_weather`` with one column for each site and measure."""
    return joined.select("*", *[F.get("weather", F.lit(i)).alias(n) for i, n in enumerate(names)])


def build_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The hourly feature table per area, written partitioned by area with site weather attached.

    The written table also carries wide site weather (``{site}_{measure}``)
    from the latest observation time not after each hour's timestamp.
    """
    lines = read_table(spark, root, "price_file_lines")
    feats = feature_table(market_prices(lines), read_table(spark, root, "system_hourly"), drivers_from(spark, root))
    sites, names = site_columns(spark, root)
    joined = with_site_weather(feats, weather.site_means(read_table(spark, root, "weather_readings")), sites, market_hours(lines))
    with_weather = wide_site_weather(joined, names).drop("valid_time", "weather")
    # The gap fills leave the hours of an area in one task and in order, so that the wide rows are written as they come.
    table = write_parquet(with_weather, work_path(spark, "feature_table"), ["area"])
    return table.select(*FEATURE_COLUMNS)


def site_columns(spark: SparkSession, root: str) -> tuple[list[str], list[str]]:
    """Configured sites by code point, and the names ``{site}_{measure}`` of their measures; the site table is small."""
    sites = sorted({r.name for r in read_table(spark, root, "weather_sites").select("name").collect()} - {None})
    return sites, [f"{s}_{m}" for s in sites for m in weather.SITE_MEASURES]


def weather_feature_join(spark: SparkSession, root: str) -> DataFrame:
    """The site weather known at every market hour; also written with one column for each site and measure."""
    sites, names = site_columns(spark, root)
    lines = read_table(spark, root, "price_file_lines")
    hours = market_prices(lines).select(*SYSTEM_KEYS, "ts")
    joined = with_site_weather(hours, weather.site_means(read_table(spark, root, "weather_readings")), sites, market_hours(lines))
    # The columns hold every value of the array, which is put together again from them instead of being stored as well.
    table = write_parquet(wide_site_weather(joined, names).drop("weather"), work_path(spark, "weather_features"))
    stamps = [F.col(c).cast("timestamp_ntz").alias(c) for c in ("ts", "valid_time")]
    values = [F.col("`" + n.replace("`", "``") + "`") for n in names]
    return table.select(*SYSTEM_KEYS, *stamps, F.array(*values).cast("array<double>").alias("weather"))


def driver_correlations(spark: SparkSession, root: str) -> DataFrame:
    """How every hourly driver and site-weather measure goes with both prices and the spread, per area."""
    sites, names = site_columns(spark, root)
    lines = read_table(spark, root, "price_file_lines")
    feats = feature_table(market_prices(lines), read_table(spark, root, "system_hourly"), drivers_from(spark, root))
    rows = with_site_weather(feats, weather.site_means(read_table(spark, root, "weather_readings")), sites, market_hours(lines))
    drivers = [*SYSTEM_MEASURES, *DRIVER_COLUMNS]
    values = F.concat(F.array(*[F.col(c).cast("double") for c in drivers]), F.col("weather")).alias("values")
    return correlations_from(rows.select("area", "da_es", "id_avg_es", "spread", values), drivers + names)


def series_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Whether each area has enough clean, gapless history for lookback 168 and horizon 24 samples."""
    return readiness_from(features_from(spark, root))
