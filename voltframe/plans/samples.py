"""Forecast samples from the hourly feature table: lookback and horizon windows,
daily lag matrices, chronological and seeded splits, and train-fitted scaling.

Windows are bounded range frames over ``t`` (an hour index), so a missing hour
shows as a short frame and the sample is dropped; nothing is padded or wrapped.
They run inside halo blocks of time (see ``operators.series``), so one long
area is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltframe.operators.series import BLOCK, halo_blocks
from voltframe.plans.features import features_from
from voltframe.plans.prices import market_grid, parsed_prices
from voltframe.session import cut_lineage, read_table, work_path
from voltframe.sources.sinks import write_parquet

LOOKBACK = 48
HORIZON = 24
SPACED_DAYS = 30
GROWING_LOOKBACK = 200
GROWING_FACTOR = 1.5
GATE_HOUR = 13
# Block length, in hours, of sample windows: long enough that the copied halo
# is a small share of each block.
SAMPLE_BLOCK = 24 * 90
SPACED_BLOCK = 24 * 365
SPLIT_SHARES = (0.7, 0.15)
RANDOM_SPLIT_SEED = 42
RANDOM_TRAIN_SHARE = 0.9
SCALED_COLUMNS = ["da_es", "id_avg_es", "spread", "demand"]
DAILY_LAGS = {"da_es": [1, 2, 3], "id_avg_es": [1, 2, 3, 7], "demand": [0, 1, 7]}


def growing_offsets(lookback: int = GROWING_LOOKBACK, factor: float = GROWING_FACTOR, first_gap: int = 24) -> list[int]:
    """Offsets whose gaps grow geometrically: gap starts at 24, then floor(gap * factor)."""
    if factor < 1:
        raise ValueError("growth factor below 1 would shrink the gap to zero")
    offsets, gap, offset = [], first_gap, first_gap
    while offset < lookback:
        offsets.append(offset)
        gap = int(gap * factor)
        offset += gap
    return offsets


def _values(arr: Column, field: str) -> Column:
    return F.transform(arr, lambda s: s[field])


def window_samples(features: DataFrame, value_col: str = "spread", lookback: int = LOOKBACK,
                   horizon: int = HORIZON, extra: dict[str, str] | None = None,
                   future_cols: list[str] | None = None, block_size: int = SAMPLE_BLOCK, of_origin: tuple[str, ...] = ()) -> DataFrame:
    """One sample per area and origin ``t`` with rows at every ``t - lookback .. t + horizon - 1``.

    Returns ``area, origin, lookback`` (``value_col`` at t-lookback..t-1, oldest
    first), ``target`` (t..t+horizon-1), and for each ``extra`` name a lookback
    array of that column and for each ``future_cols`` a horizon array. Arrays
    keep NULLs in place. The columns ``of_origin`` are those of the row at ``t``.
    """
    extra = extra or {}
    future_cols = future_cols or []
    cols = sorted({value_col, *extra.values(), *future_cols})
    kept = [c for c in features.columns if c in ("delivery_date", "hour", *of_origin)]
    base = features.select("area", "t", *kept, *cols)
    blocked = halo_blocks(base, "t", block_size, reach_back=lookback, reach_ahead=horizon - 1)
    w = Window.partitionBy("area", BLOCK).orderBy("t").rangeBetween(-lookback, horizon - 1)
    framed = blocked.withColumn("_w", F.collect_list(F.struct("t", *cols)).over(w)).where(
        F.col("_home") & (F.size("_w") == lookback + horizon)
    )
    past = F.slice("_w", 1, lookback)
    ahead = F.slice("_w", lookback + 1, horizon)
    out = framed.select(
        "area",
        F.col("t").alias("origin"),
        *kept,
        _values(past, value_col).alias("lookback"),
        _values(ahead, value_col).alias("target"),
        *[_values(past, c).alias(name) for name, c in extra.items()],
        *[_values(ahead, c).alias(f"future_{c}") for c in future_cols],
    )
    return out


def lookback_horizon_from(features: DataFrame) -> DataFrame:
    s = window_samples(features, future_cols=["res_forecast"])
    return s.select("area", "origin", "lookback", "target", F.col("future_res_forecast").alias("future"))


def spaced_from(features: DataFrame, days: int = SPACED_DAYS, horizon: int = HORIZON,
                block_size: int = SPACED_BLOCK) -> DataFrame:
    """The spread at the same hour on each of the previous ``days`` days, and the next ``horizon`` spreads.

    Partitioning the history window by ``t mod 24`` puts only same-hour rows in
    each frame, so the frame holds exactly the ``days`` wanted rows when all exist.
    """
    reach = 24 * days
    base = features.select("area", "t", "spread")
    blocked = halo_blocks(base, "t", block_size, reach_back=reach, reach_ahead=horizon - 1).withColumn(
        "_hod", F.col("t") % 24
    )
    hist_w = Window.partitionBy("area", BLOCK, "_hod").orderBy("t").rangeBetween(-reach, -24)
    tgt_w = Window.partitionBy("area", BLOCK).orderBy("t").rangeBetween(0, horizon - 1)
    framed = (
        blocked.withColumn("_h", F.collect_list(F.struct("t", "spread")).over(hist_w))
        .withColumn("_f", F.collect_list(F.struct("t", "spread")).over(tgt_w))
        .where(F.col("_home") & (F.size("_h") == days) & (F.size("_f") == horizon))
    )
    return framed.select("area", F.col("t").alias("origin"), _values("_h", "spread").alias("spaced"),
                         _values("_f", "spread").alias("target"))


def growing_from(features: DataFrame, lookback: int = GROWING_LOOKBACK, factor: float = GROWING_FACTOR,
                 horizon: int = HORIZON, block_size: int = SAMPLE_BLOCK) -> DataFrame:
    """History at geometrically growing offsets (oldest first) and the next ``horizon`` spreads."""
    offsets = growing_offsets(lookback, factor)
    base = features.select("area", "t", "spread")
    blocked = halo_blocks(base, "t", block_size, reach_back=max(offsets), reach_ahead=horizon - 1)
    w = Window.partitionBy("area", BLOCK).orderBy("t")
    df = blocked
    for s in offsets:
        df = df.withColumn(f"_o{s}", F.first(F.struct("spread")).over(w.rangeBetween(-s, -s)))
    df = df.withColumn("_f", F.collect_list(F.struct("t", "spread")).over(w.rangeBetween(0, horizon - 1)))
    present = F.lit(True)
    for s in offsets:
        present = present & F.col(f"_o{s}").isNotNull()
    df = df.where(F.col("_home") & present & (F.size("_f") == horizon))
    oldest_first = sorted(offsets, reverse=True)
    return df.select(
        "area", F.col("t").alias("origin"),
        F.array(*[F.col(f"_o{s}.spread") for s in oldest_first]).alias("spaced"),
        _values("_f", "spread").alias("target"),
    )


def gate_closure_from(features: DataFrame, lag_days: int = 2, horizon: int = HORIZON, gate_hour: int = GATE_HOUR) -> DataFrame:
    """One sample per area and day cut at the gate hour: ``lag_days`` days of history, then ``horizon`` hours."""
    s = window_samples(features, lookback=24 * lag_days, horizon=horizon)
    return s.where(F.col("hour") == gate_hour).select("area", "delivery_date", "origin",
                                                      F.col("lookback").alias("inputs"), "target")


def _field(name: str):
    """A function from a row of an array to one of its fields."""
    return lambda row: row[name]


def constant_filled_from(hours: DataFrame, constant: float, lookback: int = LOOKBACK, horizon: int = HORIZON) -> DataFrame:
    """One sample per area and day cut at the gate hour, each missing price replaced by ``constant``.

    Every hour is dealt to the few daily origins whose window holds it, so that only
    windows of daily origins are gathered.
    """
    gate = GATE_HOUR - 1
    first = F.ceil((F.col("t") - (horizon - 1) - gate) / 24)
    last = F.floor((F.col("t") + lookback - gate) / 24)
    dealt = hours.select("area", "t", "da_es", "id_avg_es", F.explode(F.sequence(first, last)).alias("day"))
    rows = dealt.groupBy("area", "day").agg(F.sort_array(F.collect_list(F.struct("t", "da_es", "id_avg_es"))).alias("rows"))
    rows = rows.where(F.size("rows") == lookback + horizon)
    past, ahead = F.slice("rows", 1, lookback), F.slice("rows", lookback + 1, horizon)
    arrays = {"da_history": (past, "da_es"), "id_history": (past, "id_avg_es"), "target": (ahead, "da_es")}
    missing = [F.size(F.filter(F.transform(part, _field(c)), F.isnull)) for part, c in arrays.values()]
    filled = lambda part, c: F.transform(F.transform(part, _field(c)), lambda x: F.coalesce(x, F.lit(constant)))
    return rows.select(
        "area",
        F.date_from_unix_date(F.col("day").cast("int")).alias("delivery_date"),
        (F.col("day") * 24 + gate).alias("origin"),
        *[filled(part, c).alias(name) for name, (part, c) in arrays.items()],
        sum(missing, F.lit(0)).cast("bigint").alias("n_filled"),
    )


def daily_lag_matrix_from(features: DataFrame, lags: dict[str, list[int]] = DAILY_LAGS) -> DataFrame:
    """One row per area and day: lagged 24-hour profiles as features and the day's DA profile as target.

    Profiles are gathered per day (24 rows); lags are one-day range frames over
    the per-area day table, whose length is the number of days covered.
    """
    cols = sorted({"da_es", *lags})
    per_day = features.groupBy("area", "delivery_date").agg(
        F.sort_array(F.collect_list(F.struct("hour", *cols))).alias("_rows"), F.count("*").alias("_n")
    ).where(F.col("_n") == 24)
    per_day = per_day.select(
        "area", "delivery_date", F.unix_date("delivery_date").alias("_d"),
        *[_values("_rows", c).alias(c) for c in cols],
    )
    w = Window.partitionBy("area").orderBy("_d")
    parts, checks = [], []
    for c, ks in lags.items():
        for k in ks:
            name = f"_{c}_{k}"
            per_day = per_day.withColumn(name, F.col(c) if k == 0 else F.first(c).over(w.rangeBetween(-k, -k)))
            parts.append(F.col(name))
            checks.append(F.col(name).isNotNull())
    ok = F.lit(True)
    for chk in checks:
        ok = ok & chk
    return per_day.where(ok).select("area", "delivery_date", F.concat(*parts).alias("features"),
                                    F.col("da_es").alias("target"))


def positions(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """0-based position ``_pos`` along ``order_col`` per group, and the group's size ``_n``."""
    group = Window.partitionBy(*keys)
    return df.withColumns(
        {"_pos": F.row_number().over(group.orderBy(order_col)).cast("bigint") - 1, "_n": F.count("*").over(group)}
    )


def split_name(pos: Column, n: Column, shares: tuple[float, float] = SPLIT_SHARES) -> Column:
    """Split of the sample at the 0-based position ``pos`` of ``n``: train, then validation, then test."""
    n_train = F.floor(n * F.lit(shares[0]))
    n_val = F.floor(n * F.lit(shares[1]))
    return F.when(pos < n_train, F.lit("train")).when(pos < n_train + n_val, F.lit("validation")).otherwise(F.lit("test"))


def chronological_split_from(samples: DataFrame, shares: tuple[float, float] = SPLIT_SHARES) -> DataFrame:
    """First floor(n * train) samples of each area train, next floor(n * validation) validate, the rest test."""
    p = positions(samples.select("area", "origin"), ["area"], "origin")
    return p.select("area", "origin", split_name(F.col("_pos"), F.col("_n"), shares).alias("split"))


def with_origin_split(features: DataFrame, lookback: int = LOOKBACK, horizon: int = HORIZON) -> DataFrame:
    """Add ``split`` to the hours: that of the sample whose origin an hour is, NULL where it has no full lookback and horizon."""
    around = Window.partitionBy("area").orderBy("t").rangeBetween(-lookback, horizon - 1)
    complete = features.select("area", F.col("t").alias("origin"), F.count("*").over(around).alias("_n")).where(F.col("_n") == lookback + horizon)
    return features.join(chronological_split_from(complete).withColumnRenamed("origin", "t"), ["area", "t"], "left")


def random_day_split_from(days: DataFrame, seed: int = RANDOM_SPLIT_SEED, train_share: float = RANDOM_TRAIN_SHARE) -> DataFrame:
    """Exactly floor(train_share * n) days per area train, chosen by a hash of the seed and the day."""
    ranked = days.select("area", "delivery_date").withColumn(
        "_h", F.xxhash64(F.lit(seed), F.col("delivery_date"))
    )
    w = Window.partitionBy("area").orderBy("_h", "delivery_date")
    n = Window.partitionBy("area")
    out = ranked.withColumn("_r", F.row_number().over(w)).withColumn("_n", F.count("*").over(n))
    split = F.when(F.col("_r") <= F.floor(F.col("_n") * F.lit(train_share)), F.lit("train")).otherwise(F.lit("validation"))
    return out.select("area", "delivery_date", split.alias("split"))


def minmax_fit(features: DataFrame, cols: list[str] = SCALED_COLUMNS, train_share: float = SPLIT_SHARES[0]) -> tuple[DataFrame, DataFrame]:
    """Rows with ``_train`` flags, and per-area ``lo``/``hi`` fitted on the first floor(train_share * n) rows."""
    p = positions(features, ["area"], "t")
    flagged = p.withColumn("_train", F.col("_pos") < F.floor(F.col("_n") * F.lit(train_share)))
    aggs = []
    for c in cols:
        aggs += [F.min(F.when(F.col("_train"), F.col(c))).alias(f"{c}_lo"), F.max(F.when(F.col("_train"), F.col(c))).alias(f"{c}_hi")]
    params = flagged.groupBy("area").agg(*aggs)
    return flagged, params


def minmax_apply(rows: DataFrame, params: DataFrame, cols: list[str] = SCALED_COLUMNS, keys: tuple[str, ...] = ("area", "delivery_date", "hour")) -> DataFrame:
    """(x - lo) / (hi - lo), or 0 when hi = lo; NULL stays NULL; not clipped."""
    j = rows.join(params, "area")
    out = []
    for c in cols:
        lo, hi = F.col(f"{c}_lo"), F.col(f"{c}_hi")
        out.append(F.when(F.col(c).isNull(), F.lit(None).cast("double"))
                   .when(hi == lo, F.lit(0.0)).otherwise((F.col(c) - lo) / (hi - lo)).alias(f"{c}_scaled"))
    return j.select(*keys, *out)


def value_range(lo: Column, hi: Column) -> Column:
    """hi - lo, or 1 where both are equal, so that one can divide by it."""
    return F.when(hi == lo, F.lit(1.0)).otherwise(hi - lo)


def minmax_restore(scaled: Column, lo: Column, hi: Column) -> Column:
    """Undo min-max scaling: scaled * (hi - lo) + lo, a range of zero counting as 1."""
    return scaled * value_range(lo, hi) + lo


# ---------------------------------------------------------------- jobs


def lookback_horizon_samples(spark: SparkSession, root: str) -> DataFrame:
    """48 previous spreads, the next 24 spreads and the known renewable forecast, per area and origin."""
    return lookback_horizon_from(features_from(spark, root))


def spaced_lookback_samples(spark: SparkSession, root: str) -> DataFrame:
    """Same-hour spreads of the previous 30 days and the next 24 spreads."""
    return spaced_from(features_from(spark, root))


def growing_lookback_samples(spark: SparkSession, root: str) -> DataFrame:
    """Spreads at offsets 24, 60, 114 and 195 hours back and the next 24 spreads."""
    return growing_from(features_from(spark, root))


def gate_closure_samples(spark: SparkSession, root: str) -> DataFrame:
    """One sample per area and day cut at hour 13."""
    return gate_closure_from(features_from(spark, root))


def constant_filled_samples(spark: SparkSession, root: str, constant: float = 10.0) -> DataFrame:
    """Daily noon samples of unfilled day-ahead and intraday prices, with a constant for each missing one."""
    prices = parsed_prices(read_table(spark, root, "price_file_lines"))
    keys = ["area", "delivery_date", "hour"]
    hours = market_grid(prices).select(*keys, "t").join(prices.select(*keys, "da_es", "id_avg_es"), keys, "left")
    return constant_filled_from(hours, constant)


def daily_lag_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Lagged daily profiles of prices and demand, with the day's DA profile as target."""
    return daily_lag_matrix_from(features_from(spark, root))


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    """70 / 15 / 15 split of each area's samples in time order."""
    return chronological_split_from(cut_lineage(lookback_horizon_from(features_from(spark, root))))


def random_day_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 90 / 10 split of the days of the daily lag matrix."""
    return random_day_split_from(cut_lineage(daily_lag_matrix_from(features_from(spark, root))))


def train_minmax_scaling(spark: SparkSession, root: str) -> DataFrame:
    """Prices and demand scaled with each area's training-period minima and maxima; the fit is written."""
    rows, params = minmax_fit(cut_lineage(features_from(spark, root)))
    write_parquet(params, work_path(spark, "minmax_params"))
    return minmax_apply(rows, params)


PREPARED_INPUTS = ["da_es", "id_avg_es", "demand", "res_forecast"]


def prepare_samples_from(features: DataFrame, target: str = "Diff", lookback: int = LOOKBACK, horizon: int = HORIZON) -> tuple[DataFrame, DataFrame]:
    """The whole preparation chain: target choice, train-fitted scaling, PCA inputs, windows and split.

    Returns the sample table (one row per area and origin with scaled dense
    lookback arrays of the inputs, the scaled target horizon, the known future
    renewable forecast, the principal-component scores of the row before the
    origin, and the split) and the fitted scaling parameters.
    """
    from voltframe.plans.transforms import pca_scores_from

    target_col = {"DA": "da_es", "ID": "id_avg_es", "Diff": "spread"}.get(target)
    if target_col is None:
        raise ValueError("target must be one of DA, ID, Diff")
    scaled_cols = sorted({target_col, *PREPARED_INPUTS})
    rows, params = minmax_fit(features, scaled_cols)
    scaled = minmax_apply(rows, params, scaled_cols, ("area", "t"))
    # Components follow the scaler: both are fitted on each area's training rows alone.
    pcs = pca_scores_from(rows, fit_on="_train").select("area", (F.col("t") + 1).alias("t"), F.col("scores").alias("pca"))
    # A sample is some hundred times as wide as an hour, so everything is joined before the windows.
    hours = cut_lineage(with_origin_split(scaled, lookback, horizon).join(pcs, ["area", "t"], "left"))
    windows = window_samples(
        hours, value_col=f"{target_col}_scaled", lookback=lookback, horizon=horizon,
        extra={f"lookback_{c}": f"{c}_scaled" for c in PREPARED_INPUTS},
        future_cols=["res_forecast_scaled"], of_origin=("split", "pca"),
    )
    samples = windows.select(
        "area", "origin", "split", F.lit(target).alias("target_name"),
        F.col("lookback").alias("target_lookback"),
        *[F.col(f"lookback_{c}") for c in PREPARED_INPUTS],
        F.col("future_res_forecast_scaled").alias("future_res_forecast"),
        "pca", F.col("target").alias("target"),
    )
    return samples, params


def prepare_forecast_samples(spark: SparkSession, root: str) -> DataFrame:
    """Prepare spread samples end to end and write them, with the scaler fit, as tables."""
    feats = cut_lineage(features_from(spark, root))
    samples, params = prepare_samples_from(feats)
    out = work_path(spark, "prepared_samples")
    write_parquet(params, f"{out}/scaler")
    return write_parquet(samples, f"{out}/samples", ["split"], open_files=3)
