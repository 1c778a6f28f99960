"""Forecast evaluation: pairing submitted forecasts with actuals and scoring them.

Submissions are keyed by model, area, target (DA, ID or Diff), delivery day,
step (hour ``step + 1``) and quantile (NULL for point and Gaussian rows); the
latest issued submission of a key is valid. Scores group by model, area and
target. Running totals and positions are windows along a group's hours, whose
number the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltframe.functions.scalar import PAYOFF_RULES, gaussian_nll as nll_expr, is_hit, payoff, pinball
from voltframe.operators.series import BLOCK, halo_blocks, running_sums
from voltframe.plans.prices import market_prices
from voltframe.session import read_table, work_path
from voltframe.sources.sinks import write_parquet

GROUP = ["model", "area", "target"]
SUBMISSION_KEY = ["model", "area", "target", "delivery_date", "step", "quantile"]
TARGET_COLUMNS = {"DA": "da_es", "ID": "id_avg_es", "Diff": "spread"}
PERIOD = 24
STITCH_HOURS = 720
BAND_Z = 1.96
# Positions along a group's hours are counted in blocks of this many pairs.
POSITION_BLOCK = 24 * 64


# ---------------------------------------------------------------- pairing


def latest_submissions(subs: DataFrame) -> DataFrame:
    """The latest issued row per submission key (a NULL quantile is its own key)."""
    order = F.struct("issued_at", "forecast_id")
    agg = subs.groupBy(*SUBMISSION_KEY).agg(F.max_by(F.struct("f", "scale"), order).alias("_v"))
    return agg.select(*SUBMISSION_KEY, "_v.f", "_v.scale")


def submission_conflicts_from(subs: DataFrame) -> DataFrame:
    """Per model, area, zone and day: values submitted more than once, and how far the last lies from the first.

    Versions are ordered by issue time, then id. Days without a resubmitted value are left out.
    """
    value = ["model", "area", "zone", "target", "delivery_date", "step", "quantile"]
    order = F.struct("issued_at", "forecast_id")
    # The structs keep a NULL forecast, which the plain functions would pass over.
    versions = subs.groupBy(*value).agg(
        F.count("*").alias("n"),
        F.min_by(F.struct("f"), order)["f"].alias("first_f"),
        F.max_by(F.struct("f"), order)["f"].alias("last_f"),
        F.min("issued_at").alias("first_at"),
        F.max("issued_at").alias("last_at"),
    )
    move = F.abs(F.col("last_f") - F.col("first_f"))
    return versions.where("n > 1").groupBy("model", "area", "zone", "delivery_date").agg(
        F.count("*").alias("n_resubmitted"),
        F.count_if(~F.col("first_f").eqNullSafe(F.col("last_f"))).alias("n_changed"),
        F.avg(move).alias("mean_abs_move"),
        F.max(move).alias("max_abs_move"),
        F.min("first_at").cast("timestamp_ntz").alias("first_issued_at"),
        F.max("last_at").cast("timestamp_ntz").alias("last_issued_at"),
    )


def forecast_submission_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Days whose forecasts were submitted more than once, to audit late resubmissions."""
    return submission_conflicts_from(read_table(spark, root, "forecast_submissions"))


def actuals_long(grid: DataFrame) -> DataFrame:
    """Realised values per area, day, hour and target."""
    return grid.select(
        "area",
        "delivery_date",
        "hour",
        F.inline(F.array(*[F.struct(F.lit(t).alias("target"), F.col(c).alias("y")) for t, c in TARGET_COLUMNS.items()])),
    )


def pair_with_actuals(subs: DataFrame, grid: DataFrame) -> DataFrame:
    """Each valid forecast with the realised value of the hour it forecasts (NULL if absent)."""
    latest = latest_submissions(subs).withColumn("hour", F.col("step") + 1)
    return latest.join(actuals_long(grid), ["area", "delivery_date", "hour", "target"], "left").select(
        *SUBMISSION_KEY, "f", "scale", "y"
    )


def scored(pairs: DataFrame) -> DataFrame:
    """Pairs with both forecast and actual."""
    return pairs.where(F.col("f").isNotNull() & F.col("y").isNotNull())


def point_pairs(pairs: DataFrame) -> DataFrame:
    """Scored point pairs: quantile NULL, or the median of a quantile forecast."""
    q = F.col("quantile")
    return scored(pairs).where(q.isNull() | (q == 0.5))


def one_per_hour(df: DataFrame) -> DataFrame:
    """One point row per model, area, target and hour: a plain point row (NULL
    quantile) wins over a median row when a model submitted both."""
    w = Window.partitionBy(*GROUP, "delivery_date", "step").orderBy(F.col("quantile").asc_nulls_first())
    return df.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") == 1).drop("_rk")


# ---------------------------------------------------------------- scores


def error_metrics_from(pairs: DataFrame) -> DataFrame:
    e = F.col("y") - F.col("f")
    return point_pairs(pairs).groupBy(*GROUP).agg(
        F.count("*").alias("n"), F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae")
    ).select(*GROUP, "n", "mse", F.sqrt("mse").alias("rmse"), "mae")


def sign_accuracy_from(pairs: DataFrame) -> DataFrame:
    hit = is_hit(F.col("f"), F.col("y")).cast("double")
    return point_pairs(pairs).groupBy(*GROUP).agg(F.count("*").alias("n"), F.avg(hit).alias("accuracy"))


def hit_miss_profile_from(pairs: DataFrame) -> DataFrame:
    """Mean absolute error and mean and population deviation of |y|, for hits and for misses."""
    hit = is_hit(F.col("f"), F.col("y"))
    abs_e = F.abs(F.col("y") - F.col("f"))
    abs_y = F.abs(F.col("y"))
    aggs = []
    for name, cond in (("hit", hit), ("miss", ~hit)):
        aggs += [
            F.count_if(cond).alias(f"{name}_n"),
            F.avg(F.when(cond, abs_e)).alias(f"{name}_mae"),
            F.avg(F.when(cond, abs_y)).alias(f"{name}_may"),
            F.stddev_pop(F.when(cond, abs_y)).alias(f"{name}_sdy"),
        ]
    wide = point_pairs(pairs).groupBy(*GROUP).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(o).alias("outcome"),
                F.col(f"{o}_n").alias("n"),
                F.col(f"{o}_mae").alias("mean_abs_error"),
                F.col(f"{o}_may").alias("mean_abs_y"),
                F.col(f"{o}_sdy").alias("std_abs_y"),
            )
            for o in ("hit", "miss")
        ]
    )
    return wide.select(*GROUP, F.inline(rows))


def trading_revenue_from(pairs: DataFrame) -> DataFrame:
    f, y = F.col("f"), F.col("y")
    wide = point_pairs(pairs).groupBy(*GROUP).agg(*[F.sum(payoff(f, y, r)).alias(r) for r in PAYOFF_RULES])
    rows = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("revenue")) for r in PAYOFF_RULES])
    return wide.select(*GROUP, F.inline(rows))


def _quantile_pairs(pairs: DataFrame) -> DataFrame:
    return scored(pairs).where(F.col("quantile").isNotNull())


def pinball_loss_from(pairs: DataFrame) -> DataFrame:
    """Mean pinball loss per quantile, summed over quantiles."""
    per_q = _quantile_pairs(pairs).groupBy(*GROUP, "quantile").agg(
        F.avg(pinball(F.col("quantile"), F.col("y"), F.col("f"))).alias("loss")
    )
    return per_q.groupBy(*GROUP).agg(F.sum("loss").alias("loss"))


def gaussian_nll_from(pairs: DataFrame) -> DataFrame:
    g = scored(pairs).where(F.col("scale").isNotNull())
    return g.groupBy(*GROUP).agg(F.count("*").alias("n"), F.avg(nll_expr(F.col("y"), F.col("f"), F.col("scale"))).alias("nll"))


def sample_scores_from(pairs: DataFrame) -> DataFrame:
    """Per quantile-forecast sample (day): median error and pinball loss, plus the mean median error."""
    qp = _quantile_pairs(pairs)
    day = [*GROUP, "delivery_date"]
    per_q = qp.groupBy(*day, "quantile").agg(
        F.avg(pinball(F.col("quantile"), F.col("y"), F.col("f"))).alias("_loss"),
        F.avg(F.when(F.col("quantile") == 0.5, F.abs(F.col("y") - F.col("f")))).alias("_mae"),
    )
    per_day = per_q.groupBy(*day).agg(F.max("_mae").alias("mae_median"), F.sum("_loss").alias("pinball"))
    means = per_day.groupBy(*GROUP).agg(F.avg("mae_median").alias("mean_mae_median"))
    return per_day.join(means, GROUP).select(*day, "mae_median", "pinball", "mean_mae_median")


def interval_coverage_from(pairs: DataFrame, lo_q: float = 0.2, hi_q: float = 0.8) -> DataFrame:
    """Share of a sample's steps whose actual lies between its lowest and highest quantile forecast."""
    qp = pairs.where(F.col("quantile").isNotNull())
    per_step = qp.groupBy(*GROUP, "delivery_date", "step").agg(
        F.max(F.when(F.col("quantile") == lo_q, F.col("f"))).alias("lo"),
        F.max(F.when(F.col("quantile") == hi_q, F.col("f"))).alias("hi"),
        F.max("y").alias("y"),
    )
    counted = F.col("lo").isNotNull() & F.col("hi").isNotNull() & F.col("y").isNotNull()
    covered = counted & (F.col("lo") <= F.col("y")) & (F.col("y") <= F.col("hi"))
    agg = per_step.groupBy(*GROUP, "delivery_date").agg(
        F.count_if(counted).alias("n_steps"), F.count_if(covered).alias("_covered")
    )
    return agg.select(
        *GROUP, "delivery_date", "n_steps",
        F.when(F.col("n_steps") > 0, F.col("_covered") / F.col("n_steps")).alias("coverage"),
    )


def quantile_sign_accuracy_from(pairs: DataFrame) -> DataFrame:
    per_step = _quantile_pairs(pairs).groupBy(*GROUP, "delivery_date", "step").agg(
        F.avg("f").alias("m"), F.max("y").alias("y")
    )
    same = (F.signum("m") == F.signum("y")).cast("double")
    return per_step.groupBy(*GROUP).agg(F.count("*").alias("n_steps"), (F.lit(100.0) * F.avg(same)).alias("pct"))


def quantile_cumulative_profit_from(pairs: DataFrame) -> DataFrame:
    daily = _quantile_pairs(pairs).groupBy(*GROUP, "delivery_date").agg(
        F.sum(payoff(F.col("f"), F.col("y"))).alias("profit")
    )
    out = running_sums(daily, GROUP, ["delivery_date"], {"cum_profit": F.col("profit")})
    return out.select(*GROUP, "delivery_date", "profit", "cum_profit")


def combine_spread_from(pairs: DataFrame, grid: DataFrame) -> DataFrame:
    """Spread forecast from separate DA and ID Gaussian forecasts, assuming independent errors."""
    g = pairs.where(F.col("scale").isNotNull() & F.col("f").isNotNull() & F.col("target").isin("DA", "ID"))
    keys = ["model", "area", "delivery_date", "step"]
    both = g.groupBy(*keys).agg(
        F.max(F.when(F.col("target") == "DA", F.col("f"))).alias("f_da"),
        F.max(F.when(F.col("target") == "ID", F.col("f"))).alias("f_id"),
        F.max(F.when(F.col("target") == "DA", F.col("scale"))).alias("s_da"),
        F.max(F.when(F.col("target") == "ID", F.col("scale"))).alias("s_id"),
    ).where(F.col("f_da").isNotNull() & F.col("f_id").isNotNull())
    spread = grid.select("area", "delivery_date", (F.col("hour") - 1).alias("step"), F.col("spread").alias("y"))
    return both.join(spread, ["area", "delivery_date", "step"], "left").select(
        *keys,
        (F.col("f_da") - F.col("f_id")).alias("f"),
        F.hypot("s_da", "s_id").alias("scale"),
        "y",
    )


def confidence_band_from(pairs: DataFrame) -> DataFrame:
    g = pairs.where(F.col("f").isNotNull() & F.col("scale").isNotNull()).select(
        *GROUP, "delivery_date", "step", "y",
        (F.col("f") - BAND_Z * F.col("scale")).alias("lower"),
        (F.col("f") + BAND_Z * F.col("scale")).alias("upper"),
    )
    ranges = g.groupBy(*GROUP).agg(
        F.least(F.min("lower"), F.min("y")).alias("range_low"),
        F.greatest(F.max("upper"), F.max("y")).alias("range_high"),
    )
    return g.join(ranges, GROUP).select(*GROUP, "delivery_date", "step", "lower", "upper", "range_low", "range_high")


def cumulative_pnl_from(pairs: DataFrame) -> DataFrame:
    pp = one_per_hour(point_pairs(pairs)).withColumn("pnl", payoff(F.col("f"), F.col("y")))
    out = running_sums(
        pp, GROUP, ["delivery_date", "step"],
        {"cum_pnl": F.col("pnl"), "cum_perfect": F.abs(F.col("y"))},
    )
    return out.select(*GROUP, "delivery_date", "step", "pnl", "cum_pnl", "cum_perfect")


def _positions(df: DataFrame, keys: list[str]) -> DataFrame:
    """Position from 0 along (delivery_date, step) per group, without gaps."""
    return running_sums(df, keys, ["delivery_date", "step"], {"pos": F.lit(1)}).withColumn("pos", F.col("pos") - 1)


def _best_window(df: DataFrame, keys: list[str], sums: dict[str, Column], score, period: int) -> DataFrame:
    """Window of ``period`` consecutive positions with the least score (earliest on ties)."""
    blocked = halo_blocks(df, "pos", POSITION_BLOCK, reach_back=0, reach_ahead=period - 1)
    w = Window.partitionBy(*keys, BLOCK).orderBy("pos").rowsBetween(0, period - 1)
    win = blocked.select(
        *keys, "pos", "delivery_date", "step", "_home",
        F.count("*").over(w).alias("_n"),
        *[F.sum(v).over(w).alias(name) for name, v in sums.items()],
    ).where(F.col("_home") & (F.col("_n") == period))
    win = win.withColumn("_score", score)
    best = win.groupBy(*keys).agg(F.min(F.struct("_score", "pos", "delivery_date", "step")).alias("_b"))
    return best.select(
        *keys,
        F.col("_b.pos").alias("start_pos"),
        (F.col("_b.pos") + period).alias("end_pos"),
        F.col("_b.delivery_date").alias("start_date"),
        F.col("_b.step").alias("start_step"),
        F.col("_b._score").alias("score"),
    )


def best_period_from(pairs: DataFrame, period: int = PERIOD) -> DataFrame:
    e = F.col("y") - F.col("f")
    pp = _positions(one_per_hour(point_pairs(pairs)).withColumn("_se", e * e), GROUP)
    best = _best_window(pp, GROUP, {"_sse": F.col("_se")}, F.sqrt(F.col("_sse") / period), period)
    return best.withColumnRenamed("score", "rmse")


def best_joint_period_from(pairs: DataFrame, period: int = PERIOD) -> DataFrame:
    e = F.col("y") - F.col("f")
    pp = one_per_hour(point_pairs(pairs).where(F.col("target").isin("DA", "ID")))
    hours = pp.groupBy("model", "area", "delivery_date", "step").agg(
        F.max(F.when(F.col("target") == "DA", e * e)).alias("_se_da"),
        F.max(F.when(F.col("target") == "ID", e * e)).alias("_se_id"),
    ).where(F.col("_se_da").isNotNull() & F.col("_se_id").isNotNull())
    keys = ["model", "area"]
    pos = _positions(hours, keys)
    score = F.sqrt(F.col("_sda") / period + F.col("_sid") / period)
    return _best_window(pos, keys, {"_sda": F.col("_se_da"), "_sid": F.col("_se_id")}, score, period)


def best_worst_forecast_from(samples: DataFrame) -> DataFrame:
    s = samples.where(F.col("mae_median").isNotNull())
    agg = s.groupBy(*GROUP).agg(
        F.min(F.struct("mae_median", "delivery_date", "pinball")).alias("best"),
        F.min(F.struct((-F.col("mae_median")).alias("neg"), "delivery_date", "mae_median", "pinball")).alias("worst"),
    )
    rows = F.array(
        F.struct(F.lit("best").alias("kind"), F.col("best.delivery_date").alias("delivery_date"),
                 F.col("best.mae_median").alias("mae_median"), F.col("best.pinball").alias("pinball")),
        F.struct(F.lit("worst").alias("kind"), F.col("worst.delivery_date").alias("delivery_date"),
                 F.col("worst.mae_median").alias("mae_median"), F.col("worst.pinball").alias("pinball")),
    )
    return agg.select(*GROUP, F.inline(rows))


def stitch_horizons_from(pairs: DataFrame, hours: int = STITCH_HOURS) -> DataFrame:
    """Successive daily forecasts laid end to end per group, cut at ``hours`` positions.

    Day ranks come from a table of distinct days per group (one row per day).
    """
    q = F.col("quantile")
    pp = one_per_hour(pairs.where(q.isNull() | (q == 0.5)))
    days = pp.select(*GROUP, "delivery_date").distinct()
    max_days = (hours + 23) // 24
    ranked = days.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*GROUP).orderBy("delivery_date")) - 1
    ).where(F.col("_r") < max_days)
    out = pp.join(ranked, [*GROUP, "delivery_date"]).withColumn("position", (F.col("_r") * 24 + F.col("step")).cast("bigint"))
    return out.where(F.col("position") < hours).select(*GROUP, "position", "delivery_date", "step", "f", "y")


def forecast_arrays_from(subs: DataFrame) -> DataFrame:
    """One 24-entry array of step forecasts per model, area, target, day and quantile."""
    latest = latest_submissions(subs)
    agg = latest.groupBy(*GROUP, "delivery_date", "quantile").agg(
        F.map_from_entries(F.collect_list(F.struct("step", "f"))).alias("_m")
    )
    return agg.select(
        *GROUP, "delivery_date", "quantile",
        F.transform(F.sequence(F.lit(0), F.lit(23)), lambda i: F.try_element_at("_m", i)).alias("f_values"),
    )


def strategy_scorecard_from(pairs: DataFrame, grid: DataFrame) -> DataFrame:
    """DA, ID, direct spread and two-model spread forecasts compared side by side."""
    direct = point_pairs(pairs).select("model", "area", F.col("target").alias("strategy"), "f", "y")
    combined = combine_spread_from(pairs, grid).where(F.col("y").isNotNull()).select(
        "model", "area", F.lit("DA-ID").alias("strategy"), "f", "y"
    )
    allp = direct.unionByName(combined)
    e = F.col("y") - F.col("f")
    hit = is_hit(F.col("f"), F.col("y"))
    agg = allp.groupBy("model", "area", "strategy").agg(
        F.count("*").alias("n"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(hit.cast("double")).alias("accuracy"),
        F.avg(F.when(hit, F.abs(e))).alias("mean_abs_error_hit"),
        F.avg(F.when(~hit, F.abs(e))).alias("mean_abs_error_miss"),
        F.sum(payoff(F.col("f"), F.col("y"))).alias("revenue"),
    )
    return agg


def scorecard_from(pairs: DataFrame) -> DataFrame:
    """Per model, area and target: n, RMSE, MAE, sign accuracy and shorting revenue of point pairs."""
    e = F.col("y") - F.col("f")
    return point_pairs(pairs).groupBy(*GROUP).agg(
        F.count("*").alias("n"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(is_hit(F.col("f"), F.col("y")).cast("double")).alias("sign_accuracy"),
        F.sum(payoff(F.col("f"), F.col("y"))).alias("revenue"),
    )


# ---------------------------------------------------------------- jobs


def _grid(spark: SparkSession, root: str) -> DataFrame:
    return market_prices(read_table(spark, root, "price_file_lines"))


def _pairs(spark: SparkSession, root: str) -> DataFrame:
    return pair_with_actuals(read_table(spark, root, "forecast_submissions"), _grid(spark, root))


def forecast_actuals(spark: SparkSession, root: str) -> DataFrame:
    """Each valid submitted forecast with its realised value."""
    return _pairs(spark, root)


def forecast_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Valid submitted forecasts as 24-step arrays."""
    return forecast_arrays_from(read_table(spark, root, "forecast_submissions"))


def stitch_horizons(spark: SparkSession, root: str) -> DataFrame:
    """Daily forecasts laid end to end as one hourly series, cut at 720 hours."""
    return stitch_horizons_from(_pairs(spark, root))


def error_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MSE, RMSE and MAE of point forecasts."""
    return error_metrics_from(_pairs(spark, root))


def pinball_loss(spark: SparkSession, root: str) -> DataFrame:
    """Pinball loss of quantile forecasts, summed over quantiles."""
    return pinball_loss_from(_pairs(spark, root))


def gaussian_nll(spark: SparkSession, root: str) -> DataFrame:
    """Mean Gaussian negative log-likelihood of forecasts with a scale."""
    return gaussian_nll_from(_pairs(spark, root))


def sample_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per quantile-forecast sample: median error and pinball loss."""
    return sample_scores_from(_pairs(spark, root))


def interval_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per sample, the share of steps inside the 0.2-0.8 forecast interval."""
    return interval_coverage_from(_pairs(spark, root))


def sign_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of point forecasts with the actual's strict sign."""
    return sign_accuracy_from(_pairs(spark, root))


def hit_miss_profile(spark: SparkSession, root: str) -> DataFrame:
    """Error and actual size profile of sign hits and misses."""
    return hit_miss_profile_from(_pairs(spark, root))


def quantile_sign_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Percent of steps where the mean quantile forecast has the actual's sign."""
    return quantile_sign_accuracy_from(_pairs(spark, root))


def trading_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Total payoff under each of the four payoff rules."""
    return trading_revenue_from(_pairs(spark, root))


def quantile_cumulative_profit(spark: SparkSession, root: str) -> DataFrame:
    """Daily trading profit of quantile forecasts with a running total."""
    return quantile_cumulative_profit_from(_pairs(spark, root))


def combine_spread_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Spread forecast built from separate DA and ID Gaussian forecasts."""
    grid = _grid(spark, root)
    return combine_spread_from(pair_with_actuals(read_table(spark, root, "forecast_submissions"), grid), grid)


def confidence_band(spark: SparkSession, root: str) -> DataFrame:
    """95 % bands of Gaussian forecasts and the overall range per group."""
    return confidence_band_from(_pairs(spark, root))


def cumulative_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Hour-by-hour running profit against the perfect-foresight ceiling."""
    return cumulative_pnl_from(_pairs(spark, root))


def best_period(spark: SparkSession, root: str) -> DataFrame:
    """The 24-pair window with the lowest RMSE per group."""
    return best_period_from(_pairs(spark, root))


def best_joint_period(spark: SparkSession, root: str) -> DataFrame:
    """The 24-hour window where DA and ID forecasts of a model are jointly best."""
    return best_joint_period_from(_pairs(spark, root))


def best_worst_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The quantile-forecast samples with the lowest and highest median error."""
    return best_worst_forecast_from(sample_scores_from(_pairs(spark, root)))


def strategy_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """DA, ID, direct and two-model spread strategies side by side."""
    grid = _grid(spark, root)
    return strategy_scorecard_from(pair_with_actuals(read_table(spark, root, "forecast_submissions"), grid), grid)


def score_forecast_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Scorecard of submitted point forecasts, written as a table."""
    out = work_path(spark, "forecast_scorecard")
    return write_parquet(scorecard_from(_pairs(spark, root)), out)
