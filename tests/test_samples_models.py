"""Sample windows, splits, scaling, fills, PCA and forecasters on small built inputs and held-out data."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltframe.functions.scalar import shifted_log, signed_log
from voltframe.operators.series import fill_gaps, fill_timeline, running_sums
from voltframe.plans import daily_normal
from voltframe.plans import samples as S
from voltframe.plans.features import features_from

BASE_T = 24 * 20000


def _series(spark, values, area="A", start_hour=1, extra=None):
    """A gapless hourly series starting at the given market hour of day 20000."""
    rows = []
    for i, v in enumerate(values):
        t = BASE_T + (start_hour - 1) + i
        day = dt.date(1970, 1, 1) + dt.timedelta(days=t // 24)
        rows.append((area, day, t % 24 + 1, t, float(v), float(v) * 2, (extra or {}).get(i, 1.0)))
    return spark.createDataFrame(rows, "area string, delivery_date date, hour int, t bigint, spread double, da_es double, res_forecast double")


def test_window_origins_include_last_complete(spark):
    s = S.window_samples(_series(spark, range(10)), lookback=3, horizon=2, block_size=4)
    origins = sorted(r.origin - BASE_T for r in s.collect())
    assert origins == [3, 4, 5, 6, 7, 8]
    first = min(s.collect(), key=lambda r: r.origin)
    assert first.lookback == [0.0, 1.0, 2.0] and first.target == [3.0, 4.0]


def test_window_drops_origins_around_gaps(spark):
    df = _series(spark, range(12)).where(F.col("t") != BASE_T + 6)
    s = S.window_samples(df, lookback=2, horizon=2, block_size=5)
    assert sorted(r.origin - BASE_T for r in s.collect()) == [2, 3, 4, 9, 10]


def test_gate_closure_example(spark):
    s = S.gate_closure_from(_series(spark, range(120)))
    assert sorted(r.origin - BASE_T for r in s.collect()) == [60, 84]


def test_growing_offsets():
    assert S.growing_offsets(200, 1.5) == [24, 60, 114, 195]
    with pytest.raises(ValueError):
        S.growing_offsets(200, 0.9)


def test_growing_and_spaced_pick_exact_hours(spark):
    feats = _series(spark, range(1000))
    g = S.growing_from(feats).orderBy("origin").first()
    o = g.origin - BASE_T
    assert g.spaced == [float(o - 195), float(o - 114), float(o - 60), float(o - 24)]
    sp = S.spaced_from(feats, days=3, block_size=100).orderBy("origin").first()
    o = sp.origin - BASE_T
    assert o == 72 and sp.spaced == [float(o - 72), float(o - 48), float(o - 24)] and len(sp.target) == 24


def test_chronological_split_sizes(spark):
    samples = spark.range(90).select(F.lit("A").alias("area"), F.col("id").alias("origin"))
    counts = {r.split: r["count"] for r in S.chronological_split_from(samples).groupBy("split").count().collect()}
    assert counts == {"train": 62, "validation": 13, "test": 15}


def test_random_day_split_is_seeded_and_exact(spark):
    days = spark.range(200).select(F.lit("A").alias("area"), F.date_add(F.lit("2030-01-01").cast("date"), F.col("id").cast("int")).alias("delivery_date"))
    a = {r.delivery_date: r.split for r in S.random_day_split_from(days).collect()}
    b = {r.delivery_date: r.split for r in S.random_day_split_from(days.orderBy(F.desc("delivery_date"))).collect()}
    assert a == b and sum(v == "train" for v in a.values()) == 180


def test_minmax_fits_on_training_rows_only(spark):
    df = _series(spark, [10, 20, 25]).withColumn("id_avg_es", F.col("spread")).withColumn("demand", F.col("spread"))
    rows, params = S.minmax_fit(df, ["spread"], train_share=0.7)
    out = sorted(r.spread_scaled for r in S.minmax_apply(rows, params, ["spread"]).collect())
    assert out == [0.0, 1.0, 1.5]


def test_fill_forward_then_backward(spark):
    vals = [None, 2.0, None, 5.0, None]
    df = spark.createDataFrame([("A", i, v) for i, v in enumerate(vals)], "k string, t long, v double")
    got = [r.v for r in fill_gaps(df, ["k"], "t", ["v"]).orderBy("t").collect()]
    assert got == [2.0, 2.0, 2.0, 5.0, 5.0]


def test_timeline_carries_values_over_empty_blocks(spark):
    vals = [None, 2.0, 3.0, None, None, None, None, None, 5.0, None]
    df = spark.createDataFrame(list(enumerate(vals)), "t long, v double")
    got = [r.v for r in fill_timeline(df, "t", "v", block_size=2).orderBy("t").collect()]
    assert got == [None, 2.0, 3.0, 3.0, 3.0, 3.0, 3.0, 3.0, 5.0, 5.0]


def test_running_sums(spark):
    df = spark.createDataFrame([("A", i, float(i)) for i in range(50)], "k string, t long, v double")
    got = [r.c for r in running_sums(df, ["k"], ["t"], {"c": F.col("v")}).orderBy("t").collect()]
    assert got == [float(sum(range(i + 1))) for i in range(50)]


def test_log_transforms(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (-100.0,), (0.5,), (-2.0,)], "x double")
    got = df.select(shifted_log(F.col("x")).alias("s"), signed_log(F.col("x")).alias("g")).collect()
    assert [round(r.s, 4) for r in got[:3]] == [0.0, 4.6151, -23.0259]
    assert [round(r.g, 4) for r in (got[0], got[3], got[4])] == [0.0, -0.6931, -0.6931]


@pytest.fixture(scope="module")
def feats(spark, sf001):
    from voltframe.session import cut_lineage

    return cut_lineage(features_from(spark, sf001))


def _naive_rmse(pts, feats):
    naive = feats.select("area", (F.col("t") + 24).alias("h"), F.col("spread").alias("naive"))
    j = pts.withColumn("h", F.col("origin") + F.col("step")).join(naive, ["area", "h"])
    r = j.agg(F.sqrt(F.avg((F.col("y") - F.col("f")) ** 2)).alias("m"),
              F.sqrt(F.avg((F.col("y") - F.col("naive")) ** 2)).alias("n")).first()
    return r.m, r.n


def test_gaussian_forecast_beats_day_before_baseline(feats):
    g = daily_normal.normal_forecasts(feats)
    assert g.agg(F.min("scale")).first()[0] >= daily_normal.MIN_SCALE
    nll = g.agg(F.avg(0.5 * (F.log(F.lit(2 * math.pi)) + F.log(F.col("scale") ** 2)
                             + (F.col("y") - F.col("mean")) ** 2 / F.col("scale") ** 2))).first()[0]
    # baseline: the same hour a day earlier, one constant scale per target fitted on training days
    prev = feats.select("area", (F.col("t") + 24).alias("t"), *[F.col(c).alias(f"p_{c}") for c in ("da_es", "id_avg_es", "spread")])
    cur = feats.select("area", "t", "delivery_date", "hour", "da_es", "id_avg_es", "spread").join(prev, ["area", "t"])
    split = S.random_day_split_from(S.daily_lag_matrix_from(feats))
    long = cur.join(split, ["area", "delivery_date"]).select("split", "area", "delivery_date", "hour", F.inline(F.array(
        *[F.struct(F.lit(n).alias("target"), F.col(c).alias("y"), F.col(f"p_{c}").alias("m"))
          for n, c in (("DA", "da_es"), ("ID", "id_avg_es"), ("Diff", "spread"))])))
    scale = long.where(F.col("split") == "train").groupBy("target").agg(F.sqrt(F.avg((F.col("y") - F.col("m")) ** 2)).alias("s"))
    val = long.where(F.col("split") == "validation").join(scale, "target")
    base = val.agg(F.avg(0.5 * (F.log(F.lit(2 * math.pi)) + F.log(F.col("s") ** 2) + (F.col("y") - F.col("m")) ** 2 / F.col("s") ** 2))).first()[0]
    assert nll < base
