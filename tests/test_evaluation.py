"""Forecast evaluation jobs against their reference SQL, plus worked examples."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from voltframe.functions.scalar import PAYOFF_RULES, payoff, pinball
from voltframe.plans import evaluation as E
from voltframe.plans import evaluation_sql as S
from tests.oracle import assert_same

G = ["model", "area", "target"]
CASES = [
    ("forecast_actuals", S.FORECAST_ACTUALS_SQL, [*G, "delivery_date", "step", "quantile"]),
    ("forecast_arrays", S.FORECAST_ARRAYS_SQL, [*G, "delivery_date", "quantile"]),
    ("stitch_horizons", S.STITCH_HORIZONS_SQL, [*G, "position"]),
    ("error_metrics", S.ERROR_METRICS_SQL, G),
    ("pinball_loss", S.PINBALL_LOSS_SQL, G),
    ("gaussian_nll", S.GAUSSIAN_NLL_SQL, G),
    ("sample_scores", S.SAMPLE_SCORES_SQL, [*G, "delivery_date"]),
    ("interval_coverage", S.INTERVAL_COVERAGE_SQL, [*G, "delivery_date"]),
    ("sign_accuracy", S.SIGN_ACCURACY_SQL, G),
    ("hit_miss_profile", S.HIT_MISS_PROFILE_SQL, [*G, "outcome"]),
    ("quantile_sign_accuracy", S.QUANTILE_SIGN_ACCURACY_SQL, G),
    ("trading_revenue", S.TRADING_REVENUE_SQL, [*G, "rule"]),
    ("quantile_cumulative_profit", S.QUANTILE_CUMULATIVE_PROFIT_SQL, [*G, "delivery_date"]),
    ("combine_spread_forecast", S.COMBINE_SPREAD_FORECAST_SQL, ["model", "area", "delivery_date", "step"]),
    ("confidence_band", S.CONFIDENCE_BAND_SQL, [*G, "delivery_date", "step"]),
    ("cumulative_pnl", S.CUMULATIVE_PNL_SQL, [*G, "delivery_date", "step"]),
    ("best_period", S.BEST_PERIOD_SQL, G),
    ("best_joint_period", S.BEST_JOINT_PERIOD_SQL, ["model", "area"]),
    ("best_worst_forecast", S.BEST_WORST_FORECAST_SQL, [*G, "kind"]),
    ("strategy_scorecard", S.STRATEGY_SCORECARD_SQL, ["model", "area", "strategy"]),
    ("forecast_submission_conflicts", S.FORECAST_SUBMISSION_CONFLICTS_SQL, ["model", "area", "zone", "delivery_date"]),
    ("score_forecast_submissions", S.SCORE_FORECAST_SUBMISSIONS_SQL, G),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, folder, name, sql, key):
    root = os.path.join(data_dir, folder)
    assert_same(getattr(E, name)(spark, root), root, sql, key, rel=1e-8, abs_tol=1e-6)


def _pairs(spark, f, y, quantile=None, scale=None, model="m", target="DA"):
    rows = [
        (model, "A", target, dt.date(2030, 1, 1) + dt.timedelta(days=i // 24), i % 24, quantile, fv, scale, yv)
        for i, (fv, yv) in enumerate(zip(f, y))
    ]
    schema = "model string, area string, target string, delivery_date date, step int, quantile double, f double, scale double, y double"
    return spark.createDataFrame(rows, schema)


def test_worked_point_example(spark):
    pairs = _pairs(spark, [2.0, -1.0, 3.0, 0.0], [4.0, -5.0, -2.0, 1.0])
    m = E.error_metrics_from(pairs).first()
    assert math.isclose(m.rmse, 3.3912, abs_tol=1e-4) and m.mae == 3.0
    assert E.sign_accuracy_from(pairs).first().accuracy == 0.5
    rev = {r.rule: r.revenue for r in E.trading_revenue_from(pairs).collect()}
    assert rev == {"shorting": 6.0, "directional": 7.0, "signed_actual": 1.0, "forecast_sized": 0.0}
    cum = E.cumulative_pnl_from(pairs).orderBy("step").collect()
    assert [r.cum_pnl for r in cum] == [4.0, 9.0, 7.0, 6.0]
    assert [r.cum_perfect for r in cum] == [4.0, 9.0, 11.0, 12.0]


def test_worked_pinball_and_nll(spark):
    rows = [("m", "A", "Diff", dt.date(2030, 1, 1), 0, q, f, None, 10.0) for q, f in ((0.2, 8.0), (0.5, 11.0), (0.8, 14.0))]
    schema = "model string, area string, target string, delivery_date date, step int, quantile double, f double, scale double, y double"
    pairs = spark.createDataFrame(rows, schema)
    assert math.isclose(E.pinball_loss_from(pairs).first().loss, 1.7)
    assert E.interval_coverage_from(pairs).first().coverage == 1.0
    g = _pairs(spark, [0.0], [1.0], scale=1.0)
    assert math.isclose(E.gaussian_nll_from(g).first().nll, 1.4189, abs_tol=1e-4)


def test_best_period_worked_example(spark):
    # errors 3, 1, 1, 0 with a period of 2: the last window is best
    pairs = _pairs(spark, [0.0, 0.0, 0.0, 0.0], [3.0, 1.0, 1.0, 0.0])
    best = E.best_period_from(pairs, period=2).first()
    assert best.start_pos == 2 and best.end_pos == 4 and math.isclose(best.rmse, math.sqrt(0.5))


def test_positions_span_blocks(spark):
    # 3,000 hourly pairs cross several position blocks and months
    n = 3000
    pairs = _pairs(spark, [1.0] * n, [1.0 + (i % 97) / 10 for i in range(n)])
    best = E.best_period_from(pairs).first()
    errs = [(i % 97) / 10 for i in range(n)]
    scores = [math.sqrt(sum(e * e for e in errs[s:s + 24]) / 24) for s in range(n - 23)]
    want = min(range(len(scores)), key=lambda s: (round(scores[s], 12), s))
    assert best.start_pos == want and math.isclose(best.rmse, scores[want], rel_tol=1e-9)
