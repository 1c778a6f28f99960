"""Price jobs against their reference SQL at sf0.01 and on the odd table set."""

from __future__ import annotations

import os

import pytest

from voltframe.plans import prices as P
from voltframe.plans import prices_sql as S
from tests.oracle import assert_same

CASES = [
    ("ingest_price_files", S.INGEST_PRICE_FILES_SQL, ["area", "delivery_date", "hour"]),
    ("hourly_market_prices", S.HOURLY_MARKET_PRICES_SQL, ["area", "delivery_date", "hour"]),
    ("price_line_rejects", S.PRICE_LINE_REJECTS_SQL, ["file_name", "line_no"]),
    ("price_file_inventory", S.PRICE_FILE_INVENTORY_SQL, ["file_name", "fetched_at"]),
    ("missing_price_files", S.MISSING_PRICE_FILES_SQL, ["area", "feed", "delivery_date"]),
    ("intraday_header_layouts", S.INTRADAY_HEADER_LAYOUTS_SQL, ["layout"]),
    ("irregular_days", S.IRREGULAR_DAYS_SQL, ["area", "delivery_date"]),
    ("intraday_best_bid_spread", S.INTRADAY_BEST_BID_SPREAD_SQL, ["area", "delivery_date", "hour"]),
    ("band_violations", S.BAND_VIOLATIONS_SQL, ["area", "delivery_date", "hour"]),
    ("day_profile", S.DAY_PROFILE_SQL, ["area", "hour"]),
    ("spread_summary", S.SPREAD_SUMMARY_SQL, ["area"]),
    ("positive_spread_share", S.POSITIVE_SPREAD_SHARE_SQL, ["area"]),
    ("monthly_box_stats", S.MONTHLY_BOX_STATS_SQL, ["area", "market", "month"]),
    ("negative_price_counts", S.NEGATIVE_PRICE_COUNTS_SQL, ["area", "series"]),
    ("top_spreads", S.TOP_SPREADS_SQL, ["area", "kind", "rank"]),
    ("extreme_spread_days", S.EXTREME_SPREAD_DAYS_SQL, ["area", "delivery_date", "hour"]),
    ("log_price_transforms", S.LOG_PRICE_TRANSFORMS_SQL, ["area", "delivery_date", "hour"]),
    ("price_grid_onehot", S.PRICE_GRID_ONEHOT_SQL, ["area", "delivery_date", "hour"]),
    ("spread_sign_backtest", S.SPREAD_SIGN_BACKTEST_SQL, ["area", "delivery_date"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, folder, name, sql, key):
    root = os.path.join(data_dir, folder)
    assert_same(getattr(P, name)(spark, root), root, sql, key, rel=1e-9, abs_tol=1e-6)


def test_backtest_never_beats_perfect_foresight(spark, sf001):
    rows = P.spread_sign_backtest(spark, sf001).collect()
    assert rows and all(r.cum_pnl <= r.cum_perfect + 1e-9 for r in rows)


def test_approx_quantiles_within_rank_tolerance(spark, sf001):
    import math

    approx = {(r.area, r.market, r.month): r for r in P.approx_monthly_quantiles(spark, sf001).collect()}
    prices = P.parsed_prices(P._lines(spark, sf001)).collect()
    groups: dict = {}
    for r in prices:
        for market, v in (("DA", r.da_es), ("ID", r.id_avg_es)):
            if v is not None:
                groups.setdefault((r.area, market, r.delivery_date.month), []).append(v)
    assert approx.keys() == groups.keys()
    for k, vals in groups.items():
        vals.sort()
        n = len(vals)
        got = approx[k]
        assert got.n == n and got.p05 <= got.p50 <= got.p95
        for p, v in ((0.05, got.p05), (0.5, got.p50), (0.95, got.p95)):
            exact = math.ceil(p * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - exact) for rk in ranks) <= tol


def test_export_round_trip(spark, sf001):
    back = P.export_prices_by_year(spark, sf001)
    grid = P.market_prices(P._lines(spark, sf001))
    cols = ["area", "delivery_date", "hour", "da_es", "id_avg_es", "spread", "is_padded"]
    assert back.select(*cols).exceptAll(grid.select(*cols)).count() == 0
    assert grid.select(*cols).exceptAll(back.select(*cols)).count() == 0
    assert {r.year for r in back.select("year").distinct().collect()} == {2029}
