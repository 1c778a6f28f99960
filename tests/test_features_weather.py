"""Daily-driver, system, feature-table and weather jobs against their reference SQL."""

from __future__ import annotations

import os

import pytest

from voltframe.plans import features as Fe
from voltframe.plans import features_sql as FS
from voltframe.plans import prices as P
from voltframe.plans import prices_sql as PS
from voltframe.plans import weather as W
from voltframe.plans import weather_sql as WS
from tests.oracle import assert_same

HOUR = ["area", "delivery_date", "hour"]
CASES = [
    (Fe.daily_driver_table, FS.DAILY_DRIVER_TABLE_SQL, ["date"]),
    (Fe.parse_carbon_quotes, FS.PARSE_CARBON_QUOTES_SQL, ["date"]),
    (Fe.gas_price_daily, FS.GAS_PRICE_DAILY_SQL, ["trading_day"]),
    (Fe.gas_storage_daily, FS.GAS_STORAGE_DAILY_SQL, ["gas_day"]),
    (Fe.carbon_price_hourly, FS.CARBON_PRICE_HOURLY_SQL, HOUR),
    (Fe.ingest_system_hourly, FS.INGEST_SYSTEM_HOURLY_SQL, HOUR),
    (Fe.fill_system_gaps, FS.FILL_SYSTEM_GAPS_SQL, HOUR),
    (Fe.build_feature_table, FS.BUILD_FEATURE_TABLE_SQL, HOUR),
    (Fe.series_readiness, FS.SERIES_READINESS_SQL, ["area"]),
    (W.ingest_weather_grid, WS.INGEST_WEATHER_GRID_SQL, ["location_name", "valid_time"]),
    (W.weather_json_round_trip, WS.WEATHER_JSON_ROUND_TRIP_SQL, ["location_name", "valid_time"]),
    (W.first_valid_reading, WS.FIRST_VALID_READING_SQL, ["location_name", "valid_time"]),
    (W.duplicate_weather_rows, WS.DUPLICATE_WEATHER_ROWS_SQL, ["source_file"]),
    (W.cells_near_sites, WS.CELLS_NEAR_SITES_SQL, ["site", "latitude", "longitude"]),
    (W.missing_weather_months, WS.MISSING_WEATHER_MONTHS_SQL, ["site", "month"]),
    (P.export_prices_by_year, PS.EXPORT_PRICES_BY_YEAR_SQL, HOUR),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, folder, job, sql, key):
    root = os.path.join(data_dir, folder)
    assert_same(job(spark, root), root, sql, key, rel=1e-9, abs_tol=1e-6)


def test_pivot_weather_has_every_site_and_measure(spark, sf001):
    wide = W.pivot_weather(spark, sf001)
    sites = [r.name for r in spark.read.parquet(os.path.join(sf001, "weather_sites.parquet")).collect()]
    expected = {f"{s}_{m}" for s in sites for m in ("temperature", "solar_radiation", "wind_u_component",
                                                      "wind_v_component", "surface_pressure", "total_precipitation")}
    assert expected <= set(wide.columns)
    assert wide.count() == wide.select("valid_time").distinct().count()


def test_system_table_takes_later_deliveries(spark, sf001, tmp_path, monkeypatch):
    rows = spark.read.parquet(os.path.join(sf001, "system_hourly.parquet"))
    paths = []
    monkeypatch.setattr(Fe, "work_path", lambda _, name: paths.append(f"{tmp_path}/{name}_{len(paths)}") or paths[-1])
    for number, part in enumerate(("hour(published_at) % 2 = 0", "hour(published_at) % 2 = 1 OR hour = 3")):
        rows.where(part).write.parquet(f"{tmp_path}/{number}/system_hourly.parquet")
    Fe.ingest_system_hourly(spark, f"{tmp_path}/0")
    found = Fe.ingest_system_hourly(spark, f"{tmp_path}/1", paths[0])
    whole = Fe.ingest_system_hourly(spark, sf001)
    assert found.count() == whole.count() and found.exceptAll(whole).isEmpty()


def test_asof_by_time_matches_brute_force(spark):
    import datetime as dt

    from voltframe.plans.features import asof_by_time

    base = dt.datetime(2029, 1, 1)
    # Targets: hourly, with a stretch before the first observation and after the last.
    target_hours = [0, 1, 2, 3, 5, 8, 9, 30, 31, 200, 1500, 1501, 3000]
    # Observations: irregular, one exactly on a target hour, a gap of weeks between some.
    obs_hours = [2, 6, 9, 28, 1400, 2999]
    targets = spark.createDataFrame(
        [(i, base + dt.timedelta(hours=h)) for i, h in enumerate(target_hours)], "id INT, ts TIMESTAMP_NTZ"
    )
    timed = spark.createDataFrame(
        [(base + dt.timedelta(hours=h), float(h)) for h in obs_hours], "valid_time TIMESTAMP_NTZ, v DOUBLE"
    )
    # Small blocks, so the carry across blocks is exercised.
    got = {r.id: r.v for r in asof_by_time(targets, "ts", timed, "valid_time", block_micros=24 * 3600 * 1_000_000).collect()}
    for i, h in enumerate(target_hours):
        earlier = [o for o in obs_hours if o <= h]
        assert got[i] == (float(max(earlier)) if earlier else None), (h, got[i])
