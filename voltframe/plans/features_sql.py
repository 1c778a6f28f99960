"""Reference SQL (DuckDB dialect) for the daily-driver, system and feature-table jobs, used by the tests."""

from voltframe.plans.prices_sql import GRID_CTE

DRIVERS_CTE = r"""
carbon AS (
  SELECT try_strptime(trim(quote_date), '%m/%d/%Y')::DATE AS date, max(price) AS carbon_price
  FROM carbon_quotes GROUP BY 1 HAVING date IS NOT NULL
),
gas AS (
  SELECT trading_day AS date,
    avg(price) FILTER (WHERE starts_with(product, 'GDAES')) AS gas_price,
    sum(volume) FILTER (WHERE starts_with(product, 'GDAES')) AS gas_volume,
    count(*) AS n_products
  FROM gas_prices GROUP BY 1
),
storage AS (
  SELECT gas_day,
    max(storage_twh) FILTER (WHERE country = 'ES') AS storage_es, max(full_pct) FILTER (WHERE country = 'ES') AS full_pct_es,
    max(withdrawal) FILTER (WHERE country = 'ES') AS withdrawal_es,
    max(storage_twh) FILTER (WHERE country = 'EU') AS storage_eu, max(full_pct) FILTER (WHERE country = 'EU') AS full_pct_eu,
    max(withdrawal) FILTER (WHERE country = 'EU') AS withdrawal_eu,
    coalesce(bool_or(status = 'E'), false) AS estimated
  FROM gas_storage GROUP BY 1
),
drivers AS (
  SELECT c.date, c.carbon_price, g.gas_price, g.gas_volume, s.storage_es AS gas_storage_es, s.storage_eu AS gas_storage_eu
  FROM carbon c LEFT JOIN gas g USING (date) LEFT JOIN storage s ON s.gas_day = c.date
)
"""

SYSTEM_CTE = r"""
sys_latest AS (
  SELECT area, delivery_date, hour, demand, demand_forecast, wind_generation, wind_forecast, pv_generation, res_forecast,
    published_at, count(DISTINCT published_at) OVER (PARTITION BY area, delivery_date, hour) AS n_versions
  FROM system_hourly
  QUALIFY row_number() OVER (PARTITION BY area, delivery_date, hour ORDER BY published_at DESC) = 1
)
"""

DAILY_DRIVER_TABLE_SQL = "WITH " + DRIVERS_CTE + " SELECT * FROM drivers"

PARSE_CARBON_QUOTES_SQL = r"""
SELECT try_strptime(trim(quote_date), '%m/%d/%Y')::DATE AS date, price, open, high, low,
  CASE WHEN upper(trim(vol)) LIKE '%K' THEN TRY_CAST(rtrim(upper(trim(vol)), 'K') AS DOUBLE) * 1000
       WHEN upper(trim(vol)) LIKE '%M' THEN TRY_CAST(rtrim(upper(trim(vol)), 'M') AS DOUBLE) * 1000000
       ELSE TRY_CAST(trim(vol) AS DOUBLE) END AS volume,
  TRY_CAST(regexp_replace(trim(change_pct), '%$', '') AS DOUBLE) AS change_pct
FROM carbon_quotes
"""

GAS_PRICE_DAILY_SQL = "WITH " + DRIVERS_CTE + " SELECT date AS trading_day, gas_price, gas_volume, n_products FROM gas"

GAS_STORAGE_DAILY_SQL = "WITH " + DRIVERS_CTE + " SELECT * FROM storage"

CARBON_PRICE_HOURLY_SQL = "WITH " + GRID_CTE + "," + DRIVERS_CTE + r"""
SELECT m.area, m.delivery_date, m.hour, c.carbon_price
FROM market m ASOF LEFT JOIN carbon c ON m.delivery_date >= c.date
"""

INGEST_SYSTEM_HOURLY_SQL = "WITH " + SYSTEM_CTE + " SELECT * FROM sys_latest"

_FILL = ", ".join(
    f"coalesce(last_value({c} IGNORE NULLS) OVER fw, first_value({c} IGNORE NULLS) OVER bw) AS {c}"
    for c in ["demand", "demand_forecast", "wind_generation", "wind_forecast", "pv_generation", "res_forecast"]
)

FILL_SYSTEM_GAPS_SQL = "WITH " + SYSTEM_CTE + r"""
SELECT area, delivery_date, hour, """ + _FILL + r"""
FROM sys_latest
WINDOW fw AS (PARTITION BY area ORDER BY delivery_date, hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       bw AS (PARTITION BY area ORDER BY delivery_date, hour ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""

FEATURES_CTE = GRID_CTE + "," + DRIVERS_CTE + "," + SYSTEM_CTE + r""",
with_sys AS (
  SELECT m.area, m.delivery_date, m.hour, m.t, m.da_es, m.id_avg_es, m.spread, m.is_padded,
    s.demand, s.demand_forecast, s.wind_generation, s.wind_forecast, s.pv_generation, s.res_forecast
  FROM market m LEFT JOIN sys_latest s USING (area, delivery_date, hour)
),
sys_filled AS (
  SELECT area, delivery_date, hour, t, da_es, id_avg_es, spread, is_padded, """ + _FILL + r"""
  FROM with_sys
  WINDOW fw AS (PARTITION BY area ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         bw AS (PARTITION BY area ORDER BY t ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
d_carbon AS (SELECT date, carbon_price FROM drivers WHERE carbon_price IS NOT NULL),
d_gas AS (SELECT date, gas_price FROM drivers WHERE gas_price IS NOT NULL),
d_es AS (SELECT date, gas_storage_es FROM drivers WHERE gas_storage_es IS NOT NULL),
d_eu AS (SELECT date, gas_storage_eu FROM drivers WHERE gas_storage_eu IS NOT NULL),
features AS (
  SELECT f.*, a.carbon_price, b.gas_price, c.gas_storage_es, d.gas_storage_eu,
    (isodow(f.delivery_date) - 1)::INTEGER AS weekday,
    sin(2 * pi() * f.hour / 24) AS hour_sin, cos(2 * pi() * f.hour / 24) AS hour_cos,
    sin(2 * pi() * day(f.delivery_date) / 31) AS day_sin, cos(2 * pi() * day(f.delivery_date) / 31) AS day_cos,
    sin(2 * pi() * month(f.delivery_date) / 12) AS month_sin, cos(2 * pi() * month(f.delivery_date) / 12) AS month_cos,
    (year(f.delivery_date) - 2018) * 0.1 + 0.1 AS year_scaled
  FROM sys_filled f
  ASOF LEFT JOIN d_carbon a ON f.delivery_date >= a.date
  ASOF LEFT JOIN d_gas b ON f.delivery_date >= b.date
  ASOF LEFT JOIN d_es c ON f.delivery_date >= c.date
  ASOF LEFT JOIN d_eu d ON f.delivery_date >= d.date
)
"""

BUILD_FEATURE_TABLE_SQL = "WITH " + FEATURES_CTE + " SELECT * FROM features"

SERIES_READINESS_SQL = "WITH " + FEATURES_CTE + r""",
marked AS (
  SELECT area, t,
    (da_es IS NULL OR id_avg_es IS NULL OR spread IS NULL OR demand IS NULL OR res_forecast IS NULL) AS has_null,
    coalesce(t - lag(t) OVER (PARTITION BY area ORDER BY t) > 1, false) AS gap
  FROM features
)
SELECT area, count(*) AS n_rows, count(*) FILTER (WHERE has_null) AS n_null_rows, count(*) FILTER (WHERE gap) AS n_gaps,
  greatest(count(*) - 168 - 24 + 1, 0)::BIGINT AS n_origins,
  count(*) FILTER (WHERE has_null) = 0 AND count(*) FILTER (WHERE gap) = 0 AND count(*) - 168 - 24 + 1 > 0 AS ready
FROM marked GROUP BY area
"""
