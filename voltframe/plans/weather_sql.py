"""Reference SQL (DuckDB dialect) for the weather-grid jobs, used by the tests."""

SITE_MEANS_CTE = r"""
distinct_rows AS (
  SELECT * FROM weather_readings
  QUALIFY row_number() OVER (PARTITION BY source_file, seq) = 1
),
kept AS (
  SELECT * FROM distinct_rows
  WHERE t2m IS NOT NULL OR ssr IS NOT NULL OR u10 IS NOT NULL OR v10 IS NOT NULL OR sp IS NOT NULL OR tp IS NOT NULL
),
site_means AS (
  SELECT location_name, valid_time, count(*) AS n_rows, avg(latitude) AS latitude, avg(longitude) AS longitude,
    avg(t2m) AS temperature, avg(ssr) AS solar_radiation, avg(u10) AS wind_u_component, avg(v10) AS wind_v_component,
    avg(sp) AS surface_pressure, avg(tp) AS total_precipitation
  FROM kept GROUP BY location_name, valid_time
)
"""

INGEST_WEATHER_GRID_SQL = "WITH " + SITE_MEANS_CTE + " SELECT * FROM site_means"

WEATHER_JSON_ROUND_TRIP_SQL = "WITH " + SITE_MEANS_CTE + r"""
SELECT location_name, valid_time, latitude, longitude, temperature, solar_radiation, wind_u_component, wind_v_component,
  surface_pressure, total_precipitation FROM site_means
"""

FIRST_VALID_READING_SQL = r"""
WITH f AS (
  SELECT location_name, valid_time,
    arg_min(t2m, (source_file, seq)) AS t2m, arg_min(ssr, (source_file, seq)) AS ssr,
    arg_min(u10, (source_file, seq)) AS u10, arg_min(v10, (source_file, seq)) AS v10,
    arg_min(sp, (source_file, seq)) AS sp, arg_min(tp, (source_file, seq)) AS tp
  FROM weather_readings GROUP BY location_name, valid_time
)
SELECT * FROM f
WHERE t2m IS NOT NULL OR ssr IS NOT NULL OR u10 IS NOT NULL OR v10 IS NOT NULL OR sp IS NOT NULL OR tp IS NOT NULL
"""

DUPLICATE_WEATHER_ROWS_SQL = r"""
SELECT source_file, count(*) AS n_rows, count(DISTINCT seq) AS n_distinct, count(*) - count(DISTINCT seq) AS n_repeated
FROM weather_readings GROUP BY source_file HAVING count(*) > count(DISTINCT seq)
"""

CELLS_NEAR_SITES_SQL = r"""
WITH cells AS (SELECT latitude, longitude, count(*) AS n_rows FROM weather_readings GROUP BY ALL)
SELECT s.name AS site, c.latitude, c.longitude, c.n_rows
FROM cells c JOIN weather_sites s
  ON abs(c.latitude - s.latitude) <= s.box_deg AND abs(c.longitude - s.longitude) <= s.box_deg
"""

MISSING_WEATHER_MONTHS_SQL = r"""
WITH b AS (
  SELECT date_trunc('month', min(valid_time))::DATE AS lo, date_trunc('month', max(valid_time))::DATE AS hi FROM weather_readings
),
months AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS month FROM b),
seen AS (SELECT DISTINCT location_name AS site, date_trunc('month', valid_time)::DATE AS month FROM weather_readings)
SELECT s.name AS site, m.month, day(last_day(m.month))::INTEGER AS days_in_month
FROM weather_sites s, months m
WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.site = s.name AND seen.month = m.month)
"""
