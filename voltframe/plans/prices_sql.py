"""Reference SQL (DuckDB dialect) for the price jobs, used by the tests.

Each constant states a job's result directly over the raw tables, registered
as views under their own names. The CTEs are shared building blocks:
``latest_lines`` (latest download, one copy of each line), ``parsed`` (data
lines with keys checked and prices read), ``prices`` (one row per area, day and
hour) and ``grid`` (24-hour grid, filled, with spread).
"""

LATEST_LINES_CTE = r"""
routed AS (
  SELECT *,
    CASE WHEN regexp_matches(file_name, '^marginalpdbc_([^_]+)_([0-9]{8})\.1(\.csv)?$') THEN 'DA'
         WHEN regexp_matches(file_name, '^precios_pibcic_([^_]+)_([0-9]{8})\.1\.csv$') THEN 'ID' END AS feed,
    regexp_extract(file_name, '^(marginalpdbc|precios_pibcic)_([^_]+)_([0-9]{8})\.1', 2) AS area,
    try_strptime(regexp_extract(file_name, '^(marginalpdbc|precios_pibcic)_([^_]+)_([0-9]{8})\.1', 3), '%Y%m%d')::DATE AS file_date
  FROM price_file_lines
),
valid AS (
  SELECT * FROM routed WHERE feed IS NOT NULL AND file_date IS NOT NULL
),
latest_lines AS (
  SELECT DISTINCT file_name, line_no, line, fetched_at, feed, area, file_date
  FROM valid
  QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY file_name)
),
classified AS (
  SELECT *,
    regexp_replace(line, '^\s+|\s+$', '', 'g') AS text,
    string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), ';') AS fields
  FROM latest_lines
),
kinds AS (
  SELECT *,
    CASE WHEN line_no = 1 THEN 'banner'
         WHEN text = '' THEN 'blank'
         WHEN regexp_replace(fields[1], '^\s+|\s+$', '', 'g') = 'Año' THEN 'header'
         WHEN text = '*' THEN 'footer'
         ELSE 'data' END AS kind
  FROM classified
),
keyed AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(fields[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(fields[1]) AS INTEGER) END AS y,
    CASE WHEN regexp_full_match(trim(fields[2]), '[+-]?[0-9]+') THEN TRY_CAST(trim(fields[2]) AS INTEGER) END AS m,
    CASE WHEN regexp_full_match(trim(fields[3]), '[+-]?[0-9]+') THEN TRY_CAST(trim(fields[3]) AS INTEGER) END AS d,
    CASE WHEN regexp_full_match(trim(fields[4]), '[+-]?[0-9]+') THEN TRY_CAST(trim(fields[4]) AS INTEGER) END AS h
  FROM kinds
),
checked AS (
  SELECT *, h AS hour,
    coalesce(y = year(file_date) AND m = month(file_date) AND d = day(file_date)
             AND h BETWEEN 1 AND 25
             AND len(fields) >= CASE WHEN feed = 'DA' THEN 6 ELSE 13 END, false) AS key_ok
  FROM keyed
)
"""

PARSED_CTE = LATEST_LINES_CTE + r""",
headers AS (
  SELECT file_name, list_transform(fields, lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS hf
  FROM checked WHERE kind = 'header'
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) = 1
),
parsed AS (
  SELECT c.*,
    CASE WHEN feed = 'DA' THEN (CASE WHEN isnan(TRY_CAST(trim(fields[5]) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(fields[5]) AS DOUBLE) END) END AS da_pt,
    CASE WHEN feed = 'DA' THEN (CASE WHEN isnan(TRY_CAST(trim(fields[6]) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(fields[6]) AS DOUBLE) END) END AS da_es,
    CASE WHEN feed = 'ID' AND coalesce(list_position(hf, 'MaxES'), 0) > 0
         THEN TRY_CAST(trim(replace(fields[list_position(hf, 'MaxES')], ',', '.')) AS DOUBLE) END AS id_max_es,
    CASE WHEN feed = 'ID' AND coalesce(list_position(hf, 'MinES'), 0) > 0
         THEN TRY_CAST(trim(replace(fields[list_position(hf, 'MinES')], ',', '.')) AS DOUBLE) END AS id_min_es,
    CASE WHEN feed = 'ID' AND coalesce(list_position(hf, 'MedioES'), 0) > 0
         THEN TRY_CAST(trim(replace(fields[list_position(hf, 'MedioES')], ',', '.')) AS DOUBLE) END AS id_avg_es
  FROM checked c LEFT JOIN headers USING (file_name)
  WHERE kind = 'data'
)
"""

PRICES_CTE = PARSED_CTE + r""",
da_rows AS (
  SELECT area, file_date AS delivery_date, hour, da_pt, da_es FROM parsed
  WHERE key_ok AND feed = 'DA'
  QUALIFY row_number() OVER (PARTITION BY area, file_date, hour ORDER BY fetched_at DESC, line_no DESC) = 1
),
id_rows AS (
  SELECT area, file_date AS delivery_date, hour, id_max_es, id_min_es, id_avg_es FROM parsed
  WHERE key_ok AND feed = 'ID'
  QUALIFY row_number() OVER (PARTITION BY area, file_date, hour ORDER BY fetched_at DESC, line_no DESC) = 1
),
prices AS (
  SELECT area, delivery_date, hour, da_pt, da_es, id_max_es, id_min_es, id_avg_es
  FROM da_rows FULL OUTER JOIN id_rows USING (area, delivery_date, hour)
)
"""

GRID_CTE = PRICES_CTE + r""",
days AS (SELECT DISTINCT area, delivery_date FROM prices),
spine AS (SELECT area, delivery_date, h.hour FROM days, range(1, 25) h(hour)),
unfilled AS (
  SELECT s.area, s.delivery_date, s.hour::INTEGER AS hour,
    (date_diff('day', DATE '1970-01-01', s.delivery_date) * 24 + s.hour - 1)::BIGINT AS t,
    p.da_es, p.id_max_es, p.id_min_es, p.id_avg_es, p.area IS NULL AS is_padded
  FROM spine s LEFT JOIN prices p USING (area, delivery_date, hour)
),
grid AS (
  SELECT area, delivery_date, hour,
    (delivery_date::TIMESTAMP + hour * INTERVAL 1 HOUR) AS ts, t,
    coalesce(last_value(da_es IGNORE NULLS) OVER fw, first_value(da_es IGNORE NULLS) OVER bw) AS da_es,
    coalesce(last_value(id_max_es IGNORE NULLS) OVER fw, first_value(id_max_es IGNORE NULLS) OVER bw) AS id_max_es,
    coalesce(last_value(id_min_es IGNORE NULLS) OVER fw, first_value(id_min_es IGNORE NULLS) OVER bw) AS id_min_es,
    coalesce(last_value(id_avg_es IGNORE NULLS) OVER fw, first_value(id_avg_es IGNORE NULLS) OVER bw) AS id_avg_es,
    is_padded
  FROM unfilled
  WINDOW fw AS (PARTITION BY area ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         bw AS (PARTITION BY area ORDER BY t ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
market AS (
  SELECT *, da_es - id_avg_es AS spread FROM grid
)
"""

INGEST_PRICE_FILES_SQL = "WITH " + PRICES_CTE + " SELECT * FROM prices"

HOURLY_MARKET_PRICES_SQL = (
    "WITH " + GRID_CTE + " SELECT area, delivery_date, hour, ts, t, da_es, id_max_es, id_min_es, id_avg_es, "
    "spread, is_padded FROM market"
)

PRICE_LINE_REJECTS_SQL = (
    "WITH " + LATEST_LINES_CTE + " SELECT file_name, fetched_at, line_no, line FROM checked "
    "WHERE kind = 'data' AND NOT key_ok"
)

PRICE_FILE_INVENTORY_SQL = "WITH " + LATEST_LINES_CTE + r""",
downloads AS (
  SELECT file_name, fetched_at, any_value(feed) AS feed, any_value(area) AS area, any_value(file_date) AS delivery_date,
    count(DISTINCT line_no) AS n_lines, count(*) FILTER (WHERE line_no = 1) AS n_copies,
    coalesce(bool_or(regexp_replace(line, '^\s+|\s+$', '', 'g') = '*'), false) AS has_footer
  FROM valid GROUP BY file_name, fetched_at
)
SELECT *, fetched_at = max(fetched_at) OVER (PARTITION BY file_name) AS is_latest FROM downloads
"""

MISSING_PRICE_FILES_SQL = "WITH " + LATEST_LINES_CTE + r""",
seen AS (SELECT DISTINCT area, feed, file_date AS delivery_date FROM valid),
bounds AS (SELECT min(delivery_date) AS lo, max(delivery_date) AS hi FROM seen),
expected AS (
  SELECT a.area, f.feed, d.delivery_date::DATE AS delivery_date
  FROM (SELECT DISTINCT area FROM seen) a, (VALUES ('DA'), ('ID')) f(feed), bounds,
       LATERAL (SELECT unnest(generate_series(bounds.lo, bounds.hi, INTERVAL 1 DAY)) AS delivery_date) d
)
SELECT * FROM expected ANTI JOIN seen USING (area, feed, delivery_date)
"""

INTRADAY_HEADER_LAYOUTS_SQL = "WITH " + LATEST_LINES_CTE + r""",
per_file AS (
  SELECT file_name,
    min(CASE WHEN kind = 'header' THEN array_to_string(list_transform(fields, lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), ';') END) AS layout
  FROM checked WHERE feed = 'ID' GROUP BY file_name
)
SELECT layout, count(*) AS n_files,
  coalesce(layout = 'Año;Mes;Día;Hora;MaxES;MaxPT;MaxMO;MinES;MinPT;MinMO;MedioES;MedioPT;MedioMO;', false) AS is_standard
FROM per_file GROUP BY layout
"""

IRREGULAR_DAYS_SQL = "WITH " + LATEST_LINES_CTE + r"""
SELECT area, file_date AS delivery_date, count(DISTINCT hour) FILTER (WHERE kind = 'data' AND key_ok) AS n_hours
FROM checked WHERE feed = 'DA'
GROUP BY area, file_date HAVING count(DISTINCT hour) FILTER (WHERE kind = 'data' AND key_ok) <> 24
"""

INTRADAY_BEST_BID_SPREAD_SQL = "WITH " + PRICES_CTE + r"""
SELECT area, delivery_date, hour, id_max_es, id_min_es, id_max_es - id_min_es AS bid_gap, da_es - id_avg_es AS spread FROM prices
"""

BAND_VIOLATIONS_SQL = "WITH " + PRICES_CTE + r"""
SELECT area, delivery_date, hour, id_max_es, id_min_es, id_avg_es FROM prices
WHERE coalesce(id_avg_es > id_max_es, false) OR coalesce(id_avg_es < id_min_es, false) OR coalesce(id_max_es < id_min_es, false)
"""

DAY_PROFILE_SQL = "WITH " + GRID_CTE + r"""
SELECT area, hour, da_es, id_max_es, id_min_es, id_avg_es, is_padded FROM market WHERE delivery_date = DATE '2029-10-28'
"""

SPREAD_SUMMARY_SQL = "WITH " + PRICES_CTE + r"""
SELECT area,
  avg(abs(da_es - id_avg_es)) AS mean_abs_spread,
  avg(CASE WHEN da_es IS NOT NULL AND id_min_es IS NOT NULL AND id_max_es IS NOT NULL
           THEN greatest(abs(da_es - id_min_es), abs(id_max_es - da_es)) END) AS mean_max_abs_spread,
  count(da_es - id_avg_es) AS n_spread,
  count(CASE WHEN da_es IS NOT NULL AND id_min_es IS NOT NULL AND id_max_es IS NOT NULL THEN 1 END) AS n_max
FROM prices GROUP BY area
"""

POSITIVE_SPREAD_SHARE_SQL = "WITH " + GRID_CTE + r"""
SELECT g.area, count(*) AS n_hours,
  100.0 * count(*) FILTER (WHERE p.da_es > p.id_avg_es) / count(*) AS pct_positive
FROM market g LEFT JOIN prices p USING (area, delivery_date, hour)
GROUP BY g.area
"""

_VALUES_CTE = r""",
vals AS (
  SELECT area, 'DA' AS market, month(delivery_date) AS month, da_es AS value FROM prices WHERE da_es IS NOT NULL
  UNION ALL
  SELECT area, 'ID', month(delivery_date), id_avg_es FROM prices WHERE id_avg_es IS NOT NULL
)
"""

MONTHLY_BOX_STATS_SQL = "WITH " + PRICES_CTE + _VALUES_CTE + r""",
q AS (
  SELECT area, market, month, count(*) AS n,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM vals GROUP BY ALL
)
SELECT q.area, q.market, q.month::INTEGER AS month, q.n, q.q1, q.median, q.q3,
  min(v.value) FILTER (WHERE v.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
  max(v.value) FILTER (WHERE v.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
  count(*) FILTER (WHERE v.value < q.q1 - 1.5 * (q.q3 - q.q1) OR v.value > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN vals v USING (area, market, month)
GROUP BY q.area, q.market, q.month, q.n, q.q1, q.median, q.q3
"""

NEGATIVE_PRICE_COUNTS_SQL = "WITH " + PRICES_CTE + r""",
long AS (
  SELECT area, 'DA_ES' AS series, da_es AS v FROM prices
  UNION ALL SELECT area, 'DA_PT', da_pt FROM prices
  UNION ALL SELECT area, 'ID_ES', id_avg_es FROM prices
)
SELECT area, series, count(v) AS n, count(*) FILTER (WHERE v < 0) AS n_negative, count(*) FILTER (WHERE v = 0) AS n_zero
FROM long GROUP BY area, series
"""

_TOP_CTE = r""",
s AS (SELECT area, delivery_date, hour, da_es - id_avg_es AS spread FROM prices WHERE da_es IS NOT NULL AND id_avg_es IS NOT NULL),
top AS (
  SELECT area, 'largest' AS kind, row_number() OVER (PARTITION BY area ORDER BY spread DESC, delivery_date, hour)::INTEGER AS rank,
         delivery_date, hour, spread FROM s
  QUALIFY rank <= 12
  UNION ALL
  SELECT area, 'smallest', row_number() OVER (PARTITION BY area ORDER BY spread ASC, delivery_date, hour)::INTEGER AS rank,
         delivery_date, hour, spread FROM s
  QUALIFY rank <= 12
)
"""

TOP_SPREADS_SQL = "WITH " + PRICES_CTE + _TOP_CTE + " SELECT * FROM top"

EXTREME_SPREAD_DAYS_SQL = "WITH " + GRID_CTE + _TOP_CTE + r"""
SELECT area, delivery_date, hour, da_es, id_avg_es, spread, is_padded FROM market
SEMI JOIN (SELECT DISTINCT area, delivery_date FROM top) d USING (area, delivery_date)
"""

LOG_PRICE_TRANSFORMS_SQL = "WITH " + GRID_CTE + r"""
SELECT area, delivery_date, hour, da_es,
  CASE WHEN da_es = 0 THEN 0.0 ELSE ln(abs(da_es + 100) + 1e-10) END AS shifted_log,
  CASE WHEN da_es = 0 THEN 0.0 ELSE sign(da_es) * ln(abs(da_es) + 1e-10) END AS signed_log
FROM market WHERE da_es IS NOT NULL
"""

PRICE_GRID_ONEHOT_SQL = "WITH " + GRID_CTE + r""",
b AS (
  SELECT area, trunc(min(da_es))::DOUBLE AS grid_lo, trunc(max(da_es))::DOUBLE AS hi FROM market WHERE da_es IS NOT NULL GROUP BY area
)
SELECT area, delivery_date, hour, da_es, grid_lo, (hi + 1 - grid_lo)::INTEGER AS grid_size,
  least(greatest(ceil(da_es - grid_lo - 0.5), 0), hi - grid_lo)::INTEGER AS grid_index
FROM market JOIN b USING (area) WHERE da_es IS NOT NULL
"""

SPREAD_SIGN_BACKTEST_SQL = "WITH " + GRID_CTE + r""",
scored AS (
  SELECT a.area, a.delivery_date, a.spread AS y, b.spread AS f
  FROM market a JOIN market b ON a.area = b.area AND b.t = a.t - 24
  WHERE a.spread IS NOT NULL AND b.spread IS NOT NULL
),
daily AS (
  SELECT area, delivery_date, count(*) AS n_hours,
    sum(CASE WHEN f * y > 0 THEN abs(y) ELSE -abs(y) END) AS pnl,
    avg(CASE WHEN f * y > 0 THEN 1.0 ELSE 0.0 END) AS accuracy,
    sum(abs(y)) AS perfect
  FROM scored GROUP BY area, delivery_date
)
SELECT area, delivery_date, n_hours, pnl, accuracy,
  sum(pnl) OVER (PARTITION BY area ORDER BY delivery_date) AS cum_pnl,
  sum(perfect) OVER (PARTITION BY area ORDER BY delivery_date) AS cum_perfect
FROM daily
"""

EXPORT_PRICES_BY_YEAR_SQL = "WITH " + GRID_CTE + r"""
SELECT year(delivery_date)::INTEGER AS year, area, delivery_date, hour, da_es, id_avg_es, spread, is_padded FROM market
"""
