"""Reference SQL (DuckDB dialect) for the forecast evaluation jobs, used by the tests.

``fa`` pairs the latest submission of each key with its realised value from the
hourly market grid; ``sc`` keeps pairs with both values and ``pp`` the point
pairs among them.
"""

from voltframe.plans.prices_sql import GRID_CTE

PAIRS_CTE = GRID_CTE + r""",
latest AS (
  SELECT model, area, target, delivery_date, step, quantile, f, scale FROM forecast_submissions
  QUALIFY row_number() OVER (PARTITION BY model, area, target, delivery_date, step, quantile
                             ORDER BY issued_at DESC, forecast_id DESC) = 1
),
actuals AS (
  SELECT area, delivery_date, hour, 'DA' AS target, da_es AS y FROM market
  UNION ALL SELECT area, delivery_date, hour, 'ID', id_avg_es FROM market
  UNION ALL SELECT area, delivery_date, hour, 'Diff', spread FROM market
),
fa AS (
  SELECT l.model, l.area, l.target, l.delivery_date, l.step, l.quantile, l.f, l.scale, a.y
  FROM latest l LEFT JOIN actuals a
    ON a.area = l.area AND a.delivery_date = l.delivery_date AND a.hour = l.step + 1 AND a.target = l.target
),
sc AS (SELECT * FROM fa WHERE f IS NOT NULL AND y IS NOT NULL),
pp AS (SELECT * FROM sc WHERE quantile IS NULL OR quantile = 0.5),
qp AS (SELECT * FROM sc WHERE quantile IS NOT NULL),
pph AS (
  SELECT * FROM pp
  QUALIFY row_number() OVER (PARTITION BY model, area, target, delivery_date, step ORDER BY quantile NULLS FIRST) = 1
)
"""

FORECAST_ACTUALS_SQL = "WITH " + PAIRS_CTE + " SELECT * FROM fa"

ERROR_METRICS_SQL = "WITH " + PAIRS_CTE + r"""
SELECT model, area, target, count(*) AS n, avg((y - f) * (y - f)) AS mse, sqrt(avg((y - f) * (y - f))) AS rmse,
  avg(abs(y - f)) AS mae
FROM pp GROUP BY ALL
"""

SIGN_ACCURACY_SQL = "WITH " + PAIRS_CTE + r"""
SELECT model, area, target, count(*) AS n, avg(CASE WHEN f * y > 0 THEN 1.0 ELSE 0.0 END) AS accuracy
FROM pp GROUP BY ALL
"""

HIT_MISS_PROFILE_SQL = "WITH " + PAIRS_CTE + r""",
g AS (SELECT DISTINCT model, area, target FROM pp),
o AS (SELECT * FROM g, (VALUES ('hit'), ('miss')) v(outcome)),
lab AS (SELECT *, CASE WHEN f * y > 0 THEN 'hit' ELSE 'miss' END AS outcome FROM pp)
SELECT o.model, o.area, o.target, o.outcome, count(lab.y) AS n,
  avg(abs(lab.y - lab.f)) AS mean_abs_error, avg(abs(lab.y)) AS mean_abs_y, stddev_pop(abs(lab.y)) AS std_abs_y
FROM o LEFT JOIN lab USING (model, area, target, outcome)
GROUP BY ALL
"""

TRADING_REVENUE_SQL = "WITH " + PAIRS_CTE + r""",
r AS (
  SELECT model, area, target,
    sum(CASE WHEN f * y > 0 THEN abs(y) ELSE -abs(y) END) AS shorting,
    sum(sign(f * y) * abs(y)) AS directional,
    sum(sign(f * y) * y) AS signed_actual,
    sum(sign(f * y) * abs(f)) AS forecast_sized
  FROM pp GROUP BY ALL
)
SELECT model, area, target, 'shorting' AS rule, shorting AS revenue FROM r
UNION ALL SELECT model, area, target, 'directional', directional FROM r
UNION ALL SELECT model, area, target, 'signed_actual', signed_actual FROM r
UNION ALL SELECT model, area, target, 'forecast_sized', forecast_sized FROM r
"""

PINBALL_LOSS_SQL = "WITH " + PAIRS_CTE + r""",
per_q AS (
  SELECT model, area, target, quantile, avg(greatest(quantile * (y - f), (quantile - 1) * (y - f))) AS loss
  FROM qp GROUP BY ALL
)
SELECT model, area, target, sum(loss) AS loss FROM per_q GROUP BY ALL
"""

GAUSSIAN_NLL_SQL = "WITH " + PAIRS_CTE + r"""
SELECT model, area, target, count(*) AS n,
  avg(0.5 * (ln(2 * pi()) + ln(scale * scale) + (y - f) * (y - f) / (scale * scale))) AS nll
FROM sc WHERE scale IS NOT NULL GROUP BY ALL
"""

_SAMPLES_CTE = r""",
per_q AS (
  SELECT model, area, target, delivery_date, quantile,
    avg(greatest(quantile * (y - f), (quantile - 1) * (y - f))) AS loss,
    avg(CASE WHEN quantile = 0.5 THEN abs(y - f) END) AS mae
  FROM qp GROUP BY ALL
),
per_day AS (
  SELECT model, area, target, delivery_date, max(mae) AS mae_median, sum(loss) AS pinball FROM per_q GROUP BY ALL
),
samples AS (
  SELECT *, avg(mae_median) OVER (PARTITION BY model, area, target) AS mean_mae_median FROM per_day
)
"""

SAMPLE_SCORES_SQL = "WITH " + PAIRS_CTE + _SAMPLES_CTE + " SELECT * FROM samples"

BEST_WORST_FORECAST_SQL = "WITH " + PAIRS_CTE + _SAMPLES_CTE + r""",
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY model, area, target ORDER BY mae_median ASC, delivery_date) AS rb,
    row_number() OVER (PARTITION BY model, area, target ORDER BY mae_median DESC, delivery_date) AS rw
  FROM samples WHERE mae_median IS NOT NULL
)
SELECT model, area, target, 'best' AS kind, delivery_date, mae_median, pinball FROM ranked WHERE rb = 1
UNION ALL
SELECT model, area, target, 'worst', delivery_date, mae_median, pinball FROM ranked WHERE rw = 1
"""

INTERVAL_COVERAGE_SQL = "WITH " + PAIRS_CTE + r""",
steps AS (
  SELECT model, area, target, delivery_date, step,
    max(CASE WHEN quantile = 0.2 THEN f END) AS lo, max(CASE WHEN quantile = 0.8 THEN f END) AS hi, max(y) AS y
  FROM fa WHERE quantile IS NOT NULL GROUP BY ALL
)
SELECT model, area, target, delivery_date,
  count(*) FILTER (WHERE lo IS NOT NULL AND hi IS NOT NULL AND y IS NOT NULL) AS n_steps,
  (count(*) FILTER (WHERE lo IS NOT NULL AND hi IS NOT NULL AND y IS NOT NULL AND lo <= y AND y <= hi))::DOUBLE
    / nullif(count(*) FILTER (WHERE lo IS NOT NULL AND hi IS NOT NULL AND y IS NOT NULL), 0) AS coverage
FROM steps GROUP BY ALL
"""

QUANTILE_SIGN_ACCURACY_SQL = "WITH " + PAIRS_CTE + r""",
steps AS (SELECT model, area, target, delivery_date, step, avg(f) AS m, max(y) AS y FROM qp GROUP BY ALL)
SELECT model, area, target, count(*) AS n_steps, 100.0 * avg(CASE WHEN sign(m) = sign(y) THEN 1.0 ELSE 0.0 END) AS pct
FROM steps GROUP BY ALL
"""

QUANTILE_CUMULATIVE_PROFIT_SQL = "WITH " + PAIRS_CTE + r""",
daily AS (
  SELECT model, area, target, delivery_date, sum(CASE WHEN f * y > 0 THEN abs(y) ELSE -abs(y) END) AS profit
  FROM qp GROUP BY ALL
)
SELECT *, sum(profit) OVER (PARTITION BY model, area, target ORDER BY delivery_date) AS cum_profit FROM daily
"""

_COMBINED_CTE = r""",
g AS (SELECT * FROM fa WHERE scale IS NOT NULL AND f IS NOT NULL),
combined AS (
  SELECT d.model, d.area, d.delivery_date, d.step, d.f - i.f AS f, sqrt(d.scale * d.scale + i.scale * i.scale) AS scale, m.spread AS y
  FROM g d JOIN g i ON d.model = i.model AND d.area = i.area AND d.delivery_date = i.delivery_date AND d.step = i.step
    AND d.target = 'DA' AND i.target = 'ID'
  LEFT JOIN market m ON m.area = d.area AND m.delivery_date = d.delivery_date AND m.hour = d.step + 1
)
"""

COMBINE_SPREAD_FORECAST_SQL = "WITH " + PAIRS_CTE + _COMBINED_CTE + " SELECT * FROM combined"

CONFIDENCE_BAND_SQL = "WITH " + PAIRS_CTE + r""",
b AS (SELECT *, f - 1.96 * scale AS lower, f + 1.96 * scale AS upper FROM fa WHERE f IS NOT NULL AND scale IS NOT NULL)
SELECT model, area, target, delivery_date, step, lower, upper,
  least(min(lower) OVER g, min(y) OVER g) AS range_low,
  greatest(max(upper) OVER g, max(y) OVER g) AS range_high
FROM b WINDOW g AS (PARTITION BY model, area, target)
"""

CUMULATIVE_PNL_SQL = "WITH " + PAIRS_CTE + r"""
SELECT model, area, target, delivery_date, step, CASE WHEN f * y > 0 THEN abs(y) ELSE -abs(y) END AS pnl,
  sum(CASE WHEN f * y > 0 THEN abs(y) ELSE -abs(y) END) OVER w AS cum_pnl,
  sum(abs(y)) OVER w AS cum_perfect
FROM pph WINDOW w AS (PARTITION BY model, area, target ORDER BY delivery_date, step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

BEST_PERIOD_SQL = "WITH " + PAIRS_CTE + r""",
pos AS (
  SELECT *, (row_number() OVER (PARTITION BY model, area, target ORDER BY delivery_date, step) - 1)::BIGINT AS p,
    (y - f) * (y - f) AS se
  FROM pph
),
win AS (
  SELECT model, area, target, p, delivery_date, step,
    count(*) OVER w AS n, sum(se) OVER w AS sse
  FROM pos WINDOW w AS (PARTITION BY model, area, target ORDER BY p ROWS BETWEEN CURRENT ROW AND 23 FOLLOWING)
)
SELECT model, area, target, p AS start_pos, p + 24 AS end_pos, delivery_date AS start_date, step AS start_step,
  sqrt(sse / 24) AS rmse
FROM win WHERE n = 24
QUALIFY row_number() OVER (PARTITION BY model, area, target ORDER BY sqrt(sse / 24), p) = 1
"""

BEST_JOINT_PERIOD_SQL = "WITH " + PAIRS_CTE + r""",
hrs AS (
  SELECT model, area, delivery_date, step,
    max(CASE WHEN target = 'DA' THEN (y - f) * (y - f) END) AS se_da,
    max(CASE WHEN target = 'ID' THEN (y - f) * (y - f) END) AS se_id
  FROM pph WHERE target IN ('DA', 'ID') GROUP BY ALL
  HAVING se_da IS NOT NULL AND se_id IS NOT NULL
),
pos AS (SELECT *, (row_number() OVER (PARTITION BY model, area ORDER BY delivery_date, step) - 1)::BIGINT AS p FROM hrs),
win AS (
  SELECT model, area, p, delivery_date, step, count(*) OVER w AS n, sum(se_da) OVER w AS sda, sum(se_id) OVER w AS sid
  FROM pos WINDOW w AS (PARTITION BY model, area ORDER BY p ROWS BETWEEN CURRENT ROW AND 23 FOLLOWING)
)
SELECT model, area, p AS start_pos, p + 24 AS end_pos, delivery_date AS start_date, step AS start_step,
  sqrt(sda / 24 + sid / 24) AS score
FROM win WHERE n = 24
QUALIFY row_number() OVER (PARTITION BY model, area ORDER BY sqrt(sda / 24 + sid / 24), p) = 1
"""

STITCH_HORIZONS_SQL = "WITH " + PAIRS_CTE + r""",
pt AS (
  SELECT * FROM fa WHERE quantile IS NULL OR quantile = 0.5
  QUALIFY row_number() OVER (PARTITION BY model, area, target, delivery_date, step ORDER BY quantile NULLS FIRST) = 1
),
ranked_days AS (
  SELECT model, area, target, delivery_date,
    row_number() OVER (PARTITION BY model, area, target ORDER BY delivery_date) - 1 AS r
  FROM (SELECT DISTINCT model, area, target, delivery_date FROM pt)
)
SELECT model, area, target, (r * 24 + step)::BIGINT AS position, delivery_date, step, f, y
FROM pt JOIN ranked_days USING (model, area, target, delivery_date)
WHERE r * 24 + step < 720
"""

FORECAST_ARRAYS_SQL = "WITH " + PAIRS_CTE + r""",
per_day AS (
  SELECT model, area, target, delivery_date, quantile, map_from_entries(list({'k': step, 'v': f})) AS m
  FROM latest GROUP BY ALL
)
SELECT model, area, target, delivery_date, quantile, list_transform(range(0, 24), lambda i: m[i::INTEGER]) AS f_values
FROM per_day
"""

STRATEGY_SCORECARD_SQL = "WITH " + PAIRS_CTE + _COMBINED_CTE + r""",
allp AS (
  SELECT model, area, target AS strategy, f, y FROM pp
  UNION ALL SELECT model, area, 'DA-ID', f, y FROM combined WHERE y IS NOT NULL
)
SELECT model, area, strategy, count(*) AS n, sqrt(avg((y - f) * (y - f))) AS rmse, avg(abs(y - f)) AS mae,
  avg(CASE WHEN f * y > 0 THEN 1.0 ELSE 0.0 END) AS accuracy,
  avg(CASE WHEN f * y > 0 THEN abs(y - f) END) AS mean_abs_error_hit,
  avg(CASE WHEN NOT (f * y > 0) THEN abs(y - f) END) AS mean_abs_error_miss,
  sum(CASE WHEN f * y > 0 THEN abs(y) ELSE -abs(y) END) AS revenue
FROM allp GROUP BY ALL
"""

SCORE_FORECAST_SUBMISSIONS_SQL = "WITH " + PAIRS_CTE + r"""
SELECT model, area, target, count(*) AS n, sqrt(avg((y - f) * (y - f))) AS rmse, avg(abs(y - f)) AS mae,
  avg(CASE WHEN f * y > 0 THEN 1.0 ELSE 0.0 END) AS sign_accuracy,
  sum(CASE WHEN f * y > 0 THEN abs(y) ELSE -abs(y) END) AS revenue
FROM pp GROUP BY ALL
"""

FORECAST_SUBMISSION_CONFLICTS_SQL = r"""
WITH ranked AS (
  SELECT *, count(*) OVER v AS n,
    row_number() OVER (v ORDER BY issued_at, forecast_id) AS r,
  FROM forecast_submissions
  WINDOW v AS (PARTITION BY model, area, zone, target, delivery_date, step, quantile)
),
moved AS (
  SELECT a.*, b.f AS last_f, b.issued_at AS last_at
  FROM ranked a JOIN ranked b
    ON (a.model, a.area, a.zone, a.target, a.delivery_date, a.step) = (b.model, b.area, b.zone, b.target, b.delivery_date, b.step)
    AND a.quantile IS NOT DISTINCT FROM b.quantile AND a.r = 1 AND b.r = b.n AND a.n > 1
)
SELECT model, area, zone, delivery_date, count(*) AS n_resubmitted,
  count(*) FILTER (WHERE f IS DISTINCT FROM last_f) AS n_changed,
  avg(abs(last_f - f)) AS mean_abs_move, max(abs(last_f - f)) AS max_abs_move,
  min(issued_at) AS first_issued_at, max(last_at) AS last_issued_at
FROM moved GROUP BY ALL
"""
