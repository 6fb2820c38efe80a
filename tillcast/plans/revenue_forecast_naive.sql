-- Recursive 12-month forecast: each month = max(0, mean of the last three values), appended.
-- uses: revenue_features
WITH RECURSIVE init AS (
  SELECT max(month_end) AS m, list(revenue ORDER BY month_end) AS vals FROM revenue_features
), r(step, m, vals, pred) AS (
  SELECT 0, m, vals, CAST(NULL AS DOUBLE) FROM init
  UNION ALL
  SELECT step + 1, last_day(m + INTERVAL 1 MONTH),
    list_append(vals, greatest(0.0, list_avg(vals[-3:]))), greatest(0.0, list_avg(vals[-3:]))
  FROM r WHERE step < 12
)
SELECT strftime(m, '%Y-%m') AS forecast_month, CAST(step AS INTEGER) AS horizon_step, pred AS predicted_revenue
FROM r WHERE step > 0
