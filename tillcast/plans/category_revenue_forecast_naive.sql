-- Per category revenue series (gap-filled), then a 6-step rule forecast per series.
-- uses: clean_orders, clean_order_lines_multi
WITH RECURSIVE l AS (
  SELECT l.product_category, last_day(CAST(o.order_date AS DATE)) AS month_end, l.subtotal
  FROM clean_order_lines_multi l JOIN clean_orders o USING (order_reference)
  WHERE l.product_category IS NOT NULL
), f AS (
  SELECT product_category, month_end, sum(subtotal) AS revenue FROM l GROUP BY 1, 2
), b AS (
  SELECT product_category, min(month_end) AS lo, max(month_end) AS hi FROM f GROUP BY 1
), spine AS (
  SELECT product_category, last_day(CAST(unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH)) AS DATE)) AS month_end FROM b
), series AS (
  SELECT s.product_category, s.month_end, coalesce(f.revenue, 0.0) AS revenue
  FROM spine s LEFT JOIN f USING (product_category, month_end)
), init AS (
  SELECT product_category, max(month_end) AS m, list(revenue ORDER BY month_end) AS vals FROM series GROUP BY 1
), r(product_category, step, m, vals, pred) AS (
  SELECT product_category, 0, m, vals, CAST(NULL AS DOUBLE) FROM init
  UNION ALL
  SELECT product_category, step + 1, last_day(m + INTERVAL 1 MONTH),
    list_append(vals, greatest(0.0, list_avg(vals[-3:]))), greatest(0.0, list_avg(vals[-3:]))
  FROM r WHERE step < 6
)
SELECT product_category, strftime(m, '%Y-%m') AS forecast_month, CAST(step AS INTEGER) AS horizon_step,
  pred AS predicted_revenue
FROM r WHERE step > 0
