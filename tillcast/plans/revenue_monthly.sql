-- Revenue per calendar month between the first and last order month; empty months 0.0.
-- uses: clean_orders
WITH b AS (
  SELECT date_trunc('month', min(order_date)) AS lo, date_trunc('month', max(order_date)) AS hi FROM clean_orders
), spine AS (
  SELECT last_day(CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE)) AS month_end FROM b
), f AS (
  SELECT last_day(CAST(order_date AS DATE)) AS month_end, sum(total) AS revenue FROM clean_orders GROUP BY 1
)
SELECT s.month_end, coalesce(f.revenue, 0.0) AS revenue FROM spine s LEFT JOIN f USING (month_end)
