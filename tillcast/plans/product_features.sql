-- Model-ready product rows: id before filtering, >= 50 units, no nulls.
-- uses: product_panel
WITH ids AS (SELECT product_name, CAST(row_number() OVER (ORDER BY product_name) - 1 AS INTEGER) AS product_id FROM (SELECT DISTINCT product_name FROM product_panel)),
keep AS (SELECT product_name FROM product_panel GROUP BY 1 HAVING sum(units_sold) >= 50)
SELECT p.product_name, p.month, ids.product_id, p.product_category, p.units_sold, p.revenue, p.order_count,
  p.units_lag_1, p.units_lag_2, p.units_lag_3, p.units_lag_6, p.revenue_lag_1, p.revenue_lag_3, p.revenue_lag_6,
  p.orders_lag_1, p.orders_lag_3, p.rolling_mean_3, p.rolling_mean_6, p.rolling_std_3,
  p.year, p.month_num, p.quarter, p.month_sin, p.month_cos
FROM product_panel p JOIN ids USING (product_name)
WHERE p.product_name IN (SELECT product_name FROM keep)
  AND p.units_lag_6 IS NOT NULL AND p.revenue_lag_6 IS NOT NULL AND p.orders_lag_3 IS NOT NULL
  AND p.rolling_mean_3 IS NOT NULL AND p.rolling_mean_6 IS NOT NULL AND p.rolling_std_3 IS NOT NULL
  AND p.units_lag_1 IS NOT NULL AND p.units_lag_2 IS NOT NULL AND p.units_lag_3 IS NOT NULL
  AND p.revenue_lag_1 IS NOT NULL AND p.revenue_lag_3 IS NOT NULL AND p.orders_lag_1 IS NOT NULL
