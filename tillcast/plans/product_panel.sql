-- Gap-filled product monthly panel with lags and prior-window rolling demand.
-- uses: product_monthly
WITH pm AS (
  SELECT product_name, month, sum(units_sold) AS units_sold, sum(revenue) AS revenue, sum(order_count) AS order_count
  FROM product_monthly GROUP BY 1, 2
), cat AS (SELECT product_name, min(product_category) AS product_category FROM product_monthly GROUP BY 1),
b AS (SELECT product_name, min(month) AS lo, max(month) AS hi FROM pm GROUP BY 1),
s AS (SELECT product_name, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM b),
d AS (
  SELECT s.product_name, s.month, cat.product_category, coalesce(pm.units_sold, 0.0) AS units_sold,
    coalesce(pm.revenue, 0.0) AS revenue, CAST(coalesce(pm.order_count, 0) AS BIGINT) AS order_count
  FROM s LEFT JOIN pm USING (product_name, month) JOIN cat USING (product_name)
)
SELECT product_name, month, product_category, units_sold, revenue, order_count,
  lag(units_sold, 1) OVER w AS units_lag_1, lag(units_sold, 2) OVER w AS units_lag_2,
  lag(units_sold, 3) OVER w AS units_lag_3, lag(units_sold, 6) OVER w AS units_lag_6,
  lag(revenue, 1) OVER w AS revenue_lag_1, lag(revenue, 3) OVER w AS revenue_lag_3, lag(revenue, 6) OVER w AS revenue_lag_6,
  lag(order_count, 1) OVER w AS orders_lag_1, lag(order_count, 3) OVER w AS orders_lag_3,
  CASE WHEN count(units_sold) OVER p3 = 3 THEN avg(units_sold) OVER p3 END AS rolling_mean_3,
  CASE WHEN count(units_sold) OVER p6 = 6 THEN avg(units_sold) OVER p6 END AS rolling_mean_6,
  CASE WHEN count(units_sold) OVER p3 = 3 THEN stddev_samp(units_sold) OVER p3 END AS rolling_std_3,
  CAST(year(month) AS INTEGER) AS year, CAST(month(month) AS INTEGER) AS month_num, CAST(quarter(month) AS INTEGER) AS quarter,
  sin(2 * pi() * month(month) / 12) AS month_sin, cos(2 * pi() * month(month) / 12) AS month_cos
FROM d
WINDOW w AS (PARTITION BY product_name ORDER BY month),
       p3 AS (PARTITION BY product_name ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
       p6 AS (PARTITION BY product_name ORDER BY month ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
