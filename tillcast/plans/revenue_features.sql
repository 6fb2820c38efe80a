-- Monthly revenue feature frame; months with any null feature dropped.
-- uses: revenue_monthly, business_metrics_monthly
WITH m AS (
  SELECT r.month_end, r.revenue, b.order_count, b.active_customers, b.unique_products, b.units
  FROM revenue_monthly r JOIN business_metrics_monthly b USING (month_end)
), f AS (
  SELECT month_end, revenue,
    CAST(month(month_end) AS INTEGER) AS month, CAST(quarter(month_end) AS INTEGER) AS quarter,
    CAST(year(month_end) AS INTEGER) AS year,
    sin(2 * pi() * month(month_end) / 12) AS month_sin, cos(2 * pi() * month(month_end) / 12) AS month_cos,
    lag(revenue, 1) OVER w AS revenue_lag_1, lag(revenue, 2) OVER w AS revenue_lag_2,
    lag(revenue, 3) OVER w AS revenue_lag_3, lag(revenue, 6) OVER w AS revenue_lag_6,
    CASE WHEN count(revenue) OVER w3 = 3 THEN avg(revenue) OVER w3 END AS rolling_mean_3,
    CASE WHEN count(revenue) OVER w6 = 6 THEN avg(revenue) OVER w6 END AS rolling_mean_6,
    CASE WHEN count(revenue) OVER w3 = 3 THEN stddev_samp(revenue) OVER w3 END AS rolling_std_3,
    lag(order_count, 1) OVER w AS order_count_lag_1, lag(active_customers, 1) OVER w AS active_customers_lag_1,
    lag(unique_products, 1) OVER w AS unique_products_lag_1, lag(units, 1) OVER w AS units_lag_1,
    lag(revenue, 1) OVER w / nullif(lag(order_count, 1) OVER w, 0) AS avg_order_value_lag_1,
    lag(order_count, 3) OVER w AS order_count_lag_3, lag(active_customers, 3) OVER w AS active_customers_lag_3,
    lag(unique_products, 3) OVER w AS unique_products_lag_3, lag(units, 3) OVER w AS units_lag_3,
    lag(revenue, 3) OVER w / nullif(lag(order_count, 3) OVER w, 0) AS avg_order_value_lag_3,
    lag(order_count, 6) OVER w AS order_count_lag_6, lag(active_customers, 6) OVER w AS active_customers_lag_6,
    lag(unique_products, 6) OVER w AS unique_products_lag_6, lag(units, 6) OVER w AS units_lag_6,
    lag(revenue, 6) OVER w / nullif(lag(order_count, 6) OVER w, 0) AS avg_order_value_lag_6
  FROM m
  WINDOW w AS (ORDER BY month_end),
         w3 AS (ORDER BY month_end ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
         w6 AS (ORDER BY month_end ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
)
SELECT * FROM f WHERE COLUMNS(*) IS NOT NULL
