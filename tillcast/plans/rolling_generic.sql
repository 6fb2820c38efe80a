-- Trailing 3 and 6 month revenue statistics per customer, partial windows allowed.
-- uses: customer_monthly
SELECT customer, month_end, revenue,
  avg(revenue) OVER w3 AS revenue_rolling_mean_3, stddev_samp(revenue) OVER w3 AS revenue_rolling_std_3,
  min(revenue) OVER w3 AS revenue_rolling_min_3, max(revenue) OVER w3 AS revenue_rolling_max_3,
  avg(revenue) OVER w6 AS revenue_rolling_mean_6, stddev_samp(revenue) OVER w6 AS revenue_rolling_std_6,
  min(revenue) OVER w6 AS revenue_rolling_min_6, max(revenue) OVER w6 AS revenue_rolling_max_6
FROM customer_monthly
WINDOW w3 AS (PARTITION BY customer ORDER BY month_end ROWS 2 PRECEDING),
       w6 AS (PARTITION BY customer ORDER BY month_end ROWS 5 PRECEDING)
