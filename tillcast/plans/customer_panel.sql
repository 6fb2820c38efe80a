-- Customer monthly panel with running, trailing, growth, recency and a 3-month-ahead label.
-- uses: customer_monthly
WITH p AS (
  SELECT customer, month_end, revenue, order_count,
    CAST(sum(order_count) OVER (PARTITION BY customer ORDER BY month_end ROWS UNBOUNDED PRECEDING) AS BIGINT) AS lifetime_orders,
    sum(revenue) OVER (PARTITION BY customer ORDER BY month_end ROWS UNBOUNDED PRECEDING) AS lifetime_revenue,
    sum(revenue) OVER (PARTITION BY customer ORDER BY month_end ROWS 2 PRECEDING) AS revenue_last_3m,
    sum(revenue) OVER (PARTITION BY customer ORDER BY month_end ROWS 5 PRECEDING) AS revenue_last_6m,
    avg(order_count) OVER (PARTITION BY customer ORDER BY month_end ROWS 2 PRECEDING) AS avg_orders_last_3m,
    coalesce(revenue / nullif(lag(revenue) OVER (PARTITION BY customer ORDER BY month_end), 0) - 1, 0.0) AS revenue_growth,
    coalesce(order_count / nullif(lag(order_count) OVER (PARTITION BY customer ORDER BY month_end), 0) - 1, 0.0) AS order_growth,
    CAST(order_count > 0 AS INTEGER) AS purchase,
    max(CASE WHEN order_count > 0 THEN month_end END) OVER (PARTITION BY customer ORDER BY month_end ROWS UNBOUNDED PRECEDING) AS last_purchase,
    min(month_end) OVER (PARTITION BY customer) AS first_month,
    CAST(coalesce((lead(CAST(order_count > 0 AS INTEGER), 1) OVER w + lead(CAST(order_count > 0 AS INTEGER), 2) OVER w + lead(CAST(order_count > 0 AS INTEGER), 3) OVER w) > 0, false) AS INTEGER) AS repeat_purchase
  FROM customer_monthly
  WINDOW w AS (PARTITION BY customer ORDER BY month_end)
)
SELECT customer, month_end, revenue, order_count, lifetime_orders, lifetime_revenue, revenue_last_3m,
  revenue_last_6m, avg_orders_last_3m, revenue_growth, order_growth, purchase, last_purchase,
  CAST(date_diff('day', last_purchase, month_end) AS BIGINT) AS recency,
  CAST(date_diff('day', first_month, month_end) AS BIGINT) AS customer_lifetime, repeat_purchase
FROM p
WHERE month_end <= CAST((SELECT max(month_end) FROM customer_monthly) - INTERVAL 3 MONTH AS DATE)
