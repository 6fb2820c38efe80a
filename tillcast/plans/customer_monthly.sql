-- Customer x month revenue and orders from first to last purchase month.
-- uses: clean_orders
WITH o AS (SELECT customer, order_reference, total, last_day(CAST(order_date AS DATE)) AS month_end FROM clean_orders WHERE customer IS NOT NULL),
f AS (SELECT customer, month_end, sum(total) AS revenue, count(DISTINCT order_reference) AS order_count FROM o GROUP BY 1, 2),
b AS (SELECT customer, min(month_end) AS lo, max(month_end) AS hi FROM f GROUP BY 1),
s AS (SELECT customer, last_day(CAST(unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH)) AS DATE)) AS month_end FROM b)
SELECT s.customer, s.month_end, coalesce(f.revenue, 0.0) AS revenue, CAST(coalesce(f.order_count, 0) AS BIGINT) AS order_count
FROM s LEFT JOIN f USING (customer, month_end)
