-- Ten behaviour measures per customer at order grain.
-- uses: clean_orders, clean_order_lines_multi
WITH d AS (SELECT max(order_date) AS d FROM clean_orders),
u AS (SELECT order_reference, sum(quantity) AS units FROM clean_order_lines_multi GROUP BY 1),
o AS (
  SELECT o.order_reference, o.customer, o.order_date, o.total, coalesce(u.units, 0.0) AS units
  FROM clean_orders o LEFT JOIN u USING (order_reference) WHERE o.customer IS NOT NULL
), g AS (
  SELECT customer, floor((epoch_us(order_date) - epoch_us(lag(order_date) OVER (PARTITION BY customer ORDER BY order_date))) / 86400000000) AS gap FROM o
), gd AS (SELECT customer, avg(gap) AS avg_gap FROM g GROUP BY 1),
p AS (
  SELECT o.customer, count(DISTINCT l.product_name) AS up
  FROM o JOIN clean_order_lines_multi l USING (order_reference) GROUP BY 1
), a AS (
  SELECT customer, count(*) AS frequency, sum(total) AS monetary, min(order_date) AS first_ts,
    max(order_date) AS last_ts, sum(units) AS total_units,
    count(DISTINCT date_trunc('month', order_date)) AS months_active
  FROM o GROUP BY 1
)
SELECT a.customer, CAST(frequency AS BIGINT) AS frequency, monetary,
  CAST(floor((epoch_us(d.d) - epoch_us(last_ts)) / 86400000000) AS BIGINT) AS recency,
  monetary / frequency AS avg_order_value, total_units, total_units / frequency AS avg_units_per_order,
  CAST(coalesce(p.up, 0) AS BIGINT) AS unique_products,
  CAST(floor((epoch_us(last_ts) - epoch_us(first_ts)) / 86400000000) AS BIGINT) AS customer_lifetime,
  CAST(months_active AS BIGINT) AS months_active, coalesce(gd.avg_gap, 0.0) AS avg_days_between
FROM a CROSS JOIN d LEFT JOIN p USING (customer) LEFT JOIN gd USING (customer)
