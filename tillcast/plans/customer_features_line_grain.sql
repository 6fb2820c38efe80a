-- Ten behaviour measures per customer over the joined line-grain frame.
-- uses: clean_orders, clean_order_lines_multi
WITH j AS (
  SELECT l.order_reference, l.quantity, l.product_name, o.customer, o.order_date, o.total
  FROM clean_order_lines_multi l JOIN clean_orders o USING (order_reference)
), d AS (SELECT max(order_date) AS d FROM j),
c AS (SELECT * FROM j WHERE customer IS NOT NULL),
g AS (
  SELECT customer, floor((epoch_us(order_date) - epoch_us(lag(order_date) OVER (PARTITION BY customer ORDER BY order_date))) / 86400000000) AS gap FROM c
), gd AS (SELECT customer, avg(gap) AS avg_gap FROM g GROUP BY 1),
a AS (
  SELECT customer, count(DISTINCT order_reference) AS frequency, sum(total) AS monetary,
    min(order_date) AS first_ts, max(order_date) AS last_ts, sum(quantity) AS total_units,
    count(DISTINCT product_name) AS up, count(DISTINCT date_trunc('month', order_date)) AS months_active
  FROM c GROUP BY 1
)
SELECT a.customer, CAST(frequency AS BIGINT) AS frequency, monetary,
  CAST(floor((epoch_us(d.d) - epoch_us(last_ts)) / 86400000000) AS BIGINT) AS recency,
  monetary / frequency AS avg_order_value, total_units, total_units / frequency AS avg_units_per_order,
  CAST(up AS BIGINT) AS unique_products,
  CAST(floor((epoch_us(last_ts) - epoch_us(first_ts)) / 86400000000) AS BIGINT) AS customer_lifetime,
  CAST(months_active AS BIGINT) AS months_active, coalesce(gd.avg_gap, 0.0) AS avg_days_between
FROM a CROSS JOIN d LEFT JOIN gd USING (customer)
