-- Counts, date range and distinct customers and products of the cleaned data.
-- uses: clean_orders, clean_order_lines_multi
SELECT (SELECT count(*) FROM clean_orders) AS total_orders,
  (SELECT count(*) FROM clean_order_lines_multi) AS total_order_lines,
  (SELECT min(order_date) FROM clean_orders) AS start_date,
  (SELECT max(order_date) FROM clean_orders) AS end_date,
  (SELECT count(DISTINCT customer) FROM clean_orders) AS unique_customers,
  (SELECT count(DISTINCT product_name) FROM clean_order_lines_multi) AS unique_products
