-- Orders, distinct customers, distinct products and units per calendar month.
-- uses: clean_orders, clean_order_lines_multi, revenue_monthly
WITH o AS (
  SELECT order_reference, customer, last_day(CAST(order_date AS DATE)) AS month_end FROM clean_orders
), po AS (
  SELECT month_end, count(*) AS order_count, count(DISTINCT customer) AS active_customers FROM o GROUP BY 1
), pl AS (
  SELECT o.month_end, count(DISTINCT l.product_name) AS unique_products, sum(l.quantity) AS units
  FROM clean_order_lines_multi l JOIN o USING (order_reference) GROUP BY 1
)
SELECT s.month_end,
  CAST(coalesce(po.order_count, 0) AS BIGINT) AS order_count,
  CAST(coalesce(po.active_customers, 0) AS BIGINT) AS active_customers,
  CAST(coalesce(pl.unique_products, 0) AS BIGINT) AS unique_products,
  coalesce(pl.units, 0.0) AS units
FROM revenue_monthly s LEFT JOIN po USING (month_end) LEFT JOIN pl USING (month_end)
