-- Pairs of products found in one order.
-- uses: clean_order_lines_multi
WITH b AS (
  SELECT DISTINCT order_reference, product_name FROM clean_order_lines_multi WHERE product_name IS NOT NULL
), n AS (SELECT product_name, count(*) AS n FROM b GROUP BY product_name),
t AS (SELECT count(DISTINCT order_reference) AS t FROM b),
p AS (
  SELECT x.product_name AS product_a, y.product_name AS product_b, count(*) AS orders_together
  FROM b x JOIN b y ON x.order_reference = y.order_reference AND x.product_name < y.product_name GROUP BY 1, 2
)
SELECT product_a, product_b, orders_together, orders_together / t AS support, orders_together / na.n AS confidence_a_to_b,
  orders_together / nb.n AS confidence_b_to_a, orders_together * t / (na.n * nb.n) AS lift
FROM p JOIN n na ON na.product_name = product_a JOIN n nb ON nb.product_name = product_b, t
