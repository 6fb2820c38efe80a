-- Total rule-based demand, top product and number of products.
-- uses: product_features
WITH l AS (
  SELECT product_name, greatest(rolling_mean_3, 0.0) AS base,
    row_number() OVER (PARTITION BY product_name ORDER BY month DESC) AS r
  FROM product_features
), b AS (SELECT * FROM l WHERE r = 1)
SELECT sum(base) AS total_demand,
  (SELECT product_name FROM b ORDER BY base DESC, product_name LIMIT 1) AS top_product,
  count(*) AS products
FROM b
