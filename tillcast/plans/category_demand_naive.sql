-- Sum of rule-based product predictions per category of the latest row.
-- uses: product_features
WITH l AS (
  SELECT product_name, product_category, greatest(rolling_mean_3, 0.0) AS base,
    row_number() OVER (PARTITION BY product_name ORDER BY month DESC) AS r
  FROM product_features
)
SELECT product_category AS category_name, sum(base) AS predicted_category_demand, count(*) AS active_products
FROM l WHERE r = 1 GROUP BY 1
