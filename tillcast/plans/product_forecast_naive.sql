-- Latest prior-3-month mean per product, decayed 2 percent per step over four steps.
-- uses: product_features
WITH l AS (
  SELECT product_name, product_id, greatest(rolling_mean_3, 0.0) AS base,
    row_number() OVER (PARTITION BY product_name ORDER BY month DESC) AS r
  FROM product_features
)
SELECT product_name, product_id, CAST(s.step AS INTEGER) AS horizon_step, base * (1 - 0.02 * s.step) AS predicted_demand
FROM l, (VALUES (1), (2), (3), (4)) s(step) WHERE r = 1
