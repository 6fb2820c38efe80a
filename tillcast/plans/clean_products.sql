-- Product master: earliest row per reference in each export, full outer join on the reference.
WITH p AS (
  SELECT product_internal_reference AS internal_reference, product_name AS name,
    product_cost AS cost, product_sales_price AS sales_price,
    product_product_category AS product_category, product_active AS active,
    row_number() OVER (PARTITION BY product_internal_reference ORDER BY pos) AS rn
  FROM (SELECT *, row_number() OVER () AS pos FROM product_export)
), t AS (
  SELECT *, row_number() OVER (PARTITION BY internal_reference ORDER BY pos) AS rn
  FROM (SELECT *, row_number() OVER () AS pos FROM product_templates)
), p1 AS (
  SELECT * FROM p WHERE rn = 1 AND internal_reference IS NOT NULL AND name IS NOT NULL
    AND cost IS NOT NULL AND sales_price IS NOT NULL
), t1 AS (
  SELECT * FROM t WHERE rn = 1 AND internal_reference IS NOT NULL AND product_category IS NOT NULL
    AND name IS NOT NULL AND sales_price IS NOT NULL AND cost IS NOT NULL
)
SELECT coalesce(p1.internal_reference, t1.internal_reference) AS internal_reference,
  p1.name, p1.cost, p1.sales_price, p1.product_category, p1.active, t1.product_type, t1.unit
FROM p1 FULL OUTER JOIN t1 ON p1.internal_reference = t1.internal_reference
