-- Last 15 percent of product rows in product-then-month order are the test set.
-- uses: product_features
WITH r AS (SELECT product_name, month, row_number() OVER (ORDER BY product_name, month) - 1 AS pos, count(*) OVER () AS n FROM product_features)
SELECT product_name, month, CASE WHEN pos >= n - greatest(1, CAST(floor(0.15 * n) AS BIGINT)) THEN 'test' ELSE 'train' END AS split FROM r
