-- Products ranked by total units with the fastest and slowest tenth flagged.
-- uses: product_monthly
WITH t AS (SELECT product_name, sum(units_sold) AS total_units FROM product_monthly GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY total_units DESC, product_name) AS units_rank, count(*) OVER () AS n FROM t)
SELECT product_name, total_units, CAST(units_rank AS BIGINT) AS units_rank,
  CASE WHEN units_rank <= ceil(0.1 * n) THEN 'fast' WHEN units_rank > n - ceil(0.1 * n) THEN 'slow' ELSE 'regular' END AS mover
FROM r
