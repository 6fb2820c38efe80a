-- Integer codes of product_type and unit by sorted distinct text, null as 'nan'.
-- uses: clean_products
WITH t AS (SELECT internal_reference, coalesce(product_type, 'nan') AS pt, coalesce(unit, 'nan') AS u FROM clean_products),
pt AS (SELECT pt, CAST(row_number() OVER (ORDER BY pt) - 1 AS INTEGER) AS c FROM (SELECT DISTINCT pt FROM t)),
u AS (SELECT u, CAST(row_number() OVER (ORDER BY u) - 1 AS INTEGER) AS c FROM (SELECT DISTINCT u FROM t))
SELECT t.internal_reference, pt.c AS product_type_code, u.c AS unit_code FROM t JOIN pt USING (pt) JOIN u USING (u)
