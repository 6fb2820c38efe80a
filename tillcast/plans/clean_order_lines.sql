-- Literal line cleaning: one line per order_reference, then unusable rows dropped, then orders only.
-- uses: clean_orders
WITH l AS (
  SELECT order_lines, order_reference, order_lines_product AS product,
    order_lines_product_name AS product_name, order_lines_product_category AS product_category,
    order_lines_quantity AS quantity, order_lines_delivery_quantity AS delivery_quantity,
    order_lines_unit_price AS unit_price, order_lines_subtotal AS subtotal,
    order_lines_discount AS discount
  FROM order_rows
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY order_reference
    ORDER BY order_lines ASC NULLS FIRST, quantity ASC NULLS FIRST, subtotal ASC NULLS FIRST,
             product ASC NULLS FIRST, product_name ASC NULLS FIRST, product_category ASC NULLS FIRST,
             delivery_quantity ASC NULLS FIRST, unit_price ASC NULLS FIRST, discount ASC NULLS FIRST) AS rn
  FROM l
)
SELECT order_lines, order_reference, product, product_name, product_category, quantity,
  delivery_quantity, unit_price, subtotal, discount
FROM ranked
WHERE rn = 1 AND quantity IS NOT NULL AND order_reference IS NOT NULL AND product IS NOT NULL
  AND subtotal IS NOT NULL AND order_reference IN (SELECT order_reference FROM clean_orders)
