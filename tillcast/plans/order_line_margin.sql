-- Margin of each line against the product master's cost.
-- uses: clean_order_lines_multi, clean_products
WITH l AS (
  SELECT *, CASE WHEN product LIKE '[%]%' THEN substr(product, 2, position(']' IN product) - 2) END AS internal_reference
  FROM clean_order_lines_multi
)
SELECT order_reference, order_lines, l.internal_reference, quantity, subtotal, cost,
  subtotal - quantity * cost AS margin, (subtotal - quantity * cost) / nullif(subtotal, 0) AS margin_rate
FROM l LEFT JOIN clean_products p ON p.internal_reference = l.internal_reference
