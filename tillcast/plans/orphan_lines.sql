-- Line references matching no exported order, with line count and subtotal sum.
SELECT order_reference, count(*) AS line_rows, sum(order_lines_subtotal) AS subtotal_sum
FROM order_rows
WHERE order_reference IS NOT NULL
  AND order_reference NOT IN (SELECT order_reference FROM order_headers WHERE order_reference IS NOT NULL)
GROUP BY 1
