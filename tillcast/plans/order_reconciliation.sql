-- Untaxed amount of each order beside the sum of its lines.
-- uses: clean_orders, clean_order_lines_multi
WITH s AS (
  SELECT order_reference, count(*) AS n, sum(subtotal) AS amount FROM clean_order_lines_multi GROUP BY order_reference
), d AS (
  SELECT o.order_reference, untaxed_amount, coalesce(n, 0) AS line_count, coalesce(amount, 0) AS lines_amount,
    round(untaxed_amount - coalesce(amount, 0), 2) AS difference
  FROM clean_orders o LEFT JOIN s ON s.order_reference = o.order_reference
)
SELECT *, CASE WHEN untaxed_amount IS NULL THEN 'no_amount' WHEN difference = 0 THEN 'match'
  WHEN line_count = 0 THEN 'no_lines' ELSE 'mismatch' END AS outcome
FROM d
