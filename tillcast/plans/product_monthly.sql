-- Units, revenue and distinct orders per product, category and month of sale.
-- uses: clean_orders, clean_order_lines_multi
SELECT l.product_name, l.product_category, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
  sum(l.quantity) AS units_sold, sum(l.subtotal) AS revenue, count(DISTINCT l.order_reference) AS order_count
FROM clean_order_lines_multi l JOIN clean_orders o USING (order_reference)
WHERE l.product_name IS NOT NULL AND l.product_category IS NOT NULL
GROUP BY 1, 2, 3
