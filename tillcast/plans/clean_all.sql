-- Row counts of the four cleaned tables.
-- uses: clean_orders, clean_order_lines_multi, clean_customers, clean_products
SELECT 'orders' AS table_name, count(*) AS row_count FROM clean_orders
UNION ALL SELECT 'order_lines', count(*) FROM clean_order_lines_multi
UNION ALL SELECT 'customers', count(*) FROM clean_customers
UNION ALL SELECT 'products', count(*) FROM clean_products
