-- Cleaned orders as read back from their JSON records.
-- uses: clean_orders
SELECT * FROM clean_orders
