-- Final state of the deduplicating order stream: the cleaned orders.
-- uses: clean_orders
SELECT * FROM clean_orders
