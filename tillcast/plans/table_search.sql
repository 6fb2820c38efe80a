-- Cleaned orders containing the search text 'GmbH', ignoring case.
-- uses: clean_orders
SELECT * FROM clean_orders
WHERE coalesce(contains(lower(order_reference), 'gmbh'), false)
   OR coalesce(contains(lower(customer), 'gmbh'), false)
   OR coalesce(contains(lower(status), 'gmbh'), false)
   OR coalesce(contains(strftime(order_date, '%Y-%m-%d %H:%M:%S'), 'gmbh'), false)
