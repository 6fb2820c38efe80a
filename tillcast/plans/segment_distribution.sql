-- Customers per segment, null segment as Unassigned.
-- uses: customer_360_rules
SELECT coalesce(segment, 'Unassigned') AS segment, count(*) AS customers FROM customer_360_rules GROUP BY 1
