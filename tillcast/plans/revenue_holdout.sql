-- The three latest feature months are the test set.
-- uses: revenue_features
SELECT month_end, CASE WHEN row_number() OVER (ORDER BY month_end DESC) <= 3 THEN 'test' ELSE 'train' END AS split
FROM revenue_features
