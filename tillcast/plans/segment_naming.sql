-- Frequency-band clusters named by mean frequency x mean log monetary.
-- uses: customer_features
WITH a AS (
  SELECT customer, frequency,
    CAST(CASE WHEN frequency <= 1 THEN 0 WHEN frequency <= 3 THEN 1 WHEN frequency <= 9 THEN 2 ELSE 3 END AS INTEGER) AS cluster,
    CASE WHEN monetary > -1 THEN ln(1 + monetary) END AS lm
  FROM customer_features
), s AS (SELECT cluster, avg(frequency) * avg(lm) AS score FROM a GROUP BY 1),
r AS (SELECT cluster, row_number() OVER (ORDER BY score DESC NULLS LAST, cluster) AS rk, count(*) OVER () AS k FROM s),
n AS (
  SELECT cluster, CASE
    WHEN k = 4 THEN ['VIP Customers', 'Loyal Customers', 'Regular Customers', 'At Risk Customers'][rk]
    WHEN k = 3 THEN ['VIP Customers', 'Loyal Customers', 'At Risk Customers'][rk]
    WHEN k = 5 THEN ['VIP Customers', 'Loyal Customers', 'Regular Customers', 'Occasional Customers', 'At Risk Customers'][rk]
    ELSE 'Segment ' || CAST(rk - 1 AS VARCHAR) END AS segment
  FROM r
)
SELECT a.customer, a.cluster, n.segment FROM a JOIN n USING (cluster)
