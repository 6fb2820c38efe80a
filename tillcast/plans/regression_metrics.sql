-- Quality of the previous-month rule against actual monthly revenue.
-- uses: revenue_features
WITH p AS (SELECT revenue AS y, revenue_lag_1 AS p FROM revenue_features),
s AS (
  SELECT count(*) AS n, avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse,
    sum((y - p) * (y - p)) AS sse, sum((y - (SELECT avg(y) FROM p)) * (y - (SELECT avg(y) FROM p))) AS sst,
    avg(CASE WHEN y <> 0 THEN abs((y - p) / y) END) AS mape
  FROM p
)
SELECT mae, rmse,
  CASE WHEN sse = 0 AND sst = 0 THEN 1.0 WHEN sst = 0 THEN 0.0 ELSE 1 - sse / sst END AS r2,
  coalesce(mape, 0.0) AS mape
FROM s WHERE n > 0
