-- Feature row of the month after the revenue feature history, with fallbacks.
-- uses: revenue_features, business_metrics_monthly
WITH h AS (
  SELECT month_end, revenue, row_number() OVER (ORDER BY month_end DESC) AS back FROM revenue_features
), hs AS (
  SELECT last_day(max(month_end) + INTERVAL 1 MONTH) AS n, count(*) AS size, avg(revenue) AS mean_all,
    avg(revenue) FILTER (WHERE back <= 3) AS rm3, avg(revenue) FILTER (WHERE back <= 6) AS rm6,
    coalesce(stddev_samp(revenue) FILTER (WHERE back <= 3), 0.0) AS rs3
  FROM h
), b6 AS (
  SELECT avg(order_count) AS oc, avg(active_customers) AS ac, avg(unique_products) AS up, avg(units) AS un
  FROM (SELECT * FROM business_metrics_monthly ORDER BY month_end DESC LIMIT 6)
), lags AS (
  SELECT hs.*, k.k,
    coalesce((SELECT revenue FROM h WHERE h.month_end = last_day(hs.n - k.k * INTERVAL 1 MONTH)),
             CASE WHEN hs.size >= k.k THEN (SELECT revenue FROM h WHERE back = k.k) END,
             hs.mean_all) AS rev,
    coalesce((SELECT CAST(order_count AS DOUBLE) FROM business_metrics_monthly b WHERE b.month_end = last_day(hs.n - k.k * INTERVAL 1 MONTH)), (SELECT oc FROM b6)) AS oc,
    coalesce((SELECT CAST(active_customers AS DOUBLE) FROM business_metrics_monthly b WHERE b.month_end = last_day(hs.n - k.k * INTERVAL 1 MONTH)), (SELECT ac FROM b6)) AS ac,
    coalesce((SELECT CAST(unique_products AS DOUBLE) FROM business_metrics_monthly b WHERE b.month_end = last_day(hs.n - k.k * INTERVAL 1 MONTH)), (SELECT up FROM b6)) AS up,
    coalesce((SELECT units FROM business_metrics_monthly b WHERE b.month_end = last_day(hs.n - k.k * INTERVAL 1 MONTH)), (SELECT un FROM b6)) AS un
  FROM hs, (VALUES (1), (2), (3), (6)) k(k)
)
SELECT CAST(n AS DATE) AS month_end, CAST(month(n) AS INTEGER) AS month, CAST(quarter(n) AS INTEGER) AS quarter,
  CAST(year(n) AS INTEGER) AS year, sin(2 * pi() * month(n) / 12) AS month_sin, cos(2 * pi() * month(n) / 12) AS month_cos,
  max(rev) FILTER (WHERE k = 1) AS revenue_lag_1, max(rev) FILTER (WHERE k = 2) AS revenue_lag_2,
  max(rev) FILTER (WHERE k = 3) AS revenue_lag_3, max(rev) FILTER (WHERE k = 6) AS revenue_lag_6,
  max(rm3) AS rolling_mean_3, max(rm6) AS rolling_mean_6, max(rs3) AS rolling_std_3,
  max(oc) FILTER (WHERE k = 1) AS order_count_lag_1, max(ac) FILTER (WHERE k = 1) AS active_customers_lag_1,
  max(up) FILTER (WHERE k = 1) AS unique_products_lag_1, max(un) FILTER (WHERE k = 1) AS units_lag_1,
  max(CASE WHEN oc > 0 THEN rev / oc ELSE 0.0 END) FILTER (WHERE k = 1) AS avg_order_value_lag_1,
  max(oc) FILTER (WHERE k = 3) AS order_count_lag_3, max(ac) FILTER (WHERE k = 3) AS active_customers_lag_3,
  max(up) FILTER (WHERE k = 3) AS unique_products_lag_3, max(un) FILTER (WHERE k = 3) AS units_lag_3,
  max(CASE WHEN oc > 0 THEN rev / oc ELSE 0.0 END) FILTER (WHERE k = 3) AS avg_order_value_lag_3,
  max(oc) FILTER (WHERE k = 6) AS order_count_lag_6, max(ac) FILTER (WHERE k = 6) AS active_customers_lag_6,
  max(up) FILTER (WHERE k = 6) AS unique_products_lag_6, max(un) FILTER (WHERE k = 6) AS units_lag_6,
  max(CASE WHEN oc > 0 THEN rev / oc ELSE 0.0 END) FILTER (WHERE k = 6) AS avg_order_value_lag_6
FROM lags GROUP BY n
