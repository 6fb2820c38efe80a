-- Actual and forecast months rolled up to quarters and years.
-- uses: revenue_monthly, revenue_forecast_naive
WITH m AS (
  SELECT 'actual' AS kind, month_end AS d, revenue FROM revenue_monthly
  UNION ALL
  SELECT 'forecast', CAST(forecast_month || '-01' AS DATE), predicted_revenue FROM revenue_forecast_naive
)
SELECT kind, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, sum(revenue) AS revenue, count(*) AS months
FROM m GROUP BY kind, year(d), quarter(d)
UNION ALL
SELECT kind, CAST(year(d) AS INTEGER), CAST(NULL AS INTEGER), sum(revenue), count(*) FROM m GROUP BY kind, year(d)
