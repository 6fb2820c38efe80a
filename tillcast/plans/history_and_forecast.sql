-- Actual feature months followed by the rule forecast months.
-- uses: revenue_features, revenue_forecast_naive
SELECT month_end, revenue, 'actual' AS kind FROM revenue_features
UNION ALL
SELECT last_day(CAST(forecast_month || '-01' AS DATE)), predicted_revenue, 'forecast' FROM revenue_forecast_naive
