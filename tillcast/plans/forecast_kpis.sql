-- Headline figures of the rule forecast.
-- uses: revenue_forecast_naive
SELECT sum(predicted_revenue) AS total_forecast, avg(predicted_revenue) AS avg_monthly,
  arg_min(predicted_revenue, forecast_month) AS next_month, count(*) AS months
FROM revenue_forecast_naive
