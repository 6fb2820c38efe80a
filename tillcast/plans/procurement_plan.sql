-- Units of each stocked product to buy for the demand of the next four months.
-- uses: clean_products, stockout_prevention, seasonal_demand_plan
WITH s AS (
  SELECT name AS product_name, CAST(sum(s.on_hand) AS DOUBLE) AS on_hand
  FROM clean_products p JOIN stockout_prevention s USING (internal_reference)
  WHERE p.active AND name IS NOT NULL AND internal_reference IN (SELECT internal_reference FROM stock_levels)
  GROUP BY 1
), d AS (
  SELECT product_name, sum(predicted_units) AS units FROM seasonal_demand_plan WHERE horizon_step <= 4 GROUP BY 1
)
SELECT product_name, on_hand, coalesce(units, 0) AS forecast_demand,
  CASE WHEN on_hand IS NOT NULL THEN greatest(coalesce(units, 0) - on_hand, 0) END AS units_to_order
FROM s LEFT JOIN d USING (product_name)
