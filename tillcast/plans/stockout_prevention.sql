-- Days of cover of each product by its latest stock counts and the demand of the 90 days before.
-- uses: clean_orders, clean_order_lines_multi, clean_products
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY internal_reference, location ORDER BY snapshot_date DESC, recorded_on DESC,
    on_hand NULLS FIRST, lead_days NULLS FIRST) AS rn FROM stock_levels
), s AS (
  SELECT internal_reference AS code, sum(on_hand) AS on_hand, max(lead_days) AS lead_days FROM c WHERE rn = 1 GROUP BY 1
), d AS (SELECT max(snapshot_date) AS d FROM stock_levels),
q AS (
  SELECT CASE WHEN product LIKE '[%]%' THEN substr(product, 2, position(']' IN product) - 2) END AS code,
    greatest(sum(quantity) / 90, 0) AS daily
  FROM clean_order_lines_multi l JOIN clean_orders o ON o.order_reference = l.order_reference, d
  WHERE CAST(order_date AS DATE) > d - 90 AND CAST(order_date AS DATE) <= d GROUP BY 1
), j AS (
  SELECT coalesce(s.code, q.code) AS internal_reference, on_hand, lead_days, coalesce(daily, 0) AS daily_demand
  FROM s FULL JOIN q ON s.code = q.code
), f AS (SELECT *, greatest(on_hand, 0) / nullif(daily_demand, 0) AS days_of_cover FROM j)
SELECT f.internal_reference, on_hand, lead_days, daily_demand, CASE WHEN on_hand IS NOT NULL THEN days_of_cover END AS days_of_cover,
  CASE WHEN on_hand IS NOT NULL THEN days_of_cover < lead_days END AS at_risk, active
FROM f LEFT JOIN clean_products p ON p.internal_reference = f.internal_reference
