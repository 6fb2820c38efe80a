-- Demand of each product for the next twelve months: its category smoothed with a season of twelve months, dealt by recent sales.
-- uses: clean_orders, clean_order_lines_multi, product_monthly
WITH RECURSIVE ends AS (SELECT max(month) AS last FROM product_monthly),
y AS (
  SELECT product_category, month, coalesce(units, 0) AS y, row_number() OVER (PARTITION BY product_category ORDER BY month) AS t
  FROM (
    SELECT product_category, CAST(unnest(generate_series(min(month), any_value(last), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM product_monthly, ends GROUP BY product_category
  ) LEFT JOIN (
    SELECT product_category, month, sum(units_sold) AS units FROM product_monthly GROUP BY ALL
  ) USING (product_category, month)
), n AS (
  SELECT product_category, max(t) AS n, avg(y) FILTER (t <= 12) AS first_year, avg(y) FILTER (t BETWEEN 13 AND 24) AS second_year,
    list(y ORDER BY t) AS ys FROM y GROUP BY product_category
), smoothed AS (
  SELECT product_category, CAST(12 AS BIGINT) AS t, CAST(first_year AS DOUBLE) AS level, (second_year - first_year) / 12 AS trend,
    list_transform(ys[1:12], lambda v: CAST(v - first_year AS DOUBLE)) AS season
  FROM n WHERE n >= 24
  UNION ALL
  SELECT product_category, t, next_level, 0.1::DOUBLE * (next_level - level) + 0.9::DOUBLE * trend,
    list_append(season[2:12], 0.1::DOUBLE * (y - next_level) + 0.9::DOUBLE * season[1])
  FROM (
    SELECT s.product_category, y.t, y, level, trend, season, 0.1::DOUBLE * (y - season[1]) + 0.9::DOUBLE * (level + trend) AS next_level
    FROM smoothed s JOIN y ON y.product_category = s.product_category AND y.t = s.t + 1
  )
), steps AS (SELECT CAST(unnest(range(1, 13)) AS INTEGER) AS h),
ahead AS (
  SELECT product_category, h, greatest(level + h * trend + season[h], 0) AS units FROM smoothed JOIN n USING (product_category), steps WHERE t = n
  UNION ALL
  SELECT product_category, h, greatest(list_avg(ys[-12:]), 0) FROM n, steps WHERE n < 24
), sold AS (
  SELECT product_name, product_category, greatest(coalesce(sum(units_sold) FILTER (month > last - INTERVAL 12 MONTH), 0), 0) AS sold
  FROM product_monthly, ends GROUP BY ALL
), shares AS (
  SELECT *, coalesce(sold / nullif(sum(sold) OVER (PARTITION BY product_category), 0), 0) AS share FROM sold
)
SELECT product_name, product_category, CAST(last + to_months(h) AS DATE) AS forecast_month, h AS horizon_step, share * units AS predicted_units
FROM shares JOIN ahead USING (product_category), ends
