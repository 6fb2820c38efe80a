-- Calendar parts of each order date; weekday Monday = 0.
-- uses: clean_orders
SELECT order_reference, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
  CAST(day(order_date) AS INTEGER) AS day, CAST(isodow(order_date) - 1 AS INTEGER) AS day_of_week,
  CAST(quarter(order_date) AS INTEGER) AS quarter
FROM clean_orders
