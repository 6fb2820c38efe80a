-- Revenue of each order month as known at the end of later months.
-- uses: order_history
WITH v AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, CAST(coalesce(total, 0) AS DECIMAL(30, 6)) AS total,
    CAST(date_trunc('month', valid_from) AS DATE) AS began, CAST(date_trunc('month', valid_to) AS DATE) AS ended
  FROM order_history
  WHERE order_date IS NOT NULL AND coalesce(status, '') NOT IN ('Cancelled', 'Quotation', 'Quotation Sent')
), r AS (
  SELECT order_month, began AS report_month FROM v UNION SELECT order_month, ended FROM v WHERE ended IS NOT NULL
), k AS (
  SELECT r.order_month, r.report_month, count(v.total) AS known_orders, round(coalesce(sum(v.total), 0), 2) AS known
  FROM r LEFT JOIN v ON v.order_month = r.order_month AND began <= report_month AND (ended IS NULL OR ended > report_month)
  GROUP BY 1, 2
)
SELECT order_month, report_month, known_orders, CAST(known AS DOUBLE) AS known_revenue,
  CAST(known - coalesce(lag(known) OVER (PARTITION BY order_month ORDER BY report_month), 0) AS DOUBLE) AS revision
FROM k
