-- Raw order rows dropped by the cleaner, with the first reason that applies.
WITH parsed AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
        THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN try_strptime(order_date, '%Y-%m-%d')
    END AS od
  FROM order_headers
), ranked AS (
  SELECT *, CASE WHEN order_reference IS NOT NULL AND od IS NOT NULL AND total IS NOT NULL THEN
    row_number() OVER (
      PARTITION BY order_reference, (order_reference IS NOT NULL AND od IS NOT NULL AND total IS NOT NULL)
      ORDER BY last_updated_on ASC NULLS FIRST, od ASC NULLS FIRST, total ASC NULLS FIRST,
               customer ASC NULLS FIRST, status ASC NULLS FIRST, untaxed_amount ASC NULLS FIRST,
               order_date ASC NULLS FIRST) END AS rn
  FROM parsed
), reasoned AS (
  SELECT *, CASE
    WHEN order_reference IS NULL THEN 'no_reference'
    WHEN od IS NULL THEN 'bad_date'
    WHEN total IS NULL THEN 'no_total'
    WHEN rn > 1 THEN 'duplicate'
    WHEN status IN ('Cancelled', 'Quotation', 'Quotation Sent') THEN 'excluded_status'
  END AS reason
  FROM ranked
)
SELECT order_reference, order_date, customer, total, untaxed_amount, status,
  CAST(last_updated_on AS TIMESTAMP) AS last_updated_on, reason
FROM reasoned WHERE reason IS NOT NULL
