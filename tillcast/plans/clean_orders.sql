-- Cleaned orders: strict dates, earliest export per reference, amounts, status filter, company.
WITH parsed AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
        THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN try_strptime(order_date, '%Y-%m-%d')
    END AS od
  FROM order_headers
), usable AS (
  SELECT * FROM parsed
  WHERE od IS NOT NULL AND order_reference IS NOT NULL AND total IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY order_reference
    ORDER BY last_updated_on ASC NULLS FIRST, od ASC NULLS FIRST, total ASC NULLS FIRST,
             customer ASC NULLS FIRST, status ASC NULLS FIRST, untaxed_amount ASC NULLS FIRST,
             order_date ASC NULLS FIRST) AS rn
  FROM usable
)
SELECT order_reference,
  CAST(od AS TIMESTAMP) AS order_date,
  regexp_replace(split_part(customer, ',', 1), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS customer,
  CASE WHEN regexp_full_match(total, '-?[0-9]+(\.[0-9]+)?') THEN CAST(total AS DOUBLE) ELSE 0.0 END AS total,
  untaxed_amount, status, CAST(last_updated_on AS TIMESTAMP) AS last_updated_on
FROM ranked
WHERE rn = 1 AND (status IS NULL OR status NOT IN ('Cancelled', 'Quotation', 'Quotation Sent'))
