-- Versions of each order with the time in which they held.
WITH parsed AS (
  SELECT order_reference, last_updated_on, untaxed_amount, status,
    CAST(CASE
      WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
        THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d')
    END AS TIMESTAMP) AS order_date,
    regexp_replace(split_part(customer, ',', 1), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS customer,
    CASE WHEN total IS NULL THEN NULL WHEN regexp_full_match(total, '-?[0-9]+(\.[0-9]+)?') THEN CAST(total AS DOUBLE) ELSE 0.0 END AS total,
    row_number() OVER (PARTITION BY order_reference, last_updated_on ORDER BY order_headers.order_date NULLS FIRST,
      order_headers.total NULLS FIRST, order_headers.customer NULLS FIRST, status NULLS FIRST, untaxed_amount NULLS FIRST) AS rn
  FROM order_headers WHERE order_reference IS NOT NULL
), e AS (
  SELECT *, concat_ws('|', coalesce(CAST(order_date AS VARCHAR), '~'), coalesce(customer, '~'), coalesce(CAST(total AS VARCHAR), '~'),
    coalesce(CAST(untaxed_amount AS VARCHAR), '~'), coalesce(status, '~')) AS held FROM parsed WHERE rn = 1
), c AS (SELECT *, lag(held) OVER (PARTITION BY order_reference ORDER BY last_updated_on) AS before FROM e),
v AS (SELECT *, lead(last_updated_on) OVER (PARTITION BY order_reference ORDER BY last_updated_on) AS valid_to
  FROM c WHERE before IS DISTINCT FROM held)
SELECT order_reference, order_date, customer, total, untaxed_amount, status, CAST(last_updated_on AS TIMESTAMP) AS valid_from,
  CAST(valid_to AS TIMESTAMP) AS valid_to, valid_to IS NULL AS is_current
FROM v
