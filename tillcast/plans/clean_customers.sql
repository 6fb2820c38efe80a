-- One row per company: smallest display_name (code point order), then smallest country.
WITH c AS (
  SELECT display_name, country,
    regexp_replace(split_part(display_name, ',', 1), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS company_name
  FROM contacts WHERE display_name IS NOT NULL AND country IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY company_name ORDER BY display_name, country) AS rn FROM c
)
SELECT display_name, country, company_name FROM ranked WHERE rn = 1
