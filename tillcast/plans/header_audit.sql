-- Raw headers of the five exports, their normalised names and required flags.
WITH req(table_name, clean_name) AS (VALUES
  ('order_headers', 'order_date'), ('order_headers', 'order_reference'), ('order_headers', 'customer'),
  ('order_headers', 'total'), ('order_headers', 'untaxed_amount'), ('order_headers', 'status'),
  ('order_rows', 'order_lines'), ('order_rows', 'order_reference'), ('order_rows', 'quantity'),
  ('order_rows', 'product'), ('order_rows', 'delivery_quantity'), ('order_rows', 'unit_price'),
  ('order_rows', 'subtotal'), ('order_rows', 'discount'),
  ('contacts', 'display_name'), ('contacts', 'country'),
  ('product_export', 'internal_reference'), ('product_export', 'name'), ('product_export', 'cost'),
  ('product_export', 'sales_price'), ('product_export', 'product_category'), ('product_export', 'active'),
  ('product_templates', 'internal_reference'), ('product_templates', 'product_category'),
  ('product_templates', 'name'), ('product_templates', 'sales_price'), ('product_templates', 'cost'),
  ('product_templates', 'product_type'), ('product_templates', 'unit')
), cols AS (
  SELECT table_name, column_name AS raw_header,
    replace(replace(replace(lower(trim(column_name)), ' ', '_'), '/', '_'), '-', '_') AS n
  FROM information_schema.columns
  WHERE table_name IN ('order_headers', 'order_rows', 'contacts', 'product_export', 'product_templates')
), named AS (
  SELECT table_name, raw_header,
    CASE WHEN table_name = 'order_rows' AND starts_with(n, 'order_lines_') THEN substr(n, 13)
         WHEN table_name = 'product_export' AND starts_with(n, 'product_') THEN substr(n, 9)
         ELSE n END AS clean_name
  FROM cols
)
SELECT n.table_name, n.raw_header, n.clean_name, (r.clean_name IS NOT NULL) AS required
FROM named n LEFT JOIN req r USING (table_name, clean_name)
UNION ALL
SELECT r.table_name, NULL, r.clean_name, true
FROM req r WHERE NOT EXISTS (SELECT 1 FROM named n WHERE n.table_name = r.table_name AND n.clean_name = r.clean_name)
