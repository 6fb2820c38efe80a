-- Product master with null costs and prices replaced by the exact column median.
-- uses: clean_products
SELECT internal_reference, name, coalesce(cost, (SELECT median(cost) FROM clean_products)) AS cost,
  coalesce(sales_price, (SELECT median(sales_price) FROM clean_products)) AS sales_price,
  product_category, active, product_type, unit
FROM clean_products
