-- Product master with null costs and prices replaced by the column mean.
-- uses: clean_products
SELECT internal_reference, name, coalesce(cost, (SELECT avg(cost) FROM clean_products)) AS cost,
  coalesce(sales_price, (SELECT avg(sales_price) FROM clean_products)) AS sales_price,
  product_category, active, product_type, unit
FROM clean_products
