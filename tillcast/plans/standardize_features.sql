-- z-scores of the ten measures with the population standard deviation.
-- uses: customer_features
SELECT customer,
  CASE WHEN stddev_pop(frequency) OVER () > 0 THEN (frequency - avg(frequency) OVER ()) / stddev_pop(frequency) OVER () ELSE 0.0 END AS z_frequency,
  CASE WHEN stddev_pop(monetary) OVER () > 0 THEN (monetary - avg(monetary) OVER ()) / stddev_pop(monetary) OVER () ELSE 0.0 END AS z_monetary,
  CASE WHEN stddev_pop(recency) OVER () > 0 THEN (recency - avg(recency) OVER ()) / stddev_pop(recency) OVER () ELSE 0.0 END AS z_recency,
  CASE WHEN stddev_pop(avg_order_value) OVER () > 0 THEN (avg_order_value - avg(avg_order_value) OVER ()) / stddev_pop(avg_order_value) OVER () ELSE 0.0 END AS z_avg_order_value,
  CASE WHEN stddev_pop(total_units) OVER () > 0 THEN (total_units - avg(total_units) OVER ()) / stddev_pop(total_units) OVER () ELSE 0.0 END AS z_total_units,
  CASE WHEN stddev_pop(avg_units_per_order) OVER () > 0 THEN (avg_units_per_order - avg(avg_units_per_order) OVER ()) / stddev_pop(avg_units_per_order) OVER () ELSE 0.0 END AS z_avg_units_per_order,
  CASE WHEN stddev_pop(unique_products) OVER () > 0 THEN (unique_products - avg(unique_products) OVER ()) / stddev_pop(unique_products) OVER () ELSE 0.0 END AS z_unique_products,
  CASE WHEN stddev_pop(customer_lifetime) OVER () > 0 THEN (customer_lifetime - avg(customer_lifetime) OVER ()) / stddev_pop(customer_lifetime) OVER () ELSE 0.0 END AS z_customer_lifetime,
  CASE WHEN stddev_pop(months_active) OVER () > 0 THEN (months_active - avg(months_active) OVER ()) / stddev_pop(months_active) OVER () ELSE 0.0 END AS z_months_active,
  CASE WHEN stddev_pop(avg_days_between) OVER () > 0 THEN (avg_days_between - avg(avg_days_between) OVER ()) / stddev_pop(avg_days_between) OVER () ELSE 0.0 END AS z_avg_days_between
FROM customer_features
