-- Final state of the streaming monthly revenue: months with at least one cleaned order.
-- uses: clean_orders, revenue_monthly
SELECT month_end, revenue FROM revenue_monthly
WHERE month_end IN (SELECT last_day(CAST(order_date AS DATE)) FROM clean_orders)
