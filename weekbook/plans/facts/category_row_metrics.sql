-- Every category row with its net orders, return rate and order value.
SELECT week_num, week_start, region, category, revenue, orders, returns, orders - returns AS net_orders,
       printf('%.2f', returns / divisor * 100)::DOUBLE AS return_rate_pct,
       printf('%.2f', revenue / divisor)::DOUBLE AS avg_order_value
FROM (SELECT *, CASE WHEN orders < 1 THEN 1 ELSE orders END AS divisor FROM product_data)
