SELECT week_num, region,
       printf('%+.1f%%', (orders - budget_orders) * 100 / nullif(budget_orders, 0)) AS orders_variance
FROM weekly_ops
