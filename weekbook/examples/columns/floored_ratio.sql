SELECT week_num, region,
       marketing_spend / if(orders < 1, 1, orders) AS marketing_per_order
FROM weekly_ops
