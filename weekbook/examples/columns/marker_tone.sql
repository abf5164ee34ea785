SELECT week_num, region,
       CASE WHEN orders > budget_orders THEN 'good' WHEN orders <= budget_orders THEN 'bad' ELSE 'neutral' END AS tone
FROM weekly_ops
