SELECT week_num, region,
       orders // nullif(headcount, 0) AS orders_per_head
FROM weekly_ops
