SELECT week_num, region, orders, rank() OVER (PARTITION BY region ORDER BY orders DESC NULLS LAST) AS rank
FROM weekly_ops
