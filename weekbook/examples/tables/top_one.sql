SELECT week_num, sum(orders)::BIGINT AS orders
FROM weekly_ops WHERE orders IS NOT NULL GROUP BY week_num ORDER BY 2 DESC, week_num LIMIT 1
