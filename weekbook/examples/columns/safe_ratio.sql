SELECT week_num, region,
       discount * 100 / nullif(revenue, 0) AS discount_pct
FROM weekly_ops
