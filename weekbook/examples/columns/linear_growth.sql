SELECT week_num, region,
       revenue / (1 + (week_num - 1) * 0.007::DOUBLE) AS week_one_revenue
FROM weekly_ops
