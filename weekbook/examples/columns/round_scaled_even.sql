SELECT week_num, region,
       round_even(revenue / 1000 * 100, 0) / 100 AS revenue_k
FROM weekly_ops
