SELECT week_num, sum(marketing_spend) AS marketing_spend, sum(revenue) AS revenue,
       sum(marketing_spend) * 100 / nullif(sum(revenue), 0) AS marketing_pct
FROM weekly_ops GROUP BY week_num
