-- Each week's ten regions furthest short of budget.
WITH shortfalls AS (
    SELECT week_num, region, sum(budget_revenue) - sum(revenue) AS shortfall
    FROM weekly_ops GROUP BY ALL HAVING shortfall > 0
)
SELECT week_num, row_number() OVER (PARTITION BY week_num ORDER BY shortfall DESC, region)::INT AS position,
       region, shortfall, shortfall * 100 / sum(shortfall) OVER (PARTITION BY week_num) AS share_pct
FROM shortfalls QUALIFY position <= 10
