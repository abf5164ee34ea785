-- Each week's move in gross margin as rate, mix, entry and exit effects.
WITH cells AS (
    SELECT week_num, region, sum(revenue - cogs) * 100 / sum(revenue) AS m,
           sum(revenue) / sum(sum(revenue)) OVER (PARTITION BY week_num) AS s,
           dense_rank() OVER (ORDER BY week_num) AS step
    FROM weekly_ops WHERE revenue > 0 AND cogs IS NOT NULL GROUP BY week_num, region
)
SELECT max(late.week_num) AS week_num, sum(late.s * late.m) - sum(early.s * early.m) AS change_pp,
       coalesce(sum(late.s * (late.m - early.m)), 0) AS rate_pp,
       coalesce(sum((late.s - early.s) * early.m), 0) AS mix_pp,
       coalesce(sum(late.s * late.m) FILTER (early.s IS NULL), 0) AS entry_pp,
       coalesce(sum(-early.s * early.m) FILTER (late.s IS NULL), 0) AS exit_pp
FROM cells AS late FULL JOIN cells AS early ON late.region = early.region AND late.step = early.step + 1
GROUP BY coalesce(late.step, early.step + 1) HAVING change_pp IS NOT NULL
