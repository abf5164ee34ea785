-- Runs of three or more consecutive weeks below plan.
WITH below AS (
    SELECT region, week_num, sum(revenue) AS actual, sum(budget_revenue) AS budget
    FROM weekly_ops GROUP BY ALL HAVING budget > 0 AND (actual - budget) * 100 / budget < -2
),
starts AS (
    SELECT *, lag(week_num) OVER (PARTITION BY region ORDER BY week_num) IS DISTINCT FROM week_num - 1 AS opens
    FROM below
),
runs AS (SELECT *, max(week_num) FILTER (opens) OVER (PARTITION BY region ORDER BY week_num) AS first_week FROM starts)
SELECT region, first_week, max(week_num) AS last_week, count(*) AS weeks, sum(budget) - sum(actual) AS shortfall,
       max(week_num) = (SELECT max(week_num) FROM weekly_ops) AS ongoing
FROM runs GROUP BY region, first_week HAVING weeks >= 3
