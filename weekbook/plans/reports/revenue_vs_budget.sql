-- Each week's revenue against budget.
WITH weeks AS (
    SELECT week_num, min(week_start) AS week_start, sum(revenue) AS actual, sum(budget_revenue) AS budget,
           (actual - budget) * 100 / nullif(budget, 0) AS pct
    FROM weekly_ops GROUP BY week_num
)
SELECT week_num, week_start, actual AS actual_revenue, budget AS budget_revenue, actual - budget AS variance_inr,
       round(pct::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS variance_pct,
       CASE WHEN pct >= 2 THEN '✅ Above Plan' WHEN pct >= -2 THEN '⚠️ On Plan' ELSE '🔴 Below Plan' END AS status
FROM weeks ORDER BY week_num
