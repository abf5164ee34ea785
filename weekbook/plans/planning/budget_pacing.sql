-- Each region's quarter to date, and the weekly revenue still needed.
WITH to_date AS (
    SELECT DISTINCT week_num, region, quarter_num, sum(revenue) OVER q AS qtd_revenue,
           sum(budget_revenue) OVER q AS qtd_budget
    FROM (SELECT *, (week_num + 12) // 13 AS quarter_num FROM weekly_ops)
    WINDOW q AS (PARTITION BY region, quarter_num ORDER BY week_num)
),
targets AS (
    SELECT region, (week_num + 12) // 13 AS quarter_num, sum(revenue_target) AS quarter_target
    FROM (SELECT DISTINCT * FROM region_targets) GROUP BY ALL
),
paced AS (
    SELECT *, (quarter_target - qtd_revenue) / nullif(13 * quarter_num - week_num, 0) AS needed
    FROM to_date LEFT JOIN targets USING (region, quarter_num)
)
SELECT week_num, region, quarter_num, qtd_revenue, qtd_budget,
       (qtd_revenue - qtd_budget) * 100 / nullif(qtd_budget, 0) AS qtd_var_pct, quarter_target,
       if(needed < 0, 0, needed) AS needed_per_week
FROM paced
