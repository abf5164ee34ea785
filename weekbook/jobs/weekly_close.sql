-- Each week's accepted and rejected rows after restatements, and the totals of the accepted ones.
WITH winners AS (
    SELECT * FROM ops_updates
    QUALIFY row_number() OVER (PARTITION BY week_num, region ORDER BY received_at DESC, update_id DESC) = 1
),
merged AS (SELECT * FROM weekly_ops ANTI JOIN winners USING (week_num, region) UNION ALL BY NAME SELECT * FROM winners),
weeks AS (
    SELECT week_num, min(week_start) AS week_start, count(*) FILTER (listed) AS accepted_rows,
           count(*) FILTER (NOT listed) AS rejected_rows, sum(revenue) FILTER (listed) AS revenue,
           sum(budget_revenue) FILTER (listed) AS budget, sum(revenue - cogs - opex) FILTER (listed) AS ebitda
    FROM (SELECT *, region IN (SELECT region FROM region_params) AS listed FROM merged) GROUP BY week_num
)
SELECT *, round(((revenue - budget) * 100 / nullif(budget, 0))::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS budget_var_pct
FROM weeks
