-- The weekly summary rebuilt in full after all restatements, beside the revenue first reported.
WITH winners AS (
    SELECT * FROM ops_updates
    QUALIFY row_number() OVER (PARTITION BY week_num, region ORDER BY received_at DESC, update_id DESC) = 1
),
merged AS (SELECT * FROM weekly_ops ANTI JOIN winners USING (week_num, region) UNION ALL BY NAME SELECT * FROM winners),
weeks AS (
    SELECT week_num, min(week_start) AS week_start, sum(revenue) AS revenue, sum(budget_revenue) AS budget,
           sum(orders)::BIGINT AS orders, count(update_id) AS restated_regions
    FROM merged GROUP BY week_num
),
original AS (SELECT week_num, sum(revenue) AS original_revenue FROM weekly_ops GROUP BY week_num)
SELECT week_num, week_start, revenue, budget, orders, original_revenue, revenue - original_revenue AS revenue_change,
       restated_regions
FROM weeks LEFT JOIN original USING (week_num)
