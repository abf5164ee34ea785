-- Weeks and regions whose booked budget is not the agreed target.
WITH booked AS (
    SELECT week_num, region, sum(budget_revenue) AS budget_revenue, sum(budget_orders)::BIGINT AS budget_orders
    FROM weekly_ops GROUP BY ALL
),
agreed AS (SELECT DISTINCT * FROM region_targets WHERE week_num <= (SELECT max(week_num) FROM weekly_ops))
SELECT week_num, region,
       CASE WHEN agreed.region IS NULL THEN 'no_target' WHEN booked.region IS NULL THEN 'no_report'
            WHEN budget_revenue IS DISTINCT FROM revenue_target OR budget_orders IS DISTINCT FROM orders_target
            THEN 'differs' END AS issue,
       budget_revenue, revenue_target, budget_orders, orders_target
FROM booked FULL JOIN agreed USING (week_num, region) WHERE issue IS NOT NULL
