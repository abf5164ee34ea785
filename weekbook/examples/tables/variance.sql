WITH regions AS (
    SELECT region, sum(orders)::BIGINT AS orders, sum(budget_orders)::BIGINT AS budget_orders
    FROM weekly_ops GROUP BY region
)
SELECT *, orders - budget_orders AS variance, (orders - budget_orders) * 100 / nullif(budget_orders, 0) AS variance_pct
FROM regions
