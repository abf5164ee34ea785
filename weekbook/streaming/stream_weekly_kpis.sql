-- The weekly KPIs once every report has arrived.
WITH weeks AS (
    SELECT week_num, min(week_start) AS week_start, count(*) AS reports, sum(revenue) AS revenue,
           sum(budget_revenue) AS budget, sum(orders)::BIGINT AS total_orders, sum(revenue - cogs) AS profit,
           sum(fulfillment_cost) AS cost
    FROM weekly_ops GROUP BY week_num
)
SELECT * EXCLUDE (profit, cost),
       round(((revenue - budget) * 100 / nullif(budget, 0))::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS budget_var_pct,
       round((profit * 100 / nullif(revenue, 0))::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS gpm_pct,
       round((cost / nullif(total_orders, 0))::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS cost_per_order
FROM weeks
