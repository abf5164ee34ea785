-- The four earliest weeks of the weekly summary view.
WITH weeks AS (
    SELECT week_num, min(week_start) AS week_start, sum(revenue) AS sales, sum(budget_revenue) AS budget,
           sum(revenue - cogs) AS profit, sum(revenue - cogs - opex) AS ebitda, sum(orders)::BIGINT AS orders,
           sum(fulfillment_cost) AS cost
    FROM weekly_ops GROUP BY week_num
)
SELECT week_num, week_start, sales AS total_revenue, budget AS total_budget, profit AS total_gross_profit,
       ebitda AS total_ebitda, orders AS total_orders,
       round((profit * 100 / nullif(sales, 0))::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS gpm_pct,
       round((ebitda * 100 / nullif(sales, 0))::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS ebitda_margin_pct,
       round((cost / nullif(orders, 0))::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS avg_cost_per_order,
       round(((sales - budget) * 100 / nullif(budget, 0))::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS budget_var_pct
FROM weeks ORDER BY week_num LIMIT 4
