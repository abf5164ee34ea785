-- Each week's totals and their ratios. Going through text rounds the number as it is written.
WITH weeks AS (
    SELECT week_num, min(week_start) AS week_start, sum(revenue) AS revenue, sum(budget_revenue) AS budget,
           sum(revenue - cogs) AS gross_profit, sum(revenue - cogs - opex) AS ebitda, sum(opex) AS opex,
           sum(orders)::BIGINT AS orders, sum(fulfillment_cost) AS cost, avg(headcount) AS heads
    FROM weekly_ops GROUP BY week_num
)
SELECT week_num, week_start, revenue, budget,
       round(((revenue - budget) * 100 / nullif(budget, 0))::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS budget_var_pct,
       gross_profit,
       round((gross_profit * 100 / nullif(revenue, 0))::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS gpm_pct,
       ebitda,
       round((ebitda * 100 / nullif(revenue, 0))::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS ebitda_margin_pct,
       round((opex * 100 / nullif(revenue, 0))::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS opex_pct,
       orders AS total_orders,
       round((cost / nullif(orders, 0))::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS cost_per_order,
       round(revenue / nullif(heads, 0)) AS rev_per_headcount,
       round((revenue / nullif(orders, 0))::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS avg_order_value
FROM weeks ORDER BY week_num
