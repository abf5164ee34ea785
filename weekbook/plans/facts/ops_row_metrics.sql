-- Every report with its profit lines and ratios. printf rounds the exact binary value.
SELECT week_num, week_start, region, revenue, revenue - discount AS net_revenue, budget_revenue, cogs,
       revenue - cogs AS gross_profit, opex, marketing_spend, fulfillment_cost,
       revenue - cogs - opex AS ebitda, orders, budget_orders, headcount,
       printf('%.2f', revenue / nullif(orders, 0))::DOUBLE AS avg_order_value,
       printf('%.2f', fulfillment_cost / nullif(orders, 0))::DOUBLE AS cost_per_order,
       printf('%.2f', gross_profit / nullif(revenue, 0) * 100)::DOUBLE AS gpm_pct,
       printf('%.2f', ebitda / nullif(revenue, 0) * 100)::DOUBLE AS ebitda_margin_pct,
       printf('%.2f', opex / nullif(revenue, 0) * 100)::DOUBLE AS opex_pct,
       printf('%.2f', (revenue - budget_revenue) / nullif(budget_revenue, 0) * 100)::DOUBLE AS budget_var_pct,
       printf('%.0f', revenue / nullif(headcount, 0))::DOUBLE AS rev_per_headcount
FROM weekly_ops
