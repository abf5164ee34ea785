-- The latest week's revenue and the means of its reports' rounded ratios.
SELECT week_num, min(week_start) AS week_start, sum(revenue) AS revenue,
       avg(printf('%.2f', (revenue - cogs) / nullif(revenue, 0) * 100)::DOUBLE) AS gpm_pct,
       avg(printf('%.2f', fulfillment_cost / nullif(orders, 0))::DOUBLE) AS cost_per_order,
       avg(printf('%.2f', (revenue - budget_revenue) / nullif(budget_revenue, 0) * 100)::DOUBLE) AS budget_var_pct
FROM weekly_ops WHERE week_num = (SELECT max(week_num) FROM weekly_ops)
GROUP BY week_num
