-- Each region's totals and the exact means of its reports' rounded ratios.
WITH ratios AS (
    SELECT region, revenue, orders,
           printf('%.2f', (revenue - cogs) / nullif(revenue, 0) * 100)::DECIMAL(30, 2) AS gpm,
           printf('%.2f', (revenue - cogs - opex) / nullif(revenue, 0) * 100)::DECIMAL(30, 2) AS ebitda,
           printf('%.2f', fulfillment_cost / nullif(orders, 0))::DECIMAL(30, 2) AS cost,
           printf('%.2f', (revenue - budget_revenue) / nullif(budget_revenue, 0) * 100)::DECIMAL(30, 2) AS var
    FROM weekly_ops
)
SELECT region, sum(revenue) AS revenue,
       round(sum(gpm * 100)::HUGEINT / count(gpm)) / 100 AS gpm_pct,
       round(sum(ebitda * 100)::HUGEINT / count(ebitda)) / 100 AS ebitda_pct,
       sum(orders)::BIGINT AS orders,
       round(sum(cost * 100)::HUGEINT / count(cost)) / 100 AS cost_per_order,
       round(sum(var * 100)::HUGEINT / count(var)) / 100 AS budget_var
FROM ratios GROUP BY region ORDER BY 2 DESC NULLS LAST
