-- The latest week's reports with two ranks.
WITH reports AS (
    SELECT region, revenue,
           printf('%.2f', (revenue - cogs) / nullif(revenue, 0) * 100)::DOUBLE AS gpm_pct,
           printf('%.2f', (revenue - cogs - opex) / nullif(revenue, 0) * 100)::DOUBLE AS ebitda_margin_pct,
           orders,
           printf('%.2f', fulfillment_cost / nullif(orders, 0))::DOUBLE AS cost_per_order,
           printf('%.2f', (revenue - budget_revenue) / nullif(budget_revenue, 0) * 100)::DOUBLE AS vs_budget_pct
    FROM weekly_ops QUALIFY week_num = max(week_num) OVER ()
)
SELECT *, rank() OVER (ORDER BY revenue DESC NULLS LAST) AS revenue_rank,
       rank() OVER (ORDER BY gpm_pct DESC NULLS LAST) AS profitability_rank
FROM reports ORDER BY revenue_rank
