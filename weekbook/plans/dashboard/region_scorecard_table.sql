-- The region scorecard as text. Adding 0 clears a negative zero before printing.
WITH ratios AS (
    SELECT region, revenue, orders,
           printf('%.2f', (revenue - cogs) / nullif(revenue, 0) * 100)::DECIMAL(30, 2) AS gpm,
           printf('%.2f', (revenue - cogs - opex) / nullif(revenue, 0) * 100)::DECIMAL(30, 2) AS ebitda,
           printf('%.2f', fulfillment_cost / nullif(orders, 0))::DECIMAL(30, 2) AS cost,
           printf('%.2f', (revenue - budget_revenue) / nullif(budget_revenue, 0) * 100)::DECIMAL(30, 2) AS var
    FROM weekly_ops
),
regions AS (
    SELECT region, sum(revenue) AS revenue, sum(orders)::BIGINT AS orders,
           round(sum(gpm * 100)::HUGEINT / count(gpm)) / 100 + 0 AS gpm,
           round(sum(ebitda * 100)::HUGEINT / count(ebitda)) / 100 + 0 AS ebitda,
           round(sum(cost * 100)::HUGEINT / count(cost)) / 100 + 0 AS cost,
           round(sum(var * 100)::HUGEINT / count(var)) / 100 + 0 AS var
    FROM ratios GROUP BY region
)
SELECT region, printf('₹%.1fM', revenue / 1e6) AS revenue_text, printf('%.1f%%', gpm) AS gpm_text,
       printf('%.1f%%', ebitda) AS ebitda_text, format('{:,}', orders) AS orders_text,
       printf('₹%.1f', cost) AS cpo_text, printf('%+.1f%%', var) AS variance_text,
       if(var >= 0, 'good', 'bad') AS budget_flag, if(cost > 52, 'bad', 'good') AS cost_flag
FROM regions ORDER BY revenue DESC NULLS LAST, region
