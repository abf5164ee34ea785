-- The six headline cards. Adding 0 clears a negative zero before printing.
WITH weeks AS (
    SELECT week_num, sum(revenue) AS sales, sum(budget_revenue) AS budget, sum(orders)::BIGINT AS total_orders,
           round_even(sum(revenue - cogs) / nullif(sales, 0) * 100 * 100, 0) / 100 + 0 AS gpm,
           round_even(sum(revenue - cogs - opex) / nullif(sales, 0) * 100 * 100, 0) / 100 + 0 AS ebitda,
           round_even((sales - budget) / nullif(budget, 0) * 100 * 100, 0) / 100 + 0 AS var,
           round_even(sum(fulfillment_cost) / nullif(total_orders, 0) * 100, 0) / 100 + 0 AS cpo
    FROM weekly_ops GROUP BY week_num
),
latest AS (
    SELECT *, sales - lag(sales) OVER w AS sales_move, lag(sales) OVER w AS sales_before,
           ebitda - lag(ebitda) OVER w AS ebitda_move, total_orders - lag(total_orders) OVER w AS orders_move
    FROM weeks WINDOW w AS (ORDER BY week_num) QUALIFY week_num = max(week_num) OVER ()
),
cards(position, label, value_text, subtitle, accent) AS (
    SELECT 1, 'WEEKLY REVENUE', printf('₹%.1fM', sales / 1e6),
           if(sales_move > 0, '▲', '▼') || printf(' %.1f%% WoW', abs(sales_move / nullif(sales_before, 0) * 100)),
           'fixed' FROM latest
    UNION ALL
    SELECT 2, 'GROSS MARGIN', printf('%.1f%%', gpm), 'Target: 38–42%',
           if(gpm BETWEEN 38 AND 42, 'good', 'bad') FROM latest
    UNION ALL
    SELECT 3, 'EBITDA MARGIN', printf('%.1f%%', ebitda),
           if(ebitda_move > 0, '▲', '▼') || printf(' %.1fpp WoW', abs(ebitda_move)), 'fixed' FROM latest
    UNION ALL
    SELECT 4, 'VS BUDGET', printf('%+.1f%%', var),
           CASE WHEN var >= 0 THEN 'Above plan ✓' ELSE 'Below plan ✗' END,
           if(var >= 0, 'good', 'bad') FROM latest
    UNION ALL
    SELECT 5, 'COST / ORDER', printf('₹%.1f', cpo),
           CASE WHEN cpo <= 52 THEN '✓ Within limit' ELSE '⚠ Above ₹52 limit' END,
           if(cpo <= 52, 'good', 'bad') FROM latest
    UNION ALL
    SELECT 6, 'TOTAL ORDERS', format('{:,}', total_orders),
           CASE WHEN orders_move > 0 THEN '▲ WoW' WHEN orders_move <= 0 THEN '▼ WoW' END, 'fixed' FROM latest
)
SELECT *, CASE WHEN regexp_matches(subtitle, '[✓▲]') THEN 'good'
               WHEN regexp_matches(subtitle, '[✗⚠▼]') THEN 'bad' ELSE 'neutral' END AS tone
FROM cards ORDER BY position
