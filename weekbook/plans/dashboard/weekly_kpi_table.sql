-- The weekly KPIs as text. Adding 0 clears a negative zero before printing.
WITH weeks AS (
    SELECT week_num, min(week_start) AS monday, sum(revenue) AS sales, sum(budget_revenue) AS budget,
           sum(orders)::BIGINT AS total_orders,
           round_even(sum(revenue - cogs) / nullif(sales, 0) * 100 * 100, 0) / 100 + 0 AS gpm,
           round_even(sum(revenue - cogs - opex) / nullif(sales, 0) * 100 * 100, 0) / 100 + 0 AS ebitda,
           round_even((sales - budget) / nullif(budget, 0) * 100 * 100, 0) / 100 + 0 AS var,
           round_even(sum(fulfillment_cost) / nullif(total_orders, 0) * 100, 0) / 100 + 0 AS cpo
    FROM weekly_ops GROUP BY week_num
)
SELECT week_num, 'W' || week_num || '  ' || monday AS week_label, printf('₹%.2fM', sales / 1e6) AS revenue_text,
       printf('%+.2f%%', var) AS variance_text, printf('%.1f%%', gpm) AS gpm_text,
       printf('%.1f%%', ebitda) AS ebitda_text, printf('₹%.1f', cpo) AS cpo_text,
       format('{:,}', total_orders) AS orders_text,
       if(var >= 0, 'good', 'bad') AS budget_flag, if(cpo > 52, 'bad', 'good') AS cost_flag
FROM weeks ORDER BY week_num
