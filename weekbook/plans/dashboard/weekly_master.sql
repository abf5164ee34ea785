-- Each week's totals and their ratios, rounded by scaling, ties to even.
WITH weeks AS (
    SELECT week_num, min(week_start) AS week_start, sum(revenue) AS revenue, sum(budget_revenue) AS budget,
           sum(revenue - cogs) AS gross_profit, sum(revenue - cogs - opex) AS ebitda, sum(opex) AS opex,
           sum(orders)::BIGINT AS total_orders, sum(fulfillment_cost) AS fulfillment_cost,
           sum(headcount) / count(headcount) AS avg_headcount
    FROM weekly_ops GROUP BY week_num
)
SELECT *,
       round_even(gross_profit / nullif(revenue, 0) * 100 * 100, 0) / 100 AS gpm_pct,
       round_even(ebitda / nullif(revenue, 0) * 100 * 100, 0) / 100 AS ebitda_pct,
       round_even(opex / nullif(revenue, 0) * 100 * 100, 0) / 100 AS opex_pct,
       round_even((revenue - budget) / nullif(budget, 0) * 100 * 100, 0) / 100 AS budget_var_pct,
       round_even(fulfillment_cost / nullif(total_orders, 0) * 100, 0) / 100 AS cpo,
       round_even(revenue / nullif(avg_headcount, 0), 0) AS rev_per_hc
FROM weeks ORDER BY week_num
