-- Weekly revenue and budget in millions, with growth.
WITH weeks AS (
    SELECT week_num, sum(revenue) AS sales, sum(budget_revenue) AS budget,
           lag(sum(revenue)) OVER (ORDER BY week_num) AS earlier
    FROM weekly_ops GROUP BY week_num
)
SELECT week_num, 'W' || week_num AS week_label, round_even(sales / 1e6 * 100, 0) / 100 AS actual_m,
       round_even(budget / 1e6 * 100, 0) / 100 AS budget_m,
       printf('%.2f', (sales - earlier) / nullif(earlier, 0) * 100)::DOUBLE AS wow_growth_pct
FROM weeks ORDER BY week_num
