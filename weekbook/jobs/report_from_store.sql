-- Each week's stored totals and published rows, on the calendar that starts on 2025-03-31.
WITH weeks AS (
    SELECT week_num, DATE '2025-03-31' + 7 * (week_num - 1)::INT AS week_start, count(*) AS ranked_rows,
           sum(revenue) AS sales, sum(revenue - cogs - opex) AS ebitda
    FROM weekly_ops GROUP BY week_num
),
shares AS (SELECT weight / sum(weight) OVER () AS share FROM category_params WHERE weight IS NOT NULL),
pieces AS (SELECT week_num, revenue, unnest((SELECT list(share) FROM shares)) AS share FROM weekly_ops),
split AS (
    SELECT week_num, count(*) AS category_rows, sum(printf('%.0f', revenue * share)::DOUBLE) AS category_revenue
    FROM pieces GROUP BY week_num
),
grid AS (SELECT base_rev, unnest((SELECT list(week_num) FROM weeks)) AS week_num FROM region_params),
planned AS (
    SELECT week_num,
           sum(printf('%.0f', base_rev * (1 + (week_num - 1) * 0.007::DOUBLE) * 0.98::DOUBLE)::DOUBLE) AS revenue_target
    FROM grid GROUP BY week_num
)
SELECT week_num, week_start, sales AS revenue, ebitda, category_revenue, revenue_target, ranked_rows,
       'W' || week_num || '  ' || week_start AS week_label
FROM weeks LEFT JOIN split USING (week_num) LEFT JOIN planned USING (week_num)
