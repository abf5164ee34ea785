-- The means over weeks of each week's revenue, orders and mean margin, with total EBITDA.
WITH weeks AS (
    SELECT sum(revenue) AS sales, sum(orders) AS orders, sum(revenue - cogs - opex) AS ebitda,
           avg(printf('%.2f', (revenue - cogs) / nullif(revenue, 0) * 100)::DOUBLE) AS margin
    FROM weekly_ops GROUP BY week_num
)
SELECT avg(sales) AS avg_weekly_revenue, avg(orders) AS avg_weekly_orders, avg(margin) AS avg_gpm_pct,
       sum(ebitda) AS total_ebitda
FROM weeks
