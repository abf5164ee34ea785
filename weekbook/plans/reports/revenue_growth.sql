-- Each week's revenue against that of the nearest earlier week.
WITH weeks AS (
    SELECT week_num, min(week_start) AS week_start, sum(revenue) AS revenue FROM weekly_ops GROUP BY week_num
)
SELECT w.week_num, w.week_start, w.revenue AS total_rev, earlier.revenue AS prev_week_rev,
       w.revenue - earlier.revenue AS wow_change,
       round((wow_change * 100 / nullif(earlier.revenue, 0))::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS wow_growth_pct
FROM weeks AS w ASOF LEFT JOIN weeks AS earlier ON w.week_num > earlier.week_num
ORDER BY w.week_num
