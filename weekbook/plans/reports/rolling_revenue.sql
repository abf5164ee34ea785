-- Weekly revenue against its mean over the last four weeks present.
WITH weeks AS (
    SELECT week_num, min(week_start) AS week_start, sum(revenue) AS revenue FROM weekly_ops GROUP BY week_num
)
SELECT week_num, week_start, revenue AS actual_revenue, round(avg(revenue) OVER recent) AS rolling_4wk_avg,
       round(revenue - avg(revenue) OVER recent) AS deviation_from_avg
FROM weeks WINDOW recent AS (ORDER BY week_num ROWS 3 PRECEDING)
ORDER BY week_num
