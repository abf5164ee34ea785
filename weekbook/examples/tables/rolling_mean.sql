SELECT week_num, region, headcount, avg(headcount) OVER recent AS rolling_mean
FROM weekly_ops WINDOW recent AS (PARTITION BY region ORDER BY week_num, headcount NULLS FIRST ROWS 3 PRECEDING)
