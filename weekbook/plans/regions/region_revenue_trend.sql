-- Each region's growth and four-week mean on the full calendar between its first and last report.
WITH cells AS (SELECT region, week_num, true AS reported, sum(revenue) AS revenue FROM weekly_ops GROUP BY ALL),
spans AS (SELECT region, generate_series(min(week_num), max(week_num)) AS weeks FROM weekly_ops GROUP BY region)
SELECT region, week_num, reported IS NOT NULL AS reported, revenue,
       (revenue - lag(revenue) OVER w) * 100 / nullif(lag(revenue) OVER w, 0) AS wow_growth_pct,
       avg(revenue) OVER recent AS rolling_4wk_avg, count(revenue) OVER recent::INT AS weeks_in_avg
FROM (SELECT region, unnest(weeks) AS week_num FROM spans) LEFT JOIN cells USING (region, week_num)
WINDOW w AS (PARTITION BY region ORDER BY week_num), recent AS (PARTITION BY region ORDER BY week_num RANGE 3 PRECEDING)
