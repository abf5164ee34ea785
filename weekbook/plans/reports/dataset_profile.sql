-- Each region's rows beside the extent of the whole table.
SELECT region, count(*) AS region_rows, (SELECT count(DISTINCT week_num) FROM weekly_ops) AS week_count,
       count(*) OVER () AS region_count, (SELECT count(*) FROM weekly_ops) AS row_count,
       min(min(week_start)) OVER () AS first_week_start, max(max(week_start)) OVER () AS last_week_start
FROM weekly_ops GROUP BY region
