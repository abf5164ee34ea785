-- Each region's least-squares line through its weekly revenue, with sale uplifts taken out.
WITH cells AS (SELECT week_num, region, sum(revenue) AS sales FROM weekly_ops GROUP BY ALL HAVING sales > 0),
points AS (
    SELECT region, week_num - 1 AS x, sales / (1 + coalesce(sum(uplift), 0)) AS y
    FROM cells LEFT JOIN sale_calendar ON week_num BETWEEN first_week AND last_week GROUP BY region, week_num, sales
),
lines AS (
    SELECT region, covar_pop(x, y) / var_pop(x) AS b, avg(y) - b * avg(x) AS a
    FROM points GROUP BY region HAVING count(*) >= 8
)
SELECT region, count(*) AS weeks, a AS base_rev, CASE WHEN a > 0 THEN b / a END AS growth_rate,
       sqrt(avg(pow(y - a - b * x, 2))) AS rmse
FROM points JOIN lines USING (region) GROUP BY region, a, b
