-- Each region's mean revenue in a sale against that in the four sale-free weeks before it.
WITH cells AS (SELECT week_num, region, sum(revenue) AS revenue FROM weekly_ops WHERE revenue IS NOT NULL GROUP BY ALL),
baseline_weeks AS (
    SELECT sale_name, week_num
    FROM (SELECT sale_name, unnest(range(1, first_week)) AS week_num FROM sale_calendar)
    WHERE NOT EXISTS (SELECT 1 FROM sale_calendar WHERE week_num BETWEEN first_week AND last_week)
    QUALIFY row_number() OVER (PARTITION BY sale_name ORDER BY week_num DESC) <= 4
),
baselines AS (
    SELECT sale_name, region, avg(revenue) AS baseline_mean FROM cells JOIN baseline_weeks USING (week_num) GROUP BY ALL
),
during AS (
    SELECT sale_name, uplift, region, count(*) AS sale_weeks, avg(revenue) AS sale_mean
    FROM cells JOIN sale_calendar ON week_num BETWEEN first_week AND last_week GROUP BY ALL
)
SELECT sale_name, region, sale_weeks, sale_mean, baseline_mean,
       CASE WHEN baseline_mean > 0 THEN sale_mean / baseline_mean END AS lift_factor, 1 + uplift AS planned_factor
FROM during LEFT JOIN baselines USING (sale_name, region)
