-- Runs of weeks in which a listed region sent no report.
WITH grid AS (
    SELECT region, unnest(generate_series(1, (SELECT max(week_num) FROM weekly_ops))) AS week_num FROM region_params
),
missing AS (
    SELECT *, week_num - row_number() OVER (PARTITION BY region ORDER BY week_num) AS run
    FROM grid ANTI JOIN weekly_ops USING (region, week_num)
),
spans AS (SELECT region, min(week_num) AS opened, max(week_num) AS closed FROM weekly_ops GROUP BY region)
SELECT region, min(week_num) AS first_week, max(week_num) AS last_week, count(*) AS weeks_missing,
       CASE WHEN opened IS NULL THEN 'never_reported' WHEN last_week < opened THEN 'before_first'
            WHEN first_week > closed THEN 'after_last' ELSE 'gap' END AS kind
FROM missing LEFT JOIN spans USING (region) GROUP BY region, run, opened, closed
