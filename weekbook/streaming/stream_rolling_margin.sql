-- Each region's margin over its four latest weeks once every report has arrived.
WITH recent AS (
    SELECT region, week_num, sum(revenue - cogs) * 100 / sum(revenue) AS margin
    FROM weekly_ops WHERE revenue > 0 AND cogs IS NOT NULL GROUP BY region, week_num
    QUALIFY row_number() OVER (PARTITION BY region ORDER BY week_num DESC) <= 4
)
SELECT region, min(week_num) AS first_week, max(week_num) AS last_week, count(*)::INT AS weeks,
       arg_max(margin, week_num) AS latest_gpm_pct, avg(margin) AS rolling_4wk_gpm
FROM recent GROUP BY region
