-- Level and trend smoothing of each region's weekly revenue, one report at a time.
WITH RECURSIVE cells AS (
    SELECT region, week_num, sum(revenue) AS revenue, row_number() OVER (PARTITION BY region ORDER BY week_num) AS step
    FROM weekly_ops WHERE revenue IS NOT NULL GROUP BY region, week_num
),
smoothed AS (
    SELECT *, revenue AS level, 0::DOUBLE AS trend FROM cells WHERE step = 1
    UNION ALL
    SELECT c.*, 0.4 * c.revenue + 0.6 * (s.level + s.trend) AS new_level, 0.1 * (new_level - s.level) + 0.9 * s.trend
    FROM smoothed AS s JOIN cells AS c ON c.region = s.region AND c.step = s.step + 1
)
SELECT region, week_num, revenue, level, level + trend AS next_revenue FROM smoothed
