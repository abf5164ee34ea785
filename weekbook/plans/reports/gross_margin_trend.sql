-- Each report's margin and the mean of the region's last four. The list is added oldest first.
WITH frames AS (
    SELECT week_num, week_start, region, margin, list(margin) FILTER (margin IS NOT NULL) OVER recent AS frame
    FROM (SELECT *, (revenue - cogs) * 100 / nullif(revenue, 0) AS margin FROM weekly_ops)
    WINDOW recent AS (PARTITION BY region ORDER BY week_num, margin NULLS FIRST, week_start ROWS 3 PRECEDING)
),
means AS (SELECT *, list_reduce(frame, lambda a, b: a + b) / len(frame) AS mean FROM frames)
SELECT week_num, week_start, region, round(margin::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS gpm_pct,
       round(mean::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS rolling_4wk_gpm
FROM means ORDER BY week_num, region
