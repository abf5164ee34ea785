-- Each report's revenue per head and the mean of the region's last four. The list is added oldest first.
WITH frames AS (
    SELECT *, list(per_head) FILTER (per_head IS NOT NULL) OVER recent AS frame
    FROM (SELECT *, revenue / nullif(headcount, 0) AS per_head FROM weekly_ops)
    WINDOW recent AS (
        PARTITION BY region
        ORDER BY week_num, revenue NULLS FIRST, headcount NULLS FIRST, week_start ROWS 3 PRECEDING
    )
)
SELECT week_num, week_start, region, revenue, headcount, round(per_head) AS rev_per_hc,
       round(list_reduce(frame, lambda a, b: a + b) / len(frame)) AS rolling_rev_per_hc
FROM frames ORDER BY week_num, region
