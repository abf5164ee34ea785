-- Each region's quarterly revenue per head of its mean staff.
SELECT region, (week_num + 12) // 13 AS quarter_num, sum(revenue) AS revenue,
       avg(headcount) FILTER (headcount > 0) AS mean_headcount, sum(revenue) / mean_headcount AS revenue_per_head
FROM weekly_ops GROUP BY region, quarter_num
