-- Each region's latest revenue as text, with the trend since its report before.
WITH cells AS (
    SELECT region, week_num, sum(revenue) AS revenue FROM weekly_ops WHERE revenue IS NOT NULL GROUP BY ALL
),
latest AS (
    SELECT *, lag(week_num) OVER w AS previous_week_num, lag(revenue) OVER w AS earlier
    FROM cells WINDOW w AS (PARTITION BY region ORDER BY week_num) QUALIFY lead(week_num) OVER w IS NULL
)
SELECT region, week_num, previous_week_num, format('₹{:,}', revenue::BIGINT) AS revenue_text,
       if(revenue > earlier, '▲ ', '▼ ')
           || printf('%.1f%%', abs((revenue - earlier) / nullif(earlier, 0) * 100)) AS trend_text,
       CASE WHEN trend_text IS NULL THEN 'neutral' WHEN revenue > earlier THEN 'good' ELSE 'bad' END AS tone
FROM latest
