-- Each region's best week.
WITH cells AS (
    SELECT region, week_num, min(week_start) AS week_start, sum(revenue) AS revenue
    FROM weekly_ops WHERE revenue IS NOT NULL GROUP BY region, week_num
)
SELECT region, week_num, week_start, revenue AS best_revenue, count(*) OVER (PARTITION BY region) AS weeks,
       avg(revenue) OVER (PARTITION BY region) AS mean_revenue
FROM cells QUALIFY row_number() OVER (PARTITION BY region ORDER BY revenue DESC, week_num) = 1
