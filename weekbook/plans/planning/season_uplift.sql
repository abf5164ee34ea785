-- Each region's week with the uplifts of the sales that hold it.
WITH cells AS (
    SELECT week_num, region, sum(revenue) AS revenue, sum(budget_revenue) AS budget FROM weekly_ops GROUP BY ALL
)
SELECT week_num, region, revenue, budget, count(sale_name) AS sale_count,
       1 + coalesce(sum(uplift), 0) AS season_factor, revenue / season_factor AS adjusted_revenue,
       budget * season_factor AS seasonal_budget
FROM cells LEFT JOIN sale_calendar ON week_num BETWEEN first_week AND last_week
GROUP BY week_num, region, revenue, budget
