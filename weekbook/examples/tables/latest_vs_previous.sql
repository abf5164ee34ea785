SELECT *, lag(revenue) OVER (PARTITION BY category ORDER BY week_num) AS previous_revenue
FROM (SELECT category, week_num, sum(revenue) AS revenue FROM product_data GROUP BY ALL)
QUALIFY week_num = max(week_num) OVER (PARTITION BY category)
