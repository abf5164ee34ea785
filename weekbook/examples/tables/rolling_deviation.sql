SELECT *, avg(orders) OVER (PARTITION BY category ORDER BY week_num ROWS 3 PRECEDING) AS rolling_mean,
       orders - rolling_mean AS deviation
FROM (SELECT category, week_num, sum(orders)::BIGINT AS orders FROM product_data GROUP BY ALL)
