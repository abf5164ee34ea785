SELECT week_num, sum(returns)::BIGINT AS returns,
       avg(sum(returns)) OVER (ORDER BY week_num ROWS 12 PRECEDING) AS rolling_mean
FROM product_data GROUP BY week_num
