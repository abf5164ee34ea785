SELECT avg(orders) AS orders, avg(returns) AS returns
FROM (SELECT sum(orders) AS orders, sum(returns) AS returns FROM product_data GROUP BY week_num)
