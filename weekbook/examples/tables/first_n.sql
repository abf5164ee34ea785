SELECT category, sum(revenue) AS revenue
FROM product_data GROUP BY category ORDER BY 2 DESC NULLS LAST, category NULLS FIRST LIMIT 10
