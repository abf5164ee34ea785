SELECT category, count(*) AS "rows", (SELECT count(DISTINCT category) FROM product_data) AS distinct_count,
       (SELECT count(*) FROM product_data) AS row_count
FROM product_data GROUP BY category
