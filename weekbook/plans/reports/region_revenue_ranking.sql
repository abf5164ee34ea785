-- All regions numbered by total revenue.
SELECT *, row_number() OVER (ORDER BY revenue DESC NULLS LAST, region) AS position
FROM (SELECT region, sum(revenue) AS revenue FROM weekly_ops GROUP BY region)
ORDER BY position
