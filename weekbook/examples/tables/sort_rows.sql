SELECT region, sum(fulfillment_cost) AS fulfillment_cost
FROM weekly_ops GROUP BY region ORDER BY 2 DESC NULLS LAST, region
