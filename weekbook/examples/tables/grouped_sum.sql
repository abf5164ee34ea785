SELECT region, sum(marketing_spend) AS marketing_spend, sum(discount) AS discount FROM weekly_ops GROUP BY region
