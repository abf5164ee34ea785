-- Each category's five regions with the most returns beyond its overall rate.
WITH pairs AS (
    SELECT category, region, sum(orders) AS orders, sum(returns) AS returns
    FROM product_data WHERE category IS NOT NULL AND returns IS NOT NULL AND orders > 0 GROUP BY ALL
),
excesses AS (
    SELECT *, (returns * sum(orders) OVER c - orders * sum(returns) OVER c) / sum(orders) OVER c AS excess_returns
    FROM pairs WINDOW c AS (PARTITION BY category)
)
SELECT category, row_number() OVER (PARTITION BY category ORDER BY excess_returns DESC, region)::INT AS position,
       region, orders::BIGINT AS orders, returns::BIGINT AS returns, excess_returns
FROM excesses WHERE excess_returns > 0 QUALIFY position <= 5
