-- Each region's return rate and risk per category once every row has arrived.
WITH pairs AS (
    SELECT region, category, sum(orders)::BIGINT AS orders, sum(returns)::BIGINT AS returns, max(week_num) AS last_week
    FROM product_data GROUP BY region, category
)
SELECT *, round((returns * 100 / nullif(orders, 0))::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS return_rate_pct,
       CASE WHEN return_rate_pct > 10 THEN 'high' WHEN return_rate_pct > 5 THEN 'medium' ELSE 'low' END AS risk
FROM pairs
