-- Each region's returns per category against the benchmark rate.
WITH pairs AS (
    SELECT region, category, sum(orders)::BIGINT AS orders, sum(returns)::BIGINT AS returns
    FROM product_data WHERE orders IS NOT NULL AND returns IS NOT NULL GROUP BY ALL
)
SELECT region, category, coalesce(return_rate, 0.05) AS benchmark_rate, return_rate IS NULL AS is_default,
       orders, returns, orders * benchmark_rate AS expected_returns,
       returns / nullif(expected_returns, 0) AS return_index
FROM pairs LEFT JOIN category_params USING (category)
