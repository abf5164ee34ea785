-- Each category's totals and return rate.
WITH categories AS (
    SELECT category, sum(orders)::BIGINT AS orders, sum(returns)::BIGINT AS returns, sum(revenue) AS revenue
    FROM product_data GROUP BY category
)
SELECT category, orders, returns,
       round((returns * 100 / nullif(orders, 0))::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS return_rate_pct, revenue
FROM categories ORDER BY return_rate_pct DESC NULLS LAST
