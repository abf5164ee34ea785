-- Each category's totals, return rate and mean order value. Order values are added as whole hundredths.
WITH priced AS (
    SELECT *, printf('%.2f', revenue / if(orders < 1, 1, orders))::DECIMAL(30, 2) * 100 AS hundredths
    FROM product_data
)
SELECT category, sum(orders)::BIGINT AS total_orders, sum(returns)::BIGINT AS total_returns,
       round((total_returns * 100 / nullif(total_orders, 0))::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS return_rate_pct,
       sum(revenue) AS total_revenue,
       round(sum(hundredths)::HUGEINT / count(hundredths)) / 100 AS avg_order_value
FROM priced GROUP BY category ORDER BY return_rate_pct DESC NULLS LAST
