-- Each category's return rate in the latest reported week and over all weeks.
WITH categories AS (
    SELECT category, sum(orders) FILTER (is_latest) AS sold, sum(returns) FILTER (is_latest) AS returned,
           sum(returns) * 100 / nullif(sum(orders), 0) AS usual
    FROM (SELECT *, week_num = (SELECT max(week_num) FROM weekly_ops) AS is_latest FROM product_data)
    GROUP BY category
)
SELECT category, sold::BIGINT AS orders, returned::BIGINT AS returns,
       round((returned * 100 / nullif(sold, 0))::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS return_rate_pct,
       round(usual::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS usual_rate_pct,
       CASE WHEN return_rate_pct > 10 THEN 'high' WHEN return_rate_pct > 5 THEN 'medium' ELSE 'low' END AS risk
FROM categories
