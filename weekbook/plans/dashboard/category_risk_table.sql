-- The category summary as text, with risk bands.
WITH categories AS (
    SELECT category, sum(orders)::BIGINT AS sold, sum(returns)::BIGINT AS returned, sum(revenue) AS revenue,
           round((returned * 100 / nullif(sold, 0))::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS rate
    FROM product_data GROUP BY category
)
SELECT category, format('{:,}', sold) AS orders_text, format('{:,}', returned) AS returns_text,
       printf('%.2f%%', rate) AS rate_text, printf('₹%.1fM', revenue / 1e6) AS revenue_text,
       CASE WHEN rate > 10 THEN 'high' WHEN rate > 5 THEN 'medium' ELSE 'low' END AS risk
FROM categories ORDER BY rate DESC NULLS LAST, category NULLS FIRST
