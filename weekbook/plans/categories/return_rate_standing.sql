-- Each weekly regional return rate as a percentile within its category.
WITH rates AS (
    SELECT week_num, region, category, sum(returns) * 100 / sum(orders) AS return_rate_pct
    FROM product_data WHERE category IS NOT NULL AND returns IS NOT NULL AND orders > 0 GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY category) AS peers,
       100 * cume_dist() OVER (PARTITION BY category ORDER BY return_rate_pct) AS standing_pct
FROM rates
