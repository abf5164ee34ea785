-- Each category's weekly share of revenue and its return rates.
SELECT week_num, category, sum(revenue) AS revenue,
       sum(revenue) * 100 / nullif(sum(sum(revenue)) OVER (PARTITION BY week_num), 0) AS share_pct,
       count(DISTINCT region) AS regions, sum(returns) * 100 / nullif(sum(orders), 0) AS return_rate_pct,
       sum(sum(returns)) OVER recent * 100 / nullif(sum(sum(orders)) OVER recent, 0) AS rolling_return_rate_pct
FROM product_data GROUP BY week_num, category
WINDOW recent AS (PARTITION BY category ORDER BY week_num RANGE 3 PRECEDING)
