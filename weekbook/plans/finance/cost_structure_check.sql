-- Each cost line's share of a region's quarterly revenue against its usual range.
WITH lines AS (
    SELECT region, (week_num + 12) // 13 AS quarter_num, revenue,
           unnest(['cogs', 'opex', 'marketing_spend', 'discount']) AS cost_line,
           unnest([cogs, opex, marketing_spend, discount]) AS cost,
           unnest([58, 18, 4, 2]) AS low, unnest([65, 24, 8, 4]) AS high
    FROM weekly_ops WHERE revenue > 0
)
SELECT region, quarter_num, cost_line, sum(cost) * 100 / sum(revenue) FILTER (cost IS NOT NULL) AS share_pct,
       CASE WHEN share_pct BETWEEN low AND high THEN 'within'
            WHEN share_pct < low THEN 'below' WHEN share_pct > high THEN 'above' END AS standing
FROM lines GROUP BY region, quarter_num, cost_line, low, high
