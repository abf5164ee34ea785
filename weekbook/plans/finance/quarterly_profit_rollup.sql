-- The profit statement by quarter and region, with subtotals.
WITH statement AS (
    SELECT quarter_num, region, sum(revenue) AS revenue, sum(revenue - discount) AS net_revenue,
           sum(revenue - cogs) AS gross_profit, sum(revenue - cogs - opex) AS ebitda,
           sum(revenue - cogs - opex - discount - marketing_spend - fulfillment_cost) AS loaded_profit
    FROM (SELECT *, (week_num + 12) // 13 AS quarter_num FROM weekly_ops) GROUP BY CUBE (quarter_num, region)
)
SELECT CASE WHEN quarter_num IS NULL AND region IS NULL THEN 'total' WHEN quarter_num IS NULL THEN 'region'
            WHEN region IS NULL THEN 'quarter' ELSE 'detail' END AS grain,
       *, loaded_profit * 100 / nullif(revenue, 0) AS loaded_margin_pct
FROM statement
