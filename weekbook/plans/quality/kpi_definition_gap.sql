-- Each week's KPIs under both of their definitions.
WITH margins AS (
    SELECT week_num, sum(revenue - cogs) * 100 / sum(revenue) AS gpm_weighted,
           avg((revenue - cogs) * 100 / revenue) AS gpm_unweighted
    FROM weekly_ops WHERE revenue > 0 AND cogs IS NOT NULL GROUP BY week_num
),
costs AS (
    SELECT week_num, sum(fulfillment_cost) / sum(orders) AS cpo_weighted,
           avg(fulfillment_cost / orders) AS cpo_unweighted
    FROM weekly_ops WHERE orders > 0 AND fulfillment_cost IS NOT NULL GROUP BY week_num
),
heads AS (
    SELECT week_num, sum(revenue) / sum(headcount) AS rev_per_total_head,
           sum(revenue) / avg(headcount) AS rev_per_mean_head
    FROM weekly_ops WHERE headcount > 0 AND revenue IS NOT NULL GROUP BY week_num
)
SELECT * FROM (SELECT DISTINCT week_num FROM weekly_ops)
LEFT JOIN margins USING (week_num) LEFT JOIN costs USING (week_num) LEFT JOIN heads USING (week_num)
