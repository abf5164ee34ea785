-- Weeks whose cost per order is far from the region's median.
WITH costs AS (
    SELECT week_num, region, sum(fulfillment_cost) / sum(orders) AS cost_per_order
    FROM weekly_ops WHERE fulfillment_cost IS NOT NULL AND orders > 0 GROUP BY ALL
),
medians AS (SELECT region, median(cost_per_order) AS median_cost FROM costs GROUP BY region HAVING count(*) >= 8),
spreads AS (
    SELECT region, median_cost, median(abs(cost_per_order - median_cost)) AS mad
    FROM costs JOIN medians USING (region) GROUP BY region, median_cost
)
SELECT week_num, region, cost_per_order, median_cost, mad, (cost_per_order - median_cost) / (1.4826 * mad) AS score
FROM costs JOIN spreads USING (region) WHERE mad > 0 AND abs(score) > 3.5
