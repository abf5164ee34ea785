-- Each week's reports ranked and flagged by their unrounded cost per order.
SELECT week_num, week_start, region, orders, fulfillment_cost,
       round(cost::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS cost_per_order,
       rank() OVER (PARTITION BY week_num ORDER BY cost DESC NULLS LAST) AS cost_rank,
       CASE WHEN cost > 52 THEN '🔴 High' WHEN cost > 46 THEN '🟡 Medium' ELSE '✅ Low' END AS cost_flag
FROM (SELECT *, fulfillment_cost / nullif(orders, 0) AS cost FROM weekly_ops)
ORDER BY week_num, cost_rank
